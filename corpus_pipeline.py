"""Pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the export directory, which also contains
`labels` and `benchmark`. Every stage except the last preserves its input columns, including extra ones. Null text
is treated as empty but remains null, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmstrata.llm.corpus import store
from filmstrata.llm.decontamination import drop_contaminated
from filmstrata.llm.mixing import (
    mix_sources,
    select_mixed_documents,
    assign_cyclic_weights,
)
from filmstrata.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from filmstrata.llm.secret_scan import (
    StringModel,
    build_training_strings,
    redact_secrets,
)
from filmstrata.llm.simhash import drop_near_duplicates
from filmstrata.llm.toxicity import drop_toxic
from filmstrata.sources.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the export's labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest id. The texts without words are one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update `n_chars` for modified documents. No documents are dropped."""
    return redact_secrets(docs, StringModel.fit(build_training_strings(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight to match the input word count. Returns one row per sample, with `epoch` and `offset`."""
    return select_mixed_documents(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", blank_out_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the export's `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
