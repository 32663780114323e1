"""End-to-end pipeline tests with known cases for each stage. All data, including secrets and abuse, is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, make_df, collect_sorted

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def export(spark, folder, documents, labels=(), benchmark=()):
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in documents
    ]
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(14)
    clean = [(n, generate_text(rng, 200)) for n in range(40)]
    benchmark_text = generate_text(rng, 12)
    toxic = (40, f"{generate_text(rng, 20)} you stupid idiot")
    contaminated = (43, f"{generate_text(rng, 50)} {benchmark_text}")
    duplicates = [(41, clean[0][1]), (42, f"{clean[1][1]}\n".replace("ka", "KA"))]
    edge_case_duplicates = [
        (-1, None),
        (-2, ""),
        (None, None),
        (-4, "one"),
        EDGE_CASE_DOCUMENTS[6],
    ]
    secret = (44, "log in with password=hunter2hunter2 today")
    redacted = (44, "log in with password=[SECRET] today")
    remaining_rows = [
        *clean,
        toxic,
        *duplicates,
        contaminated,
        secret,
        *EDGE_CASE_DOCUMENTS,
    ]
    folder = export(
        spark,
        tmp_path,
        [(*row, None) for row in remaining_rows],
        [(0, 0), (1, 0), (40, 1)],
        [(0, benchmark_text)],
    )

    documents_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_changes = [
        ([toxic], []),
        (duplicates + edge_case_duplicates, []),
        ([contaminated], []),
        ([secret], [redacted]),
    ]
    for (name, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        stage(spark, documents_df, folder).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        for row in removed_rows:
            remaining_rows.remove(row)
        remaining_rows += added_rows
        assert documents_df.dtypes == input_df.dtypes
        assert collect_sorted(documents_df, "doc_id", "text", "n_chars") == sort_rows(
            (*row, len(row[1] or "")) for row in remaining_rows
        ), name

    # With a single source, every document containing words is selected exactly once.
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == [*input_df.columns, "epoch", "offset"]
    assert collect_sorted(mixed_df, "doc_id", "text") == sort_rows(
        row for row in remaining_rows if row[1].encode().split()
    )


@pytest.mark.parametrize(
    "documents", [[], [(None, None, None)]], ids=["no documents", "only nulls"]
)
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, documents):
    assert (
        corpus_pipeline.run(spark, export(spark, tmp_path, documents)).collect() == []
    )
