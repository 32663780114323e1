"""Test mixing targets against hand-computed shares, and the mixed output against fair queueing guarantees."""

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.mixing import (
    mix_sources,
    select_mixed_documents,
    assign_cyclic_weights,
)
from filmstrata.operators.ranking import cumulative_counts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.plan_checks import largest_partition_share
from tests.support import sort_rows, make_df, collect_sorted

MAX_DOCUMENT_WORDS = 20


def make_corpus(spark, rows, num_partitions=3):
    documents_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    return with_conflicting_columns(documents_df.repartition(num_partitions))


def weights(spark, weight_by_source):
    return make_df(spark, "source string, weight double", weight_by_source.items())


def generate_source_documents(words_by_source):
    """Generate documents of up to `MAX_DOCUMENT_WORDS` words that add up to each source's word count."""
    rng, rows = random.Random(13), []
    for source, remaining_words in words_by_source.items():
        while remaining_words:
            num_words = min(remaining_words, rng.randint(1, MAX_DOCUMENT_WORDS))
            rows.append((len(rows), "word\t" * num_words, source))
            remaining_words -= num_words
    return rows


def test_redistributes_excess_from_capped_sources_and_interleaves_proportionally(
    spark, as_if_large
):
    # "tiny" is allocated 5,000 but capped at 300. The excess raises "small" from 2,000 to 3,880, capped at 2,700.
    rows = generate_source_documents(
        {"tiny": 100, "small": 900, "hot": 6000, None: 3000}
    )
    targets = {"tiny": 300, "small": 2700, "hot": 7000 / 3, None: 14_000 / 3}
    weights_df = weights(spark, {"tiny": 5, "small": 2, "hot": 1, None: 2, "absent": 9})
    mix = mix_sources(make_corpus(spark, rows), weights_df)
    assert dict(
        mix.shares.select("source", "target").distinct().collect()
    ) == pytest.approx(targets)

    total_words, words_by_source, words_by_doc = 0, Counter(), Counter()
    for row in (
        select_mixed_documents(make_corpus(spark, rows), mix)
        .orderBy("offset")
        .collect()
    ):
        num_words = len(row.text.split())
        assert (row.offset, row.epoch) == (
            total_words,
            words_by_doc[row.doc_id] // num_words,
        )
        total_words += num_words
        words_by_source[row.source] += num_words
        words_by_doc[row.doc_id] += num_words
        assert all(
            abs(words_by_source[source] - total_words * target / 10_000)
            < 2 * MAX_DOCUMENT_WORDS
            for source, target in targets.items()
        )
    assert 10_000 - MAX_DOCUMENT_WORDS < total_words <= 10_000
    assert all(
        words_by_source[source] > target - MAX_DOCUMENT_WORDS
        for source, target in targets.items()
    )
    assert collect_sorted(mix.shares, "doc_id", "taken") == [
        (doc_id, words_by_doc[doc_id]) for doc_id, *_ in rows
    ]
    epoch_counts_df = mix.shares.groupBy("source").agg(
        F.sort_array(F.collect_set(F.expr("taken DIV size")))
    )
    assert dict(epoch_counts_df.collect()) == {
        "tiny": [3],
        "small": [3],
        "hot": [0, 1],
        None: [1, 2],
    }


@pytest.mark.parametrize("text", ["word", ""], ids=["with words", "without words"])
def test_skewed_source_is_spread_across_partitions(spark, as_if_large, text):
    rows = [
        (n, text, None) if n % 2 else (n, "word", f"source {n % 200}")
        for n in range(2000)
    ]
    weights_df = weights(spark, Counter(source for *_, source in rows))
    with mock.patch(
        "filmstrata.llm.mixing.cumulative_counts", wraps=cumulative_counts
    ) as cumulative_counts_spy:
        shares_df = mix_sources(make_corpus(spark, rows), weights_df).shares
    assert largest_partition_share(cumulative_counts_spy.call_args.args[0]) < 0.3
    assert largest_partition_share(shares_df) < 0.3
    assert collect_sorted(shares_df, "doc_id", "taken") == [
        (doc_id, len(doc_text.split())) for doc_id, doc_text, _ in rows
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = generate_source_documents({"a": 900, "b": 100})
    weights_df = weights(spark, {"a": 0.1, "b": 0.7})
    runs = [(1, 0), (7, 0), (1, 1)]
    baseline, repartitioned, reseeded = (
        mix_sources(make_corpus(spark, rows, num_partitions), weights_df, seed=seed)
        for num_partitions, seed in runs
    )
    assert (
        collect_sorted(baseline.shares)
        == collect_sorted(repartitioned.shares)
        != collect_sorted(reseeded.shares)
    )


def test_handles_edge_case_rows_and_budget_exceeding_corpus_size(spark):
    rows = [
        *((*row, "odd") for row in EDGE_CASE_DOCUMENTS),
        (1, "word " * 300_000, "odd"),
        (2, "a", "unweighted"),
    ]
    documents_df = make_corpus(spark, rows).withColumn("epoch", F.lit("replaced"))
    mix = mix_sources(documents_df, weights(spark, {"odd": 1}), budget=10**7)
    sized_rows = [
        (doc_id, text, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert collect_sorted(mix.shares, "doc_id", "size", "taken") == sort_rows(
        (doc_id, size, 3 * size * (source == "odd"))
        for doc_id, _, source, size in sized_rows
    )
    assert collect_sorted(
        select_mixed_documents(documents_df, mix).drop("offset")
    ) == sort_rows(
        (*row, *CONFLICTING_COLUMNS, epoch)
        for *row, size in sized_rows
        for epoch in range(3)
        if size and row[2] == "odd"
    )


def test_assigns_cyclic_weights_in_source_code_point_order(spark):
    rows = [
        (1, "", source) for source in (None, "😀", "\uffff", "b", "a", "a", "B", "")
    ]
    assert dict(
        assign_cyclic_weights(make_corpus(spark, rows), (5, 2, 1)).collect()
    ) == {
        "": 5,
        "B": 2,
        "a": 1,
        "b": 5,
        "\uffff": 2,
        "😀": 1,
        None: 5,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no documents", "no words"]
)
def test_empty_input_produces_no_draws(spark, rows):
    mix = mix_sources(
        make_corpus(spark, rows),
        assign_cyclic_weights(make_corpus(spark, rows), (5, 2, 1)),
    )
    assert collect_sorted(mix.shares) == [(1, None, 0, 0, 0.0, 0)] * len(rows)
    assert mix.draws.isEmpty()
