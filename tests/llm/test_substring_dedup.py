"""Test passage deduplication against a brute-force index of every sliding window."""

import random
from itertools import groupby

import pytest

from filmstrata.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_corpus_with_duplicates,
    documents,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


def brute_force_substring_dedup(rows, window):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_rows:
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[words[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_text = b" ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ).decode()
        yield doc_id, len(words), [(run[0], run[-1] + 1) for run in runs], deduped_text


def assert_removes_duplicates(spark, rows, window=50, partitions=3, **options):
    result = remove_repeated_passages(
        documents(spark, rows).repartition(partitions), window, **options
    ).collect()
    actual = [
        (doc_id, size, [tuple(span) for span in spans], deduped_text)
        for doc_id, size, spans, deduped_text in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize(("window", "partitions"), [(50, 1), (50, 16), (5, 16), (1, 3)])
def test_matches_reference_on_duplicates_and_edge_cases(
    spark, as_if_large, window, partitions
):
    corpus = generate_corpus_with_duplicates(seed=window)
    duplicate_text = corpus[0][1]
    new_text = generate_text(random.Random(0), 80)
    rows = [
        *corpus,
        *EDGE_CASE_DOCUMENTS,
        *[
            (1001, "la " * 49),
            (1002, "la " * 50),
            (1003, "la " * 500),
            (1004, f"{new_text} {new_text}"),
            (1004, new_text),
        ],
        *[
            (1005, duplicate_text),
            (1005, duplicate_text),
            (1005, duplicate_text.upper()),
            (None, duplicate_text),
        ],
    ]
    assert_removes_duplicates(spark, rows, window, partitions, shard_bytes=2000)


def test_detects_single_window_passage_at_any_block_alignment(spark):
    rng, rows = random.Random(4), []
    for prefix_length in range(30):
        for size in (49, 50):
            passage = generate_text(rng, size)
            doc_id = len(rows)
            rows += [
                (doc_id, f"{'first ' * prefix_length}{passage} ends"),
                (doc_id + 1, f"second {passage}"),
            ]
    assert_removes_duplicates(spark, rows, partitions=16)
    assert (
        sum(bool(spans) for _, _, spans, _ in brute_force_substring_dedup(rows, 50))
        == 30
    )


def test_detects_duplicate_at_end_of_long_document(spark):
    long_text = generate_text(random.Random(3), 300_000)
    result_df = remove_repeated_passages(
        documents(spark, [(2, long_text), (1, " ".join(long_text.split()[-60:]))])
    )
    assert collect_sorted(result_df, "doc_id", "spans") == [
        (1, []),
        (2, [(299_940, 300_000)]),
    ]


def test_empty_input(spark):
    assert_removes_duplicates(spark, [])
