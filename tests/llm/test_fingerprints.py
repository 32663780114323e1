"""Test bottom-k sketch estimates against exact values computed from the full shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.fingerprints import (
    containment,
    fingerprint_documents,
    merge,
    merge_group_sketches,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, mutate_text, generate_text
from tests.support import sort_rows, make_df, collect_sorted


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_similarities(spark, pairs):
    sketches = make_df(spark, "a string, b string", pairs).select(
        *(sketch(F.col(name)).alias(name) for name in "ab")
    )
    return sketches.select(
        estimate_jaccard(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b"))
    ).collect()


@pytest.mark.parametrize(("words", "tolerance"), [(60, 1e-12), (3000, 0.15)])
def test_jaccard_and_containment_estimates_are_within_tolerance(
    spark, words, tolerance
):
    rng = random.Random(words)
    texts = [generate_text(rng, words) for _ in range(40)]
    variants = [
        f"{mutate_text(rng, text, n * words // 200)} {generate_text(rng, n * words // 50)}"
        for n, text in enumerate(texts)
    ]
    pairs, errors = list(zip(texts, variants)), []
    for (a, b), (est_jaccard, est_containment) in zip(
        pairs, compute_similarities(spark, pairs), strict=True
    ):
        overlap = len(get_shingles(a) & get_shingles(b))
        errors += [
            est_jaccard - overlap / len(get_shingles(a) | get_shingles(b)),
            est_containment - overlap / len(get_shingles(a)),
        ]
    assert max(map(abs, errors)) <= tolerance
    assert abs(sum(errors) / len(errors)) <= tolerance / 8


def test_similarity_of_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("Two  words", "two\twords"),
        ("two words", "two words more"),
    ]
    assert list(map(tuple, compute_similarities(spark, pairs))) == [
        (1.0, None),
        (0.0, None),
        (0.0, 0.0),
        (1.0, 1.0),
        (0.0, 0.0),
    ]


def test_shingle_count_is_exact_at_low_cardinality_and_approximate_otherwise(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "la " * 1000),
        (2, generate_text(random.Random(9), 300_000)),
    ]
    estimated_counts = collect_sorted(
        fingerprint_documents(documents(spark, rows)), "doc_id", "shingles"
    )
    exact_counts = sort_rows((doc_id, len(get_shingles(text))) for doc_id, text in rows)
    for actual, (doc_id, exact_count) in zip(
        estimated_counts, exact_counts, strict=True
    ):
        assert actual == (
            doc_id,
            exact_count if exact_count < 128 else pytest.approx(exact_count, rel=0.25),
        )


def test_merged_chunk_sketches_equal_full_text_sketch(spark, as_if_large):
    words = generate_text(random.Random(10), 2000).split()
    chunks = [
        ("whole", words),
        *((None, words[start : start + 104]) for start in range(0, 2000, 100)),
        ("blank", []),
    ]
    chunks_df = make_df(
        spark,
        "source string, text string",
        [(source, " ".join(chunk)) for source, chunk in chunks],
    )
    merged = dict(
        merge_group_sketches(
            chunks_df.withColumn("sketch", sketch(F.col("text"))), ["source"]
        ).collect()
    )
    assert (merged[None], len(merged["whole"]), merged["blank"]) == (
        merged["whole"],
        128,
        [],
    )
    halves_df = make_df(
        spark, "a string, b string", [(" ".join(words[:1004]), " ".join(words[1000:]))]
    )
    assert (
        halves_df.select(merge(sketch(F.col("a")), sketch(F.col("b")))).first()[0]
        == merged["whole"]
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
