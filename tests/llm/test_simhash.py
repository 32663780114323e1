"""Test SimHash fingerprints against a per-bit majority vote, and groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from filmstrata.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_corpus_with_duplicates,
    documents,
    generate_text,
)
from tests.support import sort_rows, make_df, collect_sorted


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    corpus = generate_corpus_with_duplicates(seed=5, words=900)
    long_documents = [
        (1001, generate_text(random.Random(0), 70_000)),
        (1002, "la " * 70_000),
    ]
    return [*corpus, *EDGE_CASE_DOCUMENTS, (None, corpus[0][1]), *long_documents]


@pytest.fixture(scope="module")
def expected(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    components = find_connected_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 4)
    )
    assert max(map(len, components.values())) > 1
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            doc_hash,
            min(
                (
                    other_id
                    for other_id, other_hash in rows_with_id
                    if other_hash in components[doc_hash]
                ),
                default=None,
            ),
        )
        for doc_id, doc_hash in hashed_rows
    ]


def test_fingerprints_and_groups_match_reference(spark, as_if_large, rows, expected):
    assert collect_sorted(near_duplicate_groups(documents(spark, rows))) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows, expected):
    representatives = {
        (*row, *CONFLICTING_COLUMNS)
        for row, (doc_id, _, min_doc_id) in zip(rows, expected)
        if doc_id == min_doc_id
    }
    assert collect_sorted(drop_near_duplicates(documents(spark, rows))) == sort_rows(
        representatives
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "pool_size"),
    [(4, 1024, 8192), (4, 7, 8192), (4, 3, 20), (9, 16, 1)],
)
def test_tiling_and_pooling_preserve_connected_components(
    spark, radius, tile_size, pool_size
):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(120):
        bits = rng.getrandbits(64)
        unset_bits = [bit for bit in range(64) if not bits >> bit & 1]
        bit_flips = [
            [],
            rng.sample(range(64), radius),
            rng.sample(unset_bits, radius),
            rng.sample(range(64), radius + 1),
        ]
        fingerprints.update(
            to_signed_int64(bits ^ sum(1 << bit for bit in flipped))
            for flipped in bit_flips
        )
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        radius,
        tile_size,
        pool_size,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = {
        to_signed_int64(1 << i | 1 << j) for i in range(64) for j in range(64)
    }
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints))
    ).collect()
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < 10 * len(fingerprints)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
