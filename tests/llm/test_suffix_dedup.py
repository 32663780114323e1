"""Test the column-wise suffix index against a naive sort, and byte deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.burrows_wheeler import END_MARKER, index_collections
from filmstrata.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_corpus_with_duplicates,
    documents,
    generate_text,
)
from tests.support import sort_rows

CORPUS_STRATEGY = st.lists(
    st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=6
)


@given(
    st.lists(CORPUS_STRATEGY, min_size=1, max_size=3), st.sampled_from([1, 3, 255, 300])
)
@settings(deadline=None, max_examples=150)
def test_index_matches_naive_suffix_sort(tmp_path_factory, collections, depth):
    folder = tmp_path_factory.mktemp("rounds")
    indexes = list(
        index_collections(
            [pa.array(strings) for strings in collections], depth, folder.as_uri()
        )
    )
    for strings, index in zip(collections, indexes, strict=True):
        suffixes = sorted(
            (text[start:], n, start)
            for n, text in enumerate(strings)
            for start in range(len(text) + 1)
        )
        assert list(zip(index.strings, index.starts)) == [
            (n, start) for _, n, start in suffixes
        ]
        expected_bwt = [
            strings[n][start - 1] + 1 if start else END_MARKER
            for _, n, start in suffixes
        ]
        assert index.transform.tolist() == expected_bwt
        lcp_lengths = [
            len(os.path.commonprefix([prev[0], curr[0]]))
            for prev, curr in zip(suffixes, suffixes[1:])
        ]
        assert index.common.tolist() == [
            0,
            *(min(depth, length) for length in lcp_lengths),
        ]
    assert not list(folder.iterdir())


def brute_force_byte_dedup(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for _, text in encoded_rows
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in encoded_rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_bytes


def assert_removes_duplicates(spark, rows, length=200, **options):
    result = remove_repeated_bytes(documents(spark, rows), length, **options).collect()
    actual = [
        (doc_id, size, [tuple(span) for span in spans], bytes(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_byte_dedup(rows, length))


def test_matches_reference_on_duplicates_periodic_text_and_edge_cases(spark):
    rng = random.Random(1)
    passage, duplicate_text, null_id_text = (generate_text(rng, 100) for _ in range(3))
    ascii_only = "".join(rng.choices("abcdefgh", k=900))
    rows = [
        *generate_corpus_with_duplicates(seed=1),
        *EDGE_CASE_DOCUMENTS,
        *[(1001, f"<{ascii_only[:200]}>"), (1002, f"[{ascii_only[:200]}]")],
        *[(1003, f"<{ascii_only[300:499]}>"), (1004, f"[{ascii_only[300:499]}]")],
        *[
            (1005, ascii_only[500:650]),
            (1006, ascii_only[650:800]),
            (1007, ascii_only[500:800]),
        ],
        *[
            (1008, "x" * 200),
            (1009, "y" * 201),
            (1010, "z" * 5000),
            (1011, "0123456" * 29 + "0123"),
        ],
        *[
            (1012, f"{passage} between {passage}"),
            (1013, duplicate_text),
            (1013, duplicate_text),
            (1013, generate_text(rng, 100)),
        ],
        *[
            (None, null_id_text),
            (None, f"{null_id_text} and more"),
            (None, generate_text(rng, 100)),
        ],
    ]
    assert_removes_duplicates(spark, rows)


@pytest.mark.parametrize("length", [7, 200])
def test_splitting_skewed_anchors_preserves_results(spark, as_if_large, length):
    assert_removes_duplicates(
        spark,
        generate_corpus_with_duplicates(seed=2, size=40),
        length,
        pieces_per_anchor=1,
    )


@pytest.mark.parametrize("length", [12, 24])
def test_handles_two_letter_texts_with_repeated_anchors_in_window(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "b", "ab", "ababab", "aaaaa"], k=40))
        for _ in range(length * 2)
    ]
    assert_removes_duplicates(spark, list(enumerate(texts)), length)


def test_detects_duplicate_at_end_of_long_document(spark):
    long_text = generate_text(random.Random(3), 220_000)
    result = (
        remove_repeated_bytes(documents(spark, [(1, long_text), (2, long_text[-300:])]))
        .orderBy("doc_id")
        .collect()
    )
    size = len(long_text.encode())
    suffix_size = len(long_text[-300:].encode())
    assert [[tuple(span) for span in row.spans] for row in result] == [
        [(size - suffix_size, size)],
        [(0, suffix_size)],
    ]


def test_empty_input(spark):
    assert_removes_duplicates(spark, [])
