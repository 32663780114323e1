"""Test the prefix-filtered join against a brute-force sliding-window comparison."""

import math
import random
import re

import pytest

from filmstrata.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, make_df, collect_sorted

RNG = random.Random(6)
TEMPLATE = generate_text(RNG, 11)
BENCHMARK_ITEMS = [
    *(
        (n, generate_text(RNG, size))
        for n, size in enumerate([2, 3, 4, 9, 10, 11, 25, 30, 30])
    ),
    *[
        (9, f"{TEMPLATE} first"),
        (10, f"{TEMPLATE} second"),
        (10, "Istanbul"),
        (11, "la " * 12),
        (None, "without any"),
    ],
    *[(12, None), (13, ""), (14, "?!"), (15, "One"), (15, "One")],
]
PASSAGES = [text for _, text in BENCHMARK_ITEMS if text]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(
        f"{generate_text(RNG, RNG.randint(0, 9))} {mutate_text(RNG, text, n % 2)}"
        for n, text in enumerate(PASSAGES * 2)
    ),
    *[
        (100, BENCHMARK_ITEMS[6][1].replace(" ", ", _").replace("k", "K")),
        (101, BENCHMARK_ITEMS[7][1].upper()),
    ],
    *[(102, "la " * 9), (103, "la " * 40), (106, TEMPLATE), (106, TEMPLATE)],
    *[
        (104, " ".join(BENCHMARK_ITEMS[4][1].split()[:5])),
        (105, " ".join(BENCHMARK_ITEMS[4][1].split()[5:])),
    ],
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def get_shingles(words):
    return {
        (offset, *words[offset : offset + 3])
        for offset in range(max(len(words) - 2, 1))
    }


def brute_force_overlap(rows, containment):
    items = [
        (item_id, words)
        for item_id, text in BENCHMARK_ITEMS
        if (words := tokenize(text))
    ]
    windows = [
        (item_id, words[n : n + 10])
        for item_id, words in items
        for n in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            window_shingles = get_shingles(window)
            for start in range(len(words) - len(window) + 1):
                overlap = window_shingles & get_shingles(
                    words[start : start + len(window)]
                )
                if len(overlap) >= math.ceil(containment * len(window_shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            matched_item_ids - {None}
        )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [(1.0, 1 << 20), (1.0, 2000), (0.5, 1 << 20)]
)
def test_hit_positions_and_item_ids_match_brute_force(
    spark, as_if_large, containment, block_bytes
):
    result = find_contamination(
        documents(spark, ROWS), benchmark(spark), 10, containment, block_bytes
    )
    assert collect_sorted(result) == sort_rows(brute_force_overlap(ROWS, containment))


def test_window_does_not_cross_document_boundaries(spark):
    split_docs = make_df(
        spark,
        "doc_id bigint, text string",
        [row for row in ROWS if row[0] in (104, 105)],
    ).coalesce(1)
    assert collect_sorted(
        find_contamination(split_docs, benchmark(spark, BENCHMARK_ITEMS[4:5])),
        "hit_words",
    ) == [([],), ([],)]


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, (_, _, hits, _) in zip(ROWS, brute_force_overlap(ROWS, 1.0))
        if not hits
    ]
    assert collect_sorted(
        drop_contaminated(documents(spark, ROWS), benchmark(spark))
    ) == sort_rows(clean_rows)


def test_finds_match_at_end_of_long_document(spark):
    result = find_contamination(
        documents(spark, [(1, "word " * 400_000 + BENCHMARK_ITEMS[4][1])]),
        benchmark(spark, BENCHMARK_ITEMS[4:5]),
    )
    assert collect_sorted(result) == [(1, 400_010, list(range(400_000, 400_010)), [4])]


def test_finds_match_at_end_of_long_benchmark_item(spark):
    words = [f"w{n}" for n in range(100_000)]
    result = find_contamination(
        documents(spark, [(1, " ".join(words[-11:]))]),
        benchmark(spark, [(7, " ".join(words))]),
    )
    assert collect_sorted(result) == [(1, 11, list(range(11)), [7])]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert collect_sorted(
        find_contamination(documents(spark, [(1, "one")]), benchmark(spark, []))
    ) == [(1, 1, [], [])]
