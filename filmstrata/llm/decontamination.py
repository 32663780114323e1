"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document span of the same
length matches the window if it contains the required fraction of those shingles.

1. Ordering: a first pass counts every benchmark shingle in the corpus, and each window's shingles are sorted by
   ascending frequency.
2. Prefix filter: a span that may miss m of a window's shingles must contain one of the m + 1 rarest. Only those are
   joined with the document shingles, so common phrases generate few candidates.
3. Length and position filters: a candidate is pruned if the document is too short or the shingle is too close to
   either end of it.
4. Verification: the remaining candidates are compared word by word.

The join runs map-side against a broadcast block of windows. A benchmark larger than `block_bytes` is split into
multiple blocks, which take two passes each and do not change the result. Only matches are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm import arrays
from filmstrata.llm.arrays import TokenizedTexts
from filmstrata.llm.corpus import (
    ROW_KEY,
    pack_with_row_key,
    row_key,
    store,
    sanitize_text,
)
from filmstrata.operators.joins import join_skewed
from filmstrata.session import create_small_df

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 64 << 20
_CANDIDATES_PER_STEP = 1 << 17
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_ALPHANUMERIC_TABLE = arrays.make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)
_MATCHES_SCHEMA = (
    "row_id bigint, row_version int, window_ids array<bigint>, hit_words array<int>"
)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched word positions (`hit_words`) and matched `item_ids`.

    Both arrays are sorted. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is any `window` consecutive words of an item, or the whole item if it is shorter. A word is a hit if it is
    in a span that has at least the fraction `containment` of a window's shingles at the same offsets; 1 requires an
    exact word-for-word match.

    Null texts have no words. Items with the same `item_id` are listed once, and items with a null ID produce hits but
    are not listed. Rows with a null or duplicate `doc_id` are each evaluated on their own text.
    """
    windows_df = store(_item_windows(benchmark_df, window))
    matches_df = _find_matches(documents_df, windows_df, containment, block_bytes)
    hit_positions = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("hit_words")))
    )
    hits_df = matches_df.groupBy(*ROW_KEY).agg(hit_positions.alias("hit_words"))
    matched_windows_df = matches_df.select(
        *ROW_KEY, F.explode("window_ids").alias("window_id")
    )
    matched_items_df = join_skewed(
        matched_windows_df, windows_df.select("window_id", "item_id"), "window_id"
    )
    item_ids_df = matched_items_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts_df = documents_df.select(
        "doc_id", *row_key(), _word_count(F.col("text")).alias("n_words")
    )
    return word_counts_df.join(
        hits_df.join(item_ids_df, ROW_KEY), ROW_KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows in which `find_contamination` would report a hit, leaving the rest unchanged."""
    matches_df = _find_matches(
        documents_df,
        store(_item_windows(benchmark_df, window)),
        containment,
        BLOCK_BYTES,
    )
    return (
        pack_with_row_key(documents_df)
        .join(matches_df.select(*ROW_KEY).distinct(), ROW_KEY, "left_anti")
        .select("row.*")
    )


class _WindowBlock(NamedTuple):
    """A block of distinct windows. Window `w` consists of the `vocabulary` indices `words[firsts[w]:firsts[w + 1]]`."""

    window_ids: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, windows: pa.Table) -> _WindowBlock:
        words = TokenizedTexts.of(
            windows["words"].combine_chunks(), _ALPHANUMERIC_TABLE
        )
        encoded = words.as_array().dictionary_encode()
        widths = np.unique(np.minimum(words.counts, SHINGLE_WORDS)).tolist()
        window_ids = windows["window_id"].to_numpy()
        return cls(
            window_ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.firsts,
            widths,
        )

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's window index, offset and hash. A window shorter than a shingle is a single shingle."""
        sizes = np.diff(self.firsts)
        windows, offsets = arrays.expand_counts(_shingle_count(sizes))
        hashes = np.empty(len(windows), np.uint64)
        for width in self.widths:
            width_mask = np.minimum(sizes[windows], SHINGLE_WORDS) == width
            hashes[width_mask] = arrays.rolling_hashes(self.words, width)[
                (self.firsts[windows] + offsets)[width_mask]
            ]
        return windows, offsets, hashes

    def search(
        self, texts: pa.Array, shingles: pd.Index
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Find all occurrences of `shingles` in `texts`.

        Returns the tokenized texts, their word IDs (-1 if out of vocabulary), and the start position and shingle
        index of each occurrence.
        """
        words = TokenizedTexts.of(texts, _ALPHANUMERIC_TABLE)
        word_ids = (
            pc.index_in(words.as_array(), self.vocabulary).fill_null(-1).to_numpy()
        )
        positions, shingle_ids = [], []
        for width in self.widths:
            in_vocab_starts = np.flatnonzero(
                arrays.rolling_reduce(word_ids >= 0, width, np.logical_and)
            )
            indices = shingles.get_indexer(
                arrays.rolling_hashes(word_ids, width)[in_vocab_starts]
            )
            starts = in_vocab_starts[indices >= 0]
            indices = indices[indices >= 0]
            in_one_text = (
                starts + width
                <= words.firsts[np.searchsorted(words.firsts, starts, "right")]
            )
            positions.append(starts[in_one_text])
            shingle_ids.append(indices[in_one_text])
        return words, word_ids, np.concatenate(positions), np.concatenate(shingle_ids)


class _PrefixIndex(NamedTuple):
    """Inverted index from prefix `shingles` to the windows that contain them.

    Shingle `s` occurs at `offsets[e]` in `windows[e]` for each `e` in `range(firsts[s], firsts[s + 1])`.
    """

    shingles: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def _item_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs a word")
    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark_df.select(
        "item_id", F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0).alias("words")
    )
    starts_sql = f"sequence(0, greatest(size(words) - {window}, 0))"
    # Look up words individually, because `slice` copies the whole item for each window.
    window_sql = f"array_join(transform(sequence(start, start + {window - 1}), n -> get(words, n)), ' ')"
    windows_df = items_df.selectExpr(
        "item_id", f"explode(transform({starts_sql}, start -> {window_sql})) AS words"
    )
    return (
        windows_df.where("words != ''")
        .distinct()
        .withColumn("window_id", F.xxhash64("words"))
    )


def _find_matches(
    documents_df: DataFrame, windows_df: DataFrame, containment: float, block_bytes: int
) -> DataFrame:
    """Return the matched window IDs and the word positions they cover, with one row per block and matching document."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    spark = documents_df.sparkSession
    texts_df = documents_df.select(*row_key(), sanitize_text().alias("text"))
    distinct_df = windows_df.select("window_id", "words").distinct()
    num_blocks = math.ceil(
        (distinct_df.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / block_bytes
    )
    match_dfs = []
    for block_index in range(num_blocks):
        if block_windows := distinct_df.where(
            F.pmod("window_id", F.lit(num_blocks)) == block_index
        ).toArrow():
            block = _WindowBlock.of(block_windows)
            # Broadcast plain tuples so executors can deserialize them without this package installed.
            sent_block = spark.sparkContext.broadcast(tuple(block))
            sent_prefixes = spark.sparkContext.broadcast(
                tuple(_build_prefix_index(texts_df, block, sent_block, containment))
            )
            join_fn = partial(
                _join_block,
                sent_block=sent_block,
                sent_prefixes=sent_prefixes,
                containment=containment,
            )
            match_dfs.append(store(texts_df.mapInArrow(join_fn, _MATCHES_SCHEMA)))
            sent_block.unpersist()
            sent_prefixes.unpersist()
    return reduce(
        DataFrame.union, match_dfs, create_small_df(spark, [], _MATCHES_SCHEMA)
    )


def _build_prefix_index(
    texts: DataFrame, block: _WindowBlock, sent_block: Broadcast, containment: float
) -> _PrefixIndex:
    windows, offsets, hashes = block.shingles()
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sent_shingles = texts.sparkSession.sparkContext.broadcast(unique_hashes)
    count_fn = partial(
        _count_shingles, sent_block=sent_block, sent_shingles=sent_shingles
    )
    partial_counts_df = texts.select("text").mapInArrow(
        count_fn, "shingle bigint, uses bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("shingle").agg(F.sum("uses").alias("uses")).toArrow()
    )
    sent_shingles.unpersist()
    frequencies = np.zeros(len(unique_hashes), np.int64)
    frequencies[total_counts["shingle"].to_numpy()] = total_counts["uses"].to_numpy()

    # The sort keeps each window's shingles contiguous, so `offsets` also gives their frequency rank within the window.
    frequency_order = np.lexsort(
        (np.bincount(shingle_ids)[shingle_ids], frequencies[shingle_ids], windows)
    )
    num_shingles = _shingle_count(np.diff(block.firsts))
    prefix = frequency_order[
        offsets
        <= (num_shingles - _min_shared_shingles(num_shingles, containment))[windows]
    ]
    prefix = prefix[np.argsort(hashes[prefix], kind="stable")]
    starts = np.flatnonzero(arrays.run_starts(hashes[prefix]))
    return _PrefixIndex(
        hashes[prefix][starts],
        np.append(starts, len(prefix)),
        windows[prefix],
        offsets[prefix],
    )


def _shingle_count(num_words: np.ndarray) -> np.ndarray:
    return np.maximum(num_words - SHINGLE_WORDS + 1, 1)


def _min_shared_shingles(
    num_shingles: np.ndarray | int, containment: float
) -> np.ndarray:
    return np.ceil(np.round(containment * num_shingles, 9))


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sent_block: Broadcast, sent_shingles: Broadcast
) -> Iterator[pa.RecordBatch]:
    block = _WindowBlock(*sent_block.value)
    shingles = pd.Index(sent_shingles.value)
    frequencies = np.zeros(len(shingles), np.int64)
    for chunk in arrays.row_chunks(batches):
        np.add.at(frequencies, block.search(chunk["text"], shingles)[3], 1)
    yield pa.record_batch(
        {"shingle": np.flatnonzero(frequencies), "uses": frequencies[frequencies > 0]}
    )


def _join_block(
    batches: Iterator[pa.RecordBatch],
    sent_block: Broadcast,
    sent_prefixes: Broadcast,
    containment: float,
) -> Iterator[pa.RecordBatch]:
    block = _WindowBlock(*sent_block.value)
    prefixes = _PrefixIndex(*sent_prefixes.value)
    shingles = pd.Index(prefixes.shingles)
    sizes = np.diff(block.firsts)
    for chunk in arrays.row_chunks(batches):
        words, word_ids, positions, shingle_ids = block.search(chunk["text"], shingles)
        is_hit = np.zeros(len(word_ids), bool)
        matched_pairs = np.empty(0, np.int64)
        for text_ids, starts, windows in _generate_candidates(
            prefixes, sizes, words, positions, shingle_ids
        ):
            offsets = np.arange(sizes[windows[0]])[:, None]
            is_match = _meets_containment(
                word_ids[starts + offsets]
                == block.words[block.firsts[windows] + offsets],
                containment,
            )
            is_hit[starts[is_match] + offsets] = True
            matched_pairs = np.union1d(
                matched_pairs, (text_ids * len(sizes) + windows)[is_match]
            )
        text_ids, windows = np.divmod(matched_pairs, len(sizes))
        hits = np.flatnonzero(is_hit)
        hit_text_ids = np.searchsorted(words.firsts, hits, "right") - 1
        columns = {
            **{name: chunk[name] for name in ROW_KEY},
            "window_ids": arrays.as_lists(
                text_ids, block.window_ids[windows], len(chunk)
            ),
            "hit_words": arrays.as_lists(
                hit_text_ids,
                (hits - words.firsts[hit_text_ids]).astype(np.int32),
                len(chunk),
            ),
        }
        yield pa.record_batch(columns).take(np.unique(text_ids))


def _generate_candidates(
    prefixes: _PrefixIndex,
    sizes: np.ndarray,
    words: TokenizedTexts,
    positions: np.ndarray,
    shingle_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join the prefix shingles found at `positions` with their windows, then apply the length and position filters.

    Yields bounded batches of (text indices, start positions, window indices). All windows in a batch are the same size.
    """
    posting_counts = prefixes.firsts[shingle_ids + 1] - prefixes.firsts[shingle_ids]
    for batch in arrays.bounded_slices(posting_counts, _CANDIDATES_PER_STEP):
        probes, posting_offsets = arrays.expand_counts(posting_counts[batch])
        postings = prefixes.firsts[shingle_ids[batch][probes]] + posting_offsets
        shingle_pos = positions[batch][probes]
        windows = prefixes.windows[postings]
        starts = shingle_pos - prefixes.offsets[postings]
        text_ids = np.searchsorted(words.firsts, shingle_pos, "right") - 1
        max_starts = words.counts[text_ids] - sizes[windows]
        relative_starts = starts - words.firsts[text_ids]
        in_bounds = (
            (max_starts >= 0) & (relative_starts >= 0) & (relative_starts <= max_starts)
        )
        for size in np.unique(sizes[windows[in_bounds]]):
            mask = in_bounds & (sizes[windows] == size)
            yield text_ids[mask], starts[mask], windows[mask]


def _meets_containment(word_matches: np.ndarray, containment: float) -> np.ndarray:
    """Check which candidates have enough matching shingles. Each column compares a span with a window word by word."""
    shingle_matches = arrays.rolling_reduce(
        word_matches, min(len(word_matches), SHINGLE_WORDS), np.logical_and
    )
    return shingle_matches.sum(axis=0) >= _min_shared_shingles(
        len(shingle_matches), containment
    )


def _word_count(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            TokenizedTexts.of(chunk, _ALPHANUMERIC_TABLE).counts
            for chunk in arrays.text_chunks(texts)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(sanitize_text(text))
