"""Shared NumPy helpers for executor tasks: text chunking, tokenization and rolling hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `CHUNK_BYTES`, so task memory depends only on the longest text."""
    return (
        texts[chunk_slice]
        for chunk_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        )
    )


def row_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column, like `text_chunks`."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), limit
            )
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group ID and position within its group, given `counts[i]` items in group `i`."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(counts)[group_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Input must be ordered by group, with ascending starts and ends."""
    is_new_span = run_starts(group_ids)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)], group_ids[is_new_span]


def as_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list for each of `num_groups` groups. Values must be sorted by group."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def as_spans(starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove spans from the texts in `data`. Spans must be sorted, disjoint and each contained in a single text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return to_binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a table for `TokenizedTexts.of` that maps `separators` to spaces and optionally lowercases A-Z."""
    all_bytes = bytes(range(256))
    table = all_bytes.translate(bytes.maketrans(separators, b" " * len(separators)))
    return table.lower() if lower else table


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    `data` holds all words, each followed by one space. Word `w` starts at byte `offsets[w]`, and text `t` starts at
    word `firsts[t]`. Both arrays have an extra trailing entry marking the end.
    """

    data: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> TokenizedTexts:
        raw, text_offsets = flatten_bytes(texts)
        data = np.frombuffer(
            np.insert(raw, text_offsets[1:], _SPACE).tobytes().translate(table),
            np.uint8,
        )
        in_word = data != _SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        text_starts = np.searchsorted(
            np.flatnonzero(after_word), text_offsets + np.arange(len(text_offsets))
        )
        data = data[in_word | after_word]
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def as_array(self) -> pa.BinaryArray:
        """Return the words as a binary array, each including its trailing space."""
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        encoded = self.as_array().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        text_ids, positions = expand_counts(np.maximum(self.counts - width + 1, 0))
        return text_ids, self.firsts[text_ids] + positions


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) steps. The ranges being combined may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit values using the SplitMix64 multipliers."""
    mixed = left + np.uint64(0x9E3779B97F4A7C15)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values."""
    return rolling_reduce(values.astype(np.uint64, copy=False), width, chain_hashes)
