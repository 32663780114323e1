"""Column-wise construction of the Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array.

Implements the algorithm for string collections by Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). Strings are right-aligned, and iteration j inserts every string's suffix
of length j. The partial BWT and LCP arrays are stored in a file that each iteration reads sequentially while writing
the next one, so only one collection's arrays are in memory at a time.

The cost of an iteration is proportional to everything inserted so far, so the algorithm suits many short strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from filmstrata.llm.arrays import flatten_bytes

# Symbols are encoded as byte + 1, which cannot overflow because UTF-8 never uses byte 255.
END_MARKER = 0


class SuffixIndex(NamedTuple):
    """The sorted suffixes of a collection, including empty suffixes, with ties broken by string index.

    Suffix `i` starts at byte `starts[i]` of string `strings[i]`. `transform[i]` is the preceding symbol (the BWT), and
    `common[i]` is its LCP length in bytes with the previous suffix, capped at the requested depth.
    """

    transform: np.ndarray
    common: np.ndarray
    strings: np.ndarray
    starts: np.ndarray


def index_collections(
    collections: Sequence[pa.Array], depth: int, folder: str
) -> Iterator[SuffixIndex]:
    """Yield a suffix index for each collection of UTF-8 fragments.

    Intermediate files are written to a temporary directory under the URI `folder`.
    """
    builders = [_IndexBuilder(strings, depth) for strings in collections]
    max_length = max(builder.lengths.max() for builder in builders)
    fs, base_path = FileSystem.from_uri(folder)
    temp_dir = f"{base_path}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        with fs.open_output_stream(f"{temp_dir}/0") as writer:
            for builder in builders:
                writer.writelines(builder.empty_suffixes())
        for length in range(1, max_length + 1):
            previous_path = f"{temp_dir}/{length - 1}"
            with fs.open_input_stream(previous_path) as reader, fs.open_output_stream(
                f"{temp_dir}/{length}"
            ) as writer:
                for builder in builders:
                    writer.writelines(
                        builder.insert_suffixes(length, *builder.read(reader))
                    )
            fs.delete_file(previous_path)
        with fs.open_input_stream(f"{temp_dir}/{max_length}") as reader:
            for builder in builders:
                yield builder.locate(*builder.read(reader))
    finally:
        fs.delete_dir(temp_dir)


class _IndexBuilder:
    """In-memory state for one collection: the active strings (`growing`) and the `rows` of their longest suffixes."""

    def __init__(self, strings: pa.Array, depth: int):
        self.data, offsets = flatten_bytes(strings)
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        self.depth = depth
        self.depth_type = np.min_scalar_type(depth)
        self.size = len(strings)
        self.growing = self.rows = np.arange(self.size)

    def empty_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        return self._column(0), np.zeros(self.size, self.depth_type)

    def read(self, file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        bwt = np.frombuffer(file.read_buffer(self.size), np.uint8)
        return bwt, np.frombuffer(
            file.read_buffer(self.size * self.depth_type.itemsize), self.depth_type
        )

    def insert_suffixes(
        self, length: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert all suffixes of the given `length` and return the updated BWT and LCP arrays."""
        symbols = bwt[self.rows]
        symbol_order = _last_to_first(symbols)
        self.growing, is_latest = self.growing[symbol_order], np.zeros(self.size, bool)
        is_latest[self.rows] = True
        if not len(symbol_order):
            self.rows = symbol_order
            return bwt, lcp

        # The non-empty suffix of rank r is the BWT symbol at source_rows[r], followed by that row's suffix.
        source_rows = _last_to_first(bwt)
        ranks = np.flatnonzero(is_latest.take(source_rows))
        self.rows, self.size = ranks + len(self.lengths), self.size + len(ranks)
        is_existing = np.ones(self.size, bool)
        is_existing[self.rows] = False
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.zeros(self.size, self.depth_type)
        new_bwt[is_existing], new_bwt[self.rows], new_lcp[is_existing] = (
            bwt,
            self._column(length),
            lcp,
        )

        # For newly adjacent suffixes with the same first symbol, LCP = 1 + the minimum LCP between their source rows.
        affected_ranks = np.concatenate(
            [ranks[ranks > 0], ranks[ranks < len(source_rows) - 1] + 1]
        )
        previous_rows = source_rows[affected_ranks - 1]
        current_rows = source_rows[affected_ranks]
        same_symbol = bwt[previous_rows] == bwt[current_rows]
        min_lcp = _range_minima(
            lcp, previous_rows[same_symbol] + 1, current_rows[same_symbol]
        )
        new_lcp[affected_ranks[same_symbol] + len(self.lengths)] = (
            np.minimum(min_lcp, self.depth - 1) + 1
        )
        return new_bwt, new_lcp

    def locate(self, bwt: np.ndarray, lcp: np.ndarray) -> SuffixIndex:
        """Recover the suffix array by traversing each string backwards with the final BWT's LF mapping."""
        string_ids, starts, lf_mapping = np.empty((3, self.size), np.int32)
        lf_mapping[_last_to_first(bwt)] = np.arange(len(self.lengths), self.size)
        active_ids = rows = np.arange(len(self.lengths))
        for length in range(self.lengths.max() + 1):
            string_ids[rows], starts[rows] = (
                active_ids,
                self.lengths[active_ids] - length,
            )
            has_more = self.lengths[active_ids] > length
            active_ids = active_ids[has_more]
            rows = lf_mapping[rows[has_more]]
        return SuffixIndex(bwt, lcp, string_ids, starts)

    def _column(self, length: int) -> np.ndarray:
        """Return the symbol preceding each active string's suffix of the given `length`."""
        symbols = np.full(len(self.growing), END_MARKER, np.uint8)
        in_bounds = self.lengths[self.growing] > length
        symbols[in_bounds] = (
            self.data[self.ends[self.growing[in_bounds]] - length - 1] + 1
        )
        return symbols


def _last_to_first(symbols: np.ndarray) -> np.ndarray:
    """Return the indices of all symbols except end markers, stably sorted by symbol."""
    return np.argsort(symbols, kind="stable")[
        len(symbols) - np.count_nonzero(symbols) :
    ]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # `reduceat` also reduces from each range's end to the next range's start. Descending order makes those steps free.
    descending_order = np.argsort(-starts)
    minima = np.empty(len(starts), values.dtype)
    minima[descending_order] = np.minimum.reduceat(
        values, np.column_stack([starts, ends])[descending_order].ravel()
    )[::2]
    return np.minimum(minima, values[ends])
