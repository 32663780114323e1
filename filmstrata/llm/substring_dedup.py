"""Deduplicate long passages across documents, using fixed-size blocks as anchors.

With blocks half the window size, any passage of `window` words contains a complete block of its document. The steps:

1. Index: split every document into non-overlapping blocks.
2. Probe: look up every block-sized word n-gram in the index of the other documents' blocks.
3. Extend: expand each hit and its matching block to every full window that contains it. When two documents share
   an extension, the later document's is a duplicate. Overlapping duplicates are merged into maximal spans.

Extension is not pairwise, since a block may be shared by a million documents. All its hits are extended at once and
grouped by extension hash (64 bits within a shard), which finds the same duplicates in linear time.

There is one probe per word, too many to shuffle as rows. Tasks emit them as packed arrays, one per shard of the hash
space, and the shard count is chosen so that each shard fits in a task's memory. Each task first resolves duplicate
hashes among its own documents and emits each hash only once, so a common passage doesn't cause shard skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm import arrays
from filmstrata.llm.arrays import TokenizedTexts
from filmstrata.llm.corpus import store, sanitize_text
from filmstrata.session import shuffle_partitions

WINDOW_WORDS = 50
TEXT_BYTES_PER_SHARD = 8 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_ENTRIES_PER_STEP = 1 << 18
_CASE_SENSITIVE_TABLE = arrays.make_translation_table(arrays.WHITESPACE, lower=False)
_BLOCKS, _PROBES, _EXTENSIONS, _SETTLED = range(4)
_PACKETS_SCHEMA = "shard bigint, kind bigint, hashes binary, doc_ids binary"
_MATCHES_SCHEMA = "doc_id bigint, hash bigint"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, spans array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `n_words`, the maximal removed word `spans` (`start`, `end`) and `kept_text` for each row.

    Words are split on ASCII whitespace and compared exactly; the remaining words are joined by single spaces. A word
    is removed if it is part of `window` consecutive words that also occur in a document with a smaller id. The first
    document therefore keeps every occurrence of a passage, and rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching. A null text has no words.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    block = (window + 1) // 2
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    texts_with_id = texts.where(F.isnotnull("doc_id"))
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(documents.sparkSession)
    shards = num_partitions * max(
        1, math.ceil(total_bytes / shard_bytes / num_partitions)
    )

    packets = texts_with_id.mapInArrow(
        partial(_emit_blocks_and_probes, block=block, shards=shards), _PACKETS_SCHEMA
    )
    hits = _search_shards(packets, _probe_index)
    extend = partial(_emit_extensions, block=block, window=window, shards=shards)
    duplicates = _search_shards(
        texts_with_id.join(hits, "doc_id").mapInArrow(extend, _PACKETS_SCHEMA),
        _find_duplicate_extensions,
    )

    # Use the text hash as the join key for null ids to avoid skew. Any matches on that key are discarded.
    keyed = texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    joined = keyed.join(duplicates.withColumnRenamed("doc_id", "key"), "key", "left")
    joined = joined.select(
        "doc_id", "text", F.when(F.isnotnull("doc_id"), F.col("hashes")).alias("hashes")
    )
    return joined.mapInArrow(
        partial(_remove_matched_spans, window=window), _RESULT_SCHEMA
    )


class _HashEntries(NamedTuple):
    """Parallel arrays of word n-gram hashes and the ids of the documents that contain them."""

    hashes: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[_HashEntries]) -> _HashEntries:
        return cls(
            *map(
                np.concatenate,
                zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *parts),
            )
        )

    def pick(self, selector: np.ndarray | slice) -> _HashEntries:
        return _HashEntries(self.hashes[selector], self.doc_ids[selector])

    def earliest(self) -> tuple[_HashEntries, np.ndarray, np.ndarray]:
        """Return distinct hashes with their minimum doc id, inverse indices and a mask of entries with a larger id."""
        encoded = pa.array(self.hashes).dictionary_encode()
        inverse = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, inverse, self.doc_ids)
        return (
            _HashEntries(encoded.dictionary.to_numpy(), min_doc_ids),
            inverse,
            self.doc_ids > min_doc_ids[inverse],
        )


def _pack(entries: _HashEntries, shards: np.ndarray, kind: int) -> pa.RecordBatch:
    """Serialize the entries into one row per destination shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(arrays.run_starts(shards[order]))
    payload = {
        name: arrays.to_binary_array(
            values.view(np.uint8), np.append(shard_starts, len(order)) * values.itemsize
        )
        for name, values in entries.pick(order)._asdict().items()
    }
    header = {
        "shard": shards[order[shard_starts]].astype(np.int64),
        "kind": np.full(len(shard_starts), kind),
    }
    return pa.record_batch(header | payload)


def _unpack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, _HashEntries]]:
    """Yield (shard, kind, entries) for each run of packets with the same shard and kind."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_starts(shards) | arrays.run_starts(kinds)),
                len(batch),
            ]
        ):
            hashes, doc_ids = (
                arrays.flatten_bytes(batch[name][start:end])[0]
                for name in _HashEntries._fields
            )
            is_32_bit = kinds[start] in (_BLOCKS, _PROBES)
            hashes = (
                hashes.view(np.uint32) | np.uint64(shards[start] << 32)
                if is_32_bit
                else hashes.view(np.uint64)
            )
            yield shards[start], kinds[start], _HashEntries(
                hashes, doc_ids.view(np.int64)
            )


def _pack_local_matches(entries: _HashEntries, shards: int) -> pa.RecordBatch:
    """Serialize matches already resolved within a task. Any shard can pass them through."""
    return _pack(
        entries, np.full(len(entries.hashes), entries.hashes.sum() % shards), _SETTLED
    )


def _hash_ngrams(word_hashes: np.ndarray, block: int, shards: int) -> np.ndarray:
    """Hash every n-gram of `block` words. The upper 32 bits are the shard id, so only the lower 32 need shuffling."""
    hashes = arrays.rolling_hashes(word_hashes, block)
    return (hashes >> 32) * shards >> 32 << 32 | hashes & 0xFFFFFFFF


def _emit_blocks_and_probes(
    batches: Iterator[pa.RecordBatch], block: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.row_chunks(batches, _TEXT_BYTES_PER_BATCH):
        words = TokenizedTexts.of(chunk["text"], _CASE_SENSITIVE_TABLE)
        row_idx, starts = words.windows(block)
        ngrams = _HashEntries(
            _hash_ngrams(words.hashes(), block, shards)[starts],
            chunk["doc_id"].to_numpy()[row_idx],
        )
        distinct, inverse, is_duplicate = ngrams.earliest()
        is_shared, is_block = np.zeros((2, len(distinct.hashes)), bool)
        is_shared[inverse[is_duplicate]] = is_block[
            inverse[(starts - words.firsts[row_idx]) % block == 0]
        ] = True
        yield _pack_local_matches(ngrams.pick(is_shared[inverse]), shards)
        for kind, (hashes, doc_ids) in (
            (_BLOCKS, distinct.pick(is_block)),
            (_PROBES, distinct.pick(~is_block)),
        ):
            yield _pack(
                _HashEntries(hashes.astype(np.uint32), doc_ids), hashes >> 32, kind
            )


def _probe_index(packets: Iterator[tuple[int, _HashEntries]]) -> Iterator[_HashEntries]:
    """Yield a shard's n-grams that match another document's block, and those blocks. Only the index stays in memory."""
    blocks = _HashEntries.joined([])
    index, inverse, _ = blocks.earliest()
    was_hit = np.zeros(0, bool)
    for kind, group in groupby(packets, itemgetter(0)):
        if kind == _BLOCKS:
            blocks = _HashEntries.joined(entries for _, entries in group)
            index, inverse, is_duplicate = blocks.earliest()
            was_hit = (
                np.bincount(inverse[is_duplicate], minlength=len(index.hashes)) > 0
            )
            continue
        for probes in _batch_entries(entries for _, entries in group):
            match_idx = (
                pc.index_in(probes.hashes, pa.array(index.hashes))
                .fill_null(-1)
                .to_numpy()
            )
            probes = probes.pick(match_idx >= 0)
            match_idx = match_idx[match_idx >= 0]
            in_other_doc = was_hit[match_idx] | (
                probes.doc_ids != index.doc_ids[match_idx]
            )
            was_hit[match_idx[in_other_doc]] = True
            yield probes.pick(in_other_doc)
    yield blocks.pick(was_hit[inverse])


def _emit_extensions(
    batches: Iterator[pa.RecordBatch], block: int, window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.row_chunks(batches, _TEXT_BYTES_PER_BATCH):
        words = TokenizedTexts.of(chunk["text"], _CASE_SENSITIVE_TABLE)
        word_hashes = words.hashes()
        row_idx, hits = _locate_matches(
            chunk["hashes"], words, block, _hash_ngrams(word_hashes, block, shards)
        )
        row_idx, starts = _extend_hits(words, row_idx, hits, block, window)
        extensions = _HashEntries(
            arrays.rolling_hashes(word_hashes, window)[starts],
            chunk["doc_id"].to_numpy()[row_idx],
        )
        distinct, inverse, is_duplicate = extensions.earliest()
        shard_ids = np.empty(len(distinct.hashes), np.uint64)
        shard_ids[inverse] = _hash_ngrams(~word_hashes, window, shards)[starts] >> 32
        yield _pack_local_matches(extensions.pick(is_duplicate), shards)
        yield _pack(distinct, shard_ids, _EXTENSIONS)


def _extend_hits(
    words: TokenizedTexts,
    row_idx: np.ndarray,
    hits: np.ndarray,
    block: int,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word index of every window that contains a hit, from left to right."""
    leftmost = np.maximum(hits - (window - block), words.firsts[row_idx])
    rightmost = np.minimum(hits, words.firsts[row_idx + 1] - window)
    in_bounds = leftmost <= rightmost
    starts, ends, row_idx = arrays.merge_spans(
        leftmost[in_bounds], rightmost[in_bounds] + 1, row_idx[in_bounds]
    )
    span_idx, offsets = arrays.expand_counts(ends - starts)
    return row_idx[span_idx], starts[span_idx] + offsets


def _find_duplicate_extensions(
    packets: Iterator[tuple[int, _HashEntries]],
) -> Iterator[_HashEntries]:
    """Yield a shard's extensions that occur in an earlier document. Only the earliest per hash stays in memory."""
    seen = _HashEntries.joined([])
    for batch in _batch_entries(entries for _, entries in packets):
        entries = _HashEntries.joined([seen, batch])
        seen, _, is_duplicate = entries.earliest()
        yield entries.pick(is_duplicate)


def _batch_entries(parts: Iterable[_HashEntries]) -> Iterator[_HashEntries]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        if (count := count + len(part.hashes)) >= _ENTRIES_PER_STEP:
            yield _HashEntries.joined(buffer)
            buffer, count = [], 0
    if count:
        yield _HashEntries.joined(buffer)


def _search_shards(
    packets: DataFrame,
    search_fn: Callable[[Iterator[tuple[int, _HashEntries]]], Iterator[_HashEntries]],
) -> DataFrame:
    """Shuffle packets by shard, apply `search_fn` to each shard and materialize the matched `hashes` per `doc_id`."""

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[_HashEntries]:
        for (_, is_resolved), group in groupby(
            _unpack(batches), lambda packet: (packet[0], packet[1] == _SETTLED)
        ):
            unpacked = ((kind, entries) for _, kind, entries in group)
            yield from (
                map(itemgetter(1), unpacked) if is_resolved else search_fn(unpacked)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _batch_entries(iter_matches(batches)):
            yield pa.record_batch(
                {"doc_id": entries.doc_ids, "hash": entries.hashes.view(np.int64)}
            )

    partitioned = packets.repartitionById(
        shuffle_partitions(packets.sparkSession), F.col("shard").cast("int")
    )
    matches = partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )
    return store(matches.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))


def _locate_matches(
    matches: pa.ListArray, words: TokenizedTexts, width: int, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word index of each `width`-word n-gram whose hash is in its row's `matches`."""
    row_idx, starts = words.windows(width)
    match_row_idx = np.repeat(
        np.arange(len(matches), dtype=np.uint64),
        matches.value_lengths().fill_null(0).to_numpy(),
    )
    match_keys = arrays.chain_hashes(
        matches.flatten().to_numpy().view(np.uint64), match_row_idx
    )
    is_match = pc.is_in(
        arrays.chain_hashes(hashes[starts], row_idx.view(np.uint64)),
        pa.array(match_keys),
    )
    is_match = is_match.to_numpy(zero_copy_only=False)
    return row_idx[is_match], starts[is_match]


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.row_chunks(batches):
        words = TokenizedTexts.of(chunk["text"], _CASE_SENSITIVE_TABLE)
        row_idx, starts = _locate_matches(
            chunk["hashes"],
            words,
            window,
            arrays.rolling_hashes(words.hashes(), window),
        )
        starts, ends, row_idx = arrays.merge_spans(starts, starts + window, row_idx)
        spans = arrays.as_spans(
            starts - words.firsts[row_idx], ends - words.firsts[row_idx]
        )
        kept_bytes = arrays.remove_spans(
            words.data,
            words.offsets[words.firsts],
            words.offsets[starts],
            words.offsets[ends],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "spans": arrays.as_lists(row_idx, spans, len(chunk)),
                "kept_text": pc.ascii_rtrim(kept_bytes.view(pa.string()), " "),
            }
        )
