"""Remove every long byte string that occurs more than once, using suffix arrays.

A window is `length` consecutive bytes of one text. It is a duplicate if and only if its suffix has a common prefix of
that length with a neighbour in the suffix array, which `burrows_wheeler` builds column by column. That takes one
iteration per byte of the longest string, so Spark first splits the corpus into independent collections of short
strings:

1. A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so equal windows have equal
   anchors. Texts are split into overlapping pieces, each covering consecutive windows with the same anchor.
2. A piece is a candidate if its anchor occurs more than once. No other piece can contain a duplicate.
3. Identical pieces, identified by two 64-bit hashes, are counted before the shuffle and sorted only once.
4. Hot anchors (too many distinct pieces) have their pieces split again by longer anchors, up to whole windows.
5. The suffixes of each anchor's pieces are sorted together to find false positives: windows that occur only once.
   The anchor itself is first compressed to a short tag, which saves a third of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from filmstrata.llm import arrays
from filmstrata.llm.burrows_wheeler import SuffixIndex, index_collections
from filmstrata.llm.corpus import (
    ROW_KEY,
    row_key,
    store,
    materialize_step,
    sanitize_text,
)
from filmstrata.llm.expressions import let
from filmstrata.operators.joins import join_skewed
from filmstrata.session import shuffle_partitions
from filmstrata.sources.scratch import scratch_folder

REPEAT_BYTES = 200
PIECES_PER_ANCHOR = 512
_PIECES_PER_COLLECTION = 512
_COLLECTIONS_PER_FILE = 32
_WINDOWS_PER_STEP = 1 << 15
# A tag is a marker byte that never occurs in UTF-8, followed by a base-128 id.
_TAG_MARK, _TAG_BYTES = 254, 5
_POSITION_SCHEMA = "row_id bigint, row_version int, start int"
_PIECES_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, copies bigint, text binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a `length`-byte window that also occurs at another position,
    in the same text or another. All occurrences are removed, including the first, and a span boundary may split a
    multi-byte character. Every row is a separate document regardless of its id, so repeated rows count as duplicates.
    A null text is treated as empty, and texts shorter than `length` are unchanged. `pieces_per_anchor` limits how
    many pieces must be processed in the same task and does not affect the result.
    """
    if length < 1 or pieces_per_anchor < 1:
        raise ValueError("length and pieces_per_anchor must be positive")
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        *row_key(),
        sanitize_text().cast("binary").alias("text"),
    )
    candidates = materialize_step(texts, partial(_find_candidates, length=length))
    false_positives = materialize_step(
        candidates,
        partial(
            _find_false_positives, texts=texts, length=length, limit=pieces_per_anchor
        ),
    )
    runs = candidates.select(*false_positives.columns, F.lit(1).alias("sign")).union(
        false_positives.withColumn("sign", F.lit(-1))
    )
    runs_per_text = runs.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "windows", "sign")).alias("runs")
    )
    joined = texts.join(runs_per_text, ROW_KEY, "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(
        partial(_remove_duplicate_windows, length=length), _RESULT_SCHEMA
    )


def _anchor_lengths(length: int) -> list[int]:
    return sorted(
        {length - margin for margin in (length // 2, length // 8, length // 32, 0)}
    )


def _find_candidates(texts: DataFrame, length: int) -> DataFrame:
    """Return pieces that may contain duplicates, flagged `open` if their anchor has differing or periodic pieces."""
    schema = f"{_POSITION_SCHEMA}, windows int, anchor bigint, digest bigint, periodic boolean"
    pieces = store(
        texts.drop("doc_id").mapInArrow(
            partial(_describe_pieces, length=length), schema
        )
    )
    anchor_stats = pieces.groupBy("anchor").agg(
        F.count("*").alias("pieces"),
        F.expr("min(digest) != max(digest) OR bool_or(periodic) AS open"),
    )
    return join_skewed(
        pieces.drop("periodic"),
        anchor_stats.where("pieces > 1 OR open").drop("pieces"),
        "anchor",
    )


def _find_false_positives(
    candidates: DataFrame, texts: DataFrame, length: int, limit: int
) -> DataFrame:
    """Return the runs of candidate windows that occur only once."""
    spark = texts.sparkSession
    distinct = _count_copies(
        candidates.where("open").drop("open").withColumn("copies", F.lit(1)), "digest"
    )
    pieces_per_text = distinct.groupBy(*ROW_KEY).agg(
        F.expr("collect_list(struct(start, windows, anchor, copies)) AS own")
    )
    source_texts = texts.join(pieces_per_text, ROW_KEY).dropDuplicates(ROW_KEY)

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "own",
            lambda piece: piece.withField(
                "text", text.substr(piece.start + 1, piece.windows + length - 1)
            ),
        )

    # Extract the substrings before exploding, otherwise every output row would copy the full text.
    pieces = store(
        source_texts.select(
            *ROW_KEY, F.inline(let(F.col("text"), extract_pieces))
        ).drop("windows")
    )
    pieces = _split_hot_anchors(pieces, length, limit)
    sorted_pieces = pieces.repartition(
        shuffle_partitions(spark), "anchor"
    ).sortWithinPartitions("anchor")
    folder = scratch_folder(spark, "suffixes")
    find_unique = partial(
        _find_unique_windows, length=length, folder=folder.uri(folder.path)
    )
    return sorted_pieces.mapInArrow(find_unique, f"{_POSITION_SCHEMA}, windows int")


def _count_copies(pieces: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate pieces by anchor and `content_col`, summing their `copies`."""
    position_cols = [
        name for name in pieces.columns if name not in ("anchor", content_col, "copies")
    ]
    agg_exprs = F.sum("copies").alias("copies"), F.min(F.struct(*position_cols)).alias(
        "one"
    )
    return (
        pieces.groupBy("anchor", content_col)
        .agg(*agg_exprs)
        .select("anchor", content_col, "copies", "one.*")
    )


def _split_hot_anchors(pieces: DataFrame, length: int, limit: int) -> DataFrame:
    """Re-split the pieces of hot anchors to reduce skew. All windows are preserved, and equal ones stay together."""
    completed = []
    for anchor_length in _anchor_lengths(length)[1:]:
        hot_anchors = store(
            pieces.groupBy("anchor").count().where(F.col("count") > limit)
        )
        if hot_anchors.isEmpty():
            break
        joined = store(join_skewed(pieces, hot_anchors, "anchor", "left"))
        completed.append(joined.where(F.isnull("count")).drop("count"))
        refine = partial(_refine_pieces, length=length, anchor_length=anchor_length)
        refined = joined.where(F.isnotnull("count")).mapInArrow(refine, _PIECES_SCHEMA)
        pieces = store(_count_copies(refined, "text"))
    return reduce(DataFrame.unionByName, completed, pieces)


def _split_by_anchor(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Split texts into pieces and return each piece's row index, offset within its text, anchor and bytes."""
    data, offsets = arrays.flatten_bytes(texts)
    changes, anchors = _anchor_changes(data, length, anchor_length)
    stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    boundaries = np.unique(np.concatenate([changes, offsets, stops]))
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    # Only repetitive text keeps the same anchor for more consecutive windows than this.
    max_windows = length - anchor_length + 1
    run_idx, piece_idx = arrays.expand_counts(
        np.where(
            boundaries[:-1] < stops[row_idx], -(-np.diff(boundaries) // max_windows), 0
        )
    )
    starts = boundaries[run_idx] + piece_idx * max_windows
    ends = np.minimum(starts + max_windows, boundaries[run_idx + 1]) + length - 1
    raw = data.tobytes()
    pieces = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return (
        row_idx[run_idx],
        starts - offsets[row_idx[run_idx]],
        anchors[np.searchsorted(changes, starts, "right") - 1],
        pieces,
    )


def _anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and anchor of each window whose anchor differs from the previous window's."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        hashes = arrays.rolling_hashes(
            data[start : start + _WINDOWS_PER_STEP + length - 1], anchor_length
        )
        min_hashes = arrays.rolling_reduce(
            hashes.view(np.int64), length - anchor_length + 1, np.minimum
        )
        changes = np.flatnonzero(arrays.run_starts(min_hashes))
        positions.append(start + changes)
        anchors.append(min_hashes[changes])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    is_change = arrays.run_starts(anchors)
    return positions[is_change], anchors[is_change]


def _describe_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.row_chunks(batches):
        row_idx, starts, anchors, pieces = _split_by_anchor(
            chunk["text"], length, _anchor_lengths(length)[0]
        )
        # All windows of a piece contain its middle section. If two are equal, that section recurs at a later offset.
        is_periodic = [
            piece.find(piece[-length:length], len(piece) - length + 1) >= 0
            for piece in pieces
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_idx) for name in ROW_KEY},
                "start": starts.astype(np.int32),
                "windows": np.fromiter(map(len, pieces), np.int32) - (length - 1),
                "anchor": anchors,
                "digest": np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64).view(
                    np.int64
                ),
                "periodic": np.array(is_periodic, bool),
            }
        )


def _refine_pieces(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.row_chunks(batches):
        row_idx, starts, anchors, pieces = _split_by_anchor(
            chunk["text"], length, anchor_length
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_idx) for name in ROW_KEY},
                "start": (chunk["start"].to_numpy()[row_idx] + starts).astype(np.int32),
                "anchor": anchors,
                "copies": chunk["copies"].take(row_idx),
                "text": pa.array(pieces, pa.binary()),
            }
        )


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by anchor into small batches, never splitting an anchor across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > _PIECES_PER_COLLECTION:
            anchors = buffer["anchor"].to_numpy()
            end = int(
                np.searchsorted(anchors, anchors[_PIECES_PER_COLLECTION - 1], "right")
            )
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], length: int, folder: str
) -> Iterator[pa.RecordBatch]:
    for collections in batched(_batch_by_anchor(batches), _COLLECTIONS_PER_FILE):
        texts, widths = zip(
            *(_compress_anchors(pieces["text"], length) for pieces in collections)
        )
        for index, pieces, width in zip(
            index_collections(texts, length, folder), collections, widths, strict=True
        ):
            yield _find_unique_runs(pieces, index, width, length)


def _compress_anchors(pieces: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Replace each piece's anchor bytes with a short tag, and return the pieces and their new window widths.

    Every window contains the whole anchor, so window equality is preserved. An anchor that occurs twice in any piece
    is left uncompressed in all pieces.
    """
    anchor_length, (data, offsets) = _anchor_lengths(length)[0], arrays.flatten_bytes(
        pieces
    )
    piece_idx, positions = arrays.expand_counts(np.diff(offsets) - anchor_length + 1)
    starts = offsets[piece_idx] + positions
    hashes = arrays.rolling_hashes(data, anchor_length).view(np.int64)[starts]
    anchors = np.minimum.reduceat(hashes, np.flatnonzero(positions == 0))
    is_anchor = hashes == anchors[piece_idx]
    is_tagged = ~np.isin(anchors, anchors[np.bincount(piece_idx[is_anchor]) > 1]) & (
        anchor_length > _TAG_BYTES
    )
    starts = starts[is_anchor & is_tagged[piece_idx]]
    _, tag_ids = np.unique(
        data[starts[:, None] + np.arange(anchor_length)], axis=0, return_inverse=True
    )
    data = data.copy()
    data[starts] = _TAG_MARK
    data[starts[:, None] + np.arange(1, _TAG_BYTES)] = (
        tag_ids.reshape(-1, 1) >> 7 * np.arange(_TAG_BYTES - 1) & 127
    )
    compressed = arrays.remove_spans(
        data, offsets, starts + _TAG_BYTES, starts + anchor_length
    )
    return compressed, length - is_tagged * (anchor_length - _TAG_BYTES)


def _find_unique_runs(
    pieces: pa.RecordBatch, index: SuffixIndex, widths: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the runs of windows in single-copy pieces that are not a prefix of either adjacent sorted suffix."""
    window_counts = np.where(
        pieces["copies"].to_numpy() == 1,
        pc.binary_length(pieces["text"]).to_numpy() - length + 1,
        0,
    )
    max_lcp = np.maximum(index.common, np.roll(index.common, -1))
    is_unique = (index.starts < window_counts[index.strings]) & (
        max_lcp < widths[index.strings]
    )
    piece_idx, starts = np.divmod(
        np.sort(
            index.strings[is_unique].astype(np.int64) * length + index.starts[is_unique]
        ),
        length,
    )
    starts, ends, piece_idx = arrays.merge_spans(starts, starts + 1, piece_idx)
    return pa.record_batch(
        {
            **{name: pieces[name].take(piece_idx) for name in ROW_KEY},
            "start": (pieces["start"].to_numpy()[piece_idx] + starts).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
        }
    )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove the candidate windows (sign 1) that are not false positives (sign -1)."""
    for chunk in arrays.row_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        starts, window_counts, signs = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        starts = starts + np.repeat(
            offsets[:-1], chunk["runs"].value_lengths().fill_null(0).to_numpy()
        )
        boundaries, inverse = np.unique(
            np.concatenate([starts, starts + window_counts]), return_inverse=True
        )
        duplicate_idx = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.concatenate([signs, -signs]))) > 0
        )
        row_idx = np.searchsorted(offsets, boundaries[duplicate_idx], "right") - 1
        starts, ends, row_idx = arrays.merge_spans(
            boundaries[duplicate_idx],
            boundaries[duplicate_idx + 1] + length - 1,
            row_idx,
        )
        spans = arrays.as_spans(starts - offsets[row_idx], ends - offsets[row_idx])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.as_lists(row_idx, spans, len(chunk)),
                "kept": arrays.remove_spans(data, offsets, starts, ends),
            }
        )
