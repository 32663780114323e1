"""Ratings partitioned into user blocks and movie blocks, for fits that alternate between the two sides.

The ratings are shuffled into their blocks once. After that only vectors move: a step stores an id's vector once for
each group of blocks that holds its partners (the ids it is paired with on the other side), with a bitmask of the
destination blocks. Each task in the next step reads its own block's ratings and filters its group's vectors by that
bitmask. This is the blocking scheme of MLlib's ALS, but for 64-bit ids, and with hot ids spread over all blocks.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.operators.joins import find_hot_keys
from filmstrata.operators.rows import union_all
from filmstrata.session import create_small_df
from filmstrata.sources.scratch import IterationState, materialize

# Each task holds one block in memory, at up to about 100 bytes per pair.
FEWEST_BLOCKS = 8
PAIRS_PER_BLOCK = 16_000_000
PAIRS_PER_BATCH = 65_536
PAIRS_PACKED_AT_ONCE = 500_000

# Blocks that share one copy of a vector. Larger groups use less storage, but their tasks read more unneeded vectors.
BLOCKS_PER_GROUP = 16
_MARKS = np.min_scalar_type(2**BLOCKS_PER_GROUP - 1)

# Each row holds a batch of ids, since passing one row per id to Python would cost more than the fit itself.
# `packed` is an Arrow batch of their ratings, or a matrix of their vectors. For sent vectors, `block` is a group id
# and `marks` holds a bitmask per id, with one bit for each block in that group.
_BATCHES = "part int, block int, ids array<bigint>, packed binary, marks binary"
_RATINGS, _KEPT, _SENT, _HOT_SUMS, _HOT_OWN = range(5)
_SMALL_ROW_GROUPS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RatingBatch(NamedTuple):
    """A batch of ids and their rating pairs.

    Per id: the number of `pairs` and `ratings`, the rating `total`, and its `own` vector. Per pair, ordered by id:
    the mean rating in `values`, and the partner's vector in each matrix of `partners`.
    """

    pairs: np.ndarray
    ratings: np.ndarray
    total: np.ndarray
    own: np.ndarray
    values: np.ndarray
    partners: list[np.ndarray]


class Vectors(NamedTuple):
    """One side's vectors: `kept` for the ids' own blocks, and `sent` to their partners' blocks."""

    kept: DataFrame
    sent: DataFrame


@dataclass(frozen=True)
class RatingBlocks:
    """One side's ratings in `count` blocks. Each id maps to one block, except `hot` ids, which span all blocks."""

    rows: DataFrame
    count: int
    hot: list[int]

    def fit(
        self,
        aggregate: Callable[[RatingBatch], np.ndarray],
        solve: Callable[[np.ndarray], np.ndarray],
        state: IterationState,
        partners: Sequence[DataFrame],
        own: DataFrame | None = None,
        keep: bool = True,
        send: int = 0,
    ) -> Vectors:
        """Compute per-id sums with `aggregate`, pass them to `solve`, and store the solutions in `state`.

        `partners` holds the vectors sent by the other side, and `own` those kept by this side. If `keep` is set, each
        solution is appended to the id's own vector. Its first `send` elements are sent to the partners' blocks.
        """
        inputs = [self.rows, *partners, *([] if own is None else [own])]
        rows = union_all(
            df.withColumn("input", F.lit(index)) for index, df in enumerate(inputs)
        )

        def select_block_inputs(block: int) -> DataFrame:
            block_or_group = f"IF(input BETWEEN 1 AND {len(partners)}, {block // BLOCKS_PER_GROUP}, {block})"
            return rows.where(f"block = {block_or_group}").withColumn(
                "block", F.lit(block)
            )

        tasks = [select_block_inputs(block).coalesce(1) for block in range(self.count)]
        # Without this empty branch, Spark's union would merge the single-partition inputs into one partition.
        tasks.append(rows.where("input = 0 AND block < 0").coalesce(2))
        step = partial(
            _fit_block, aggregate, solve, len(partners), self.hot, keep, send
        )
        stored = state.store(
            reduce(DataFrame.union, tasks).mapInArrow(step, _BATCHES),
            **_SMALL_ROW_GROUPS,
        )
        if self.hot:
            stored = stored.union(
                self._finished(
                    stored.where(F.col("part").isin(_HOT_SUMS, _HOT_OWN)), solve, send
                )
            )
        return Vectors(*(stored.where(f"part = {part}") for part in (_KEPT, _SENT)))

    def unpack(self, kept: DataFrame) -> DataFrame:
        """Unpack the `kept` batches into one row per `id`, with its `vector`."""
        rows = kept.mapInArrow(
            _unpack_vectors, "block int, id bigint, vector array<double>"
        )
        return rows.where(F.col("block") == _block_id("id", self.count)).drop("block")

    def _finished(
        self, partials: DataFrame, solve: Callable[[np.ndarray], np.ndarray], send: int
    ) -> DataFrame:
        """Solve the hot ids' vectors for all blocks. Collects one sum and one vector per hot id and block."""
        sums, own, rows = defaultdict(float), {}, []
        for part, _, ids, packed, _ in sorted(partials.collect()):
            for hot_id, vector in zip(ids, np.frombuffer(packed).reshape(len(ids), -1)):
                if part == _HOT_SUMS:
                    sums[hot_id] += vector
                else:
                    own[hot_id] = vector
        solved = solve(np.array([sums[hot_id] for hot_id in self.hot]))
        kept = np.hstack([[own[hot_id] for hot_id in self.hot], solved])
        sent = {
            "packed": solved[:, :send].tobytes(),
            "marks": (~np.zeros(len(self.hot), _MARKS)).tobytes(),
        }
        for block in range(self.count):
            rows.append(
                {
                    "part": _KEPT,
                    "block": block,
                    "ids": self.hot,
                    "packed": kept.tobytes(),
                    "marks": b"",
                }
            )
        for group in range(math.ceil(self.count / BLOCKS_PER_GROUP)):
            rows.append({"part": _SENT, "block": group, "ids": self.hot, **sent})
        return create_small_df(partials.sparkSession, rows, _BATCHES)


def partition_ratings(pairs: DataFrame, keys: Sequence[str]) -> dict[str, RatingBlocks]:
    """Partition materialized `pairs`, with `ratings` and `actual_rating`, into blocks by each of the two `keys`."""
    spark = pairs.sparkSession
    count = max(FEWEST_BLOCKS, math.ceil(pairs.count() / PAIRS_PER_BLOCK))
    hot = dict(
        zip(
            keys,
            run_in_parallel(
                spark, (partial(_find_hot_ids, pairs.select(key)) for key in keys)
            ),
        )
    )

    def get_block(key: str, partner: str) -> Column:
        return F.when(F.col(key).isin(hot[key]), _block_id(partner, count)).otherwise(
            _block_id(key, count)
        )

    def build_side(key: str, partner: str) -> RatingBlocks:
        rows = pairs.select(
            get_block(key, partner),
            get_block(partner, key),
            key,
            partner,
            "ratings",
            "actual_rating",
        )
        renamed = rows.toDF("block", "reader", "id", "partner", "ratings", "value")
        partitioned = renamed.mapInArrow(
            _pack_by_block, "block int, packed binary"
        ).repartitionById(count, "block")
        indexed = partitioned.mapInArrow(
            partial(_arrange_block, count, hot[partner]), _BATCHES
        )
        return RatingBlocks(materialize(indexed, **_SMALL_ROW_GROUPS), count, hot[key])

    return dict(
        zip(
            keys,
            run_in_parallel(
                spark,
                [partial(build_side, *keys), partial(build_side, *reversed(keys))],
            ),
        )
    )


def initialize_vectors(
    sent: DataFrame, vector: str, state: IterationState
) -> DataFrame:
    """Evaluate the SQL expression `vector` for each `id` in `sent`, and store it in `state` with the same routing."""

    @F.arrow_udf("binary")
    def pack(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [matrix.values.to_numpy().tobytes() for matrix in matrices], pa.binary()
        )

    initialized = sent.withColumn(
        "packed", pack(F.expr(f"flatten(transform(ids, id -> {vector}))"))
    )
    return state.store(initialized, **_SMALL_ROW_GROUPS)


def _find_hot_ids(ids: DataFrame) -> list[int]:
    hot_keys = find_hot_keys(ids)
    return (
        sorted(row["_key"][0] for row in hot_keys.salts.collect()) if hot_keys else []
    )


def _block_id(key: str, count: int) -> Column:
    return F.expr(f"INT(pmod(xxhash64(BIGINT({key})), {count}))")


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack many pairs of one block into each row. Compressed columns are far smaller to shuffle than rows."""
    for table in _tables(batches, PAIRS_PACKED_AT_ONCE):
        ordered = table.sort_by("block")
        for block, start, size in zip(
            *np.unique(
                ordered["block"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            packed = _serialize_rows(
                ordered.slice(start, size).drop_columns("block"), "zstd"
            )
            yield pa.record_batch({"block": np.int32([block]), "packed": [packed]})


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + len(batch)) >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _arrange_block(
    count: int, hot_partners: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group a block's pairs by id. `slots` holds the partners' block-local indices, and `readers` their blocks."""
    dtypes = {
        "reader": np.int32,
        "id": np.int64,
        "partner": np.int64,
        "ratings": np.float64,
        "value": np.float64,
    }
    buffers, block = defaultdict(bytearray), None
    for batch in batches:
        block = batch["block"][0].as_py()
        for packed in batch["packed"]:
            pairs = pa.ipc.open_stream(packed.as_buffer()).read_all()
            for name, dtype in dtypes.items():
                buffers[name] += pairs[name].to_numpy().astype(dtype).data
    if block is None:
        return

    def pop_column(name: str) -> np.ndarray:
        return np.frombuffer(buffers.pop(name), dtypes[name])

    # A hot partner's vector is sent to every block, so it needs a slot in each.
    buffers["partner"] += np.array(hot_partners, np.int64).tobytes()
    slots = np.unique(pop_column("partner"), return_inverse=True)[1].astype(np.int32)
    ids, id_idx = np.unique(pop_column("id"), return_inverse=True)
    routes = np.sort(id_idx * count + pop_column("reader"))
    routes = routes[np.diff(routes, prepend=-1) > 0]
    route_offsets = np.searchsorted(routes, np.arange(len(ids) + 1) * count)
    pair_offsets = np.append(0, np.bincount(id_idx).cumsum())
    order = np.argsort(id_idx << 32 | slots[: len(id_idx)])
    ratings = pop_column("ratings")
    values = pop_column("value")
    split_points = np.searchsorted(
        pair_offsets, [*range(0, len(order), PAIRS_PER_BATCH), len(order)]
    )
    for start, end in pairwise(np.unique(split_points)):
        pair_ptr = pair_offsets[start : end + 1]
        route_ptr = route_offsets[start : end + 1]
        pair_idx = order[pair_ptr[0] : pair_ptr[-1]]
        offsets = pair_ptr - pair_ptr[0]
        grouped = pa.record_batch(
            {
                "ratings": np.add.reduceat(ratings[pair_idx], offsets[:-1]),
                "total": np.add.reduceat(
                    ratings[pair_idx] * values[pair_idx], offsets[:-1]
                ),
                "slots": _to_list_array(offsets, slots[pair_idx]),
                "vector": _to_list_array(offsets, values[pair_idx]),
                "readers": _to_list_array(
                    route_ptr - route_ptr[0],
                    np.int32(routes[route_ptr[0] : route_ptr[-1]] % count),
                ),
            }
        )
        yield _make_block_row(_RATINGS, block, ids[start:end], _serialize_rows(grouped))


def _fit_block(
    aggregate: Callable[[RatingBatch], np.ndarray],
    solve: Callable[[np.ndarray], np.ndarray],
    partners: int,
    hot: list[int],
    keep: bool,
    send: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run `RatingBlocks.fit` on one block. Sent vectors are ordered by group so that readers can skip other groups."""
    rating_batches, vector_inputs = _collect_block_inputs(batches)
    outgoing = []
    while rating_batches:
        block, ids, packed = rating_batches.pop(0)
        rows = pa.ipc.open_stream(packed).read_next_batch()
        slots, own = rows["slots"].flatten().to_numpy(), np.empty((len(ids), 0))
        for sorted_ids, order, vectors in vector_inputs[partners:]:
            own = vectors[order[np.searchsorted(sorted_ids, ids)]]
        partner_vectors = [
            vectors.take(order[slots], axis=0)
            for _, order, vectors in vector_inputs[:partners]
        ]
        per_id = (
            column.to_numpy()
            for column in (
                rows["slots"].value_lengths(),
                rows["ratings"],
                rows["total"],
            )
        )
        sums = aggregate(
            RatingBatch(
                *per_id, own, rows["vector"].flatten().to_numpy(), partner_vectors
            )
        )
        solved, is_hot = solve(sums), np.isin(ids, hot)
        if is_hot.any():
            yield _make_block_row(_HOT_SUMS, block, ids[is_hot], sums[is_hot].tobytes())
            yield _make_block_row(_HOT_OWN, block, ids[is_hot], own[is_hot].tobytes())
        if keep and not is_hot.all():
            yield _make_block_row(
                _KEPT, block, ids[~is_hot], np.hstack([own, solved])[~is_hot].tobytes()
            )
        if send:
            senders = (
                pc.list_parent_indices(rows["readers"]).to_numpy().astype(np.int32)
            )
            readers = rows["readers"].flatten().to_numpy()
            outgoing.append(
                (
                    ids,
                    solved[:, :send],
                    senders[~is_hot[senders]],
                    readers[~is_hot[senders]],
                )
            )
    for group in sorted(
        {
            int(group)
            for *_, readers in outgoing
            for group in np.unique(readers // BLOCKS_PER_GROUP)
        }
    ):
        for ids, solved, senders, readers in outgoing:
            in_group = readers // BLOCKS_PER_GROUP == group
            masks = np.bincount(
                senders[in_group], 1 << readers[in_group] % BLOCKS_PER_GROUP
            ).astype(_MARKS)
            if len(indices := np.flatnonzero(masks)):
                yield _make_block_row(
                    _SENT,
                    group,
                    ids[indices],
                    solved[indices].tobytes(),
                    masks[indices].tobytes(),
                )


def _collect_block_inputs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[tuple], list[tuple[np.ndarray, ...]]]:
    """Return a block's rating batches and, per vector input, the sorted ids, their row indices and the vectors."""
    rating_batches = []
    id_buffers = defaultdict(bytearray)
    vector_buffers = defaultdict(bytearray)
    vector_inputs = []
    for input_idx, part, block, masks, ids, packed in _rows(
        batches, "input", "part", "block", "marks"
    ):
        if part == _RATINGS:
            rating_batches.append((block, ids.copy(), packed.to_pybytes()))
        elif part == _KEPT:
            id_buffers[input_idx] += ids.data
            vector_buffers[input_idx] += packed
        elif len(
            indices := np.flatnonzero(
                np.frombuffer(masks, _MARKS) & (1 << block % BLOCKS_PER_GROUP)
            )
        ):
            id_buffers[input_idx] += ids[indices].data
            vector_buffers[input_idx] += (
                np.frombuffer(packed).reshape(len(ids), -1).take(indices, axis=0).data
            )
    for input_idx in sorted(id_buffers):
        ids = np.frombuffer(id_buffers.pop(input_idx), np.int64)
        order = np.argsort(ids).astype(np.int32)
        vector_inputs.append(
            (
                ids[order],
                order,
                np.frombuffer(vector_buffers[input_idx]).reshape(len(ids), -1),
            )
        )
    return rating_batches, vector_inputs


def _rows(batches: Iterator[pa.RecordBatch], *metadata_cols: str) -> Iterator[tuple]:
    for batch in batches:
        for *metadata, ids, packed in zip(
            *batch.select([*metadata_cols, "ids", "packed"]).columns
        ):
            yield *(
                value.as_py() for value in metadata
            ), ids.values.to_numpy(), packed.as_buffer()


def _make_block_row(
    part: int, block: int, ids: np.ndarray, packed: bytes, marks: bytes = b""
) -> pa.RecordBatch:
    header = {
        "part": np.int32([part]),
        "block": np.int32([block]),
        "ids": _to_list_array(np.array([0, len(ids)]), ids),
    }
    return pa.record_batch({**header, "packed": [packed], "marks": [marks]})


def _serialize_rows(
    rows: pa.RecordBatch | pa.Table, compression: str | None = None
) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), rows.schema, options=options
    ) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, ids, packed in _rows(batches, "block"):
        values = np.frombuffer(packed)
        vectors = _to_list_array(
            np.arange(0, len(values) + 1, len(values) // len(ids)), values
        )
        yield pa.record_batch(
            {"block": np.full(len(ids), block, np.int32), "id": ids, "vector": vectors}
        )


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
