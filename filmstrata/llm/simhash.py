"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints are within a small Hamming distance.

The comparison is exact. Distinct fingerprints are grouped into tiles by popcount. Two tiles are paired only if their
popcounts differ by at most the radius, and their fingerprints are then compared pairwise using XOR and popcount.

To avoid quadratic cost in the corpus size, fingerprints are first hashed into LSH buckets of a fixed target size, once
for each of a few bit masks. Fingerprints within the radius are guaranteed to match under at least one mask, and so
share a bucket. A bucket skewed by many near-duplicates just has more tiles, whose pairs are spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmstrata.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    run_starts,
    make_translation_table,
    expand_counts,
    text_chunks,
)
from filmstrata.llm.corpus import (
    ROW_KEY,
    pack_with_row_key,
    row_key,
    store,
    materialize_step,
    sanitize_text,
)
from filmstrata.operators.graph import connected_components
from filmstrata.operators.joins import join_skewed
from filmstrata.session import shuffle_partitions

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_SIZE = 1024
BUCKET_SIZE = 8192
_SHINGLES_PER_BATCH = 1 << 15
_LOWERCASE_TABLE = make_translation_table(WHITESPACE, lower=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in the XXH64 of over half the shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words` is a single
    shingle. A null text or one with no words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(chunk, shingle_words)
                    for chunk in text_chunks(texts)
                ]
            )
        )

    return simhash_udf(sanitize_text(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """For each row: `doc_id`, `fingerprint`, and as `component_id` the smallest id that a chain of links reaches.

    Texts without words link like any others. A row with a null id links too, but names no group unless all its
    group's ids are null. Rows that share an id are judged each by its own text.
    """
    members = _assign_groups(documents, shingle_words, radius)
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One unchanged row of each of the `near_duplicate_groups`: that with the smallest id, once if it is repeated."""
    members = _assign_groups(documents, shingle_words, radius)
    representatives = members.where(
        "row_id = leader.row_id AND row_version = leader.row_version"
    ).select(*ROW_KEY)
    return (
        pack_with_row_key(documents)
        .join(representatives, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `source`, `target` edges with the same connectivity as all distinct `fingerprint` pairs within `radius`.

    Each pair of tiles emits at most one edge per fingerprint, regardless of how many pairs match.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(_lsh_buckets(fingerprints.count(), radius, bucket_size)).alias(
            "pool"
        ),
    )
    group_keys = ["pool", "ones"]
    tile_keys = ["pool", "ones", "tile"]
    tile_counts = store(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiled = join_skewed(bucketed, tile_counts, group_keys).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    tiles = store(
        tiled.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("fingerprint").alias("own"))
    )

    # Pair each tile with itself and later tiles in its bucket whose popcount is at most `radius` higher.
    probes = tiles.selectExpr(
        "pool", "own AS visitors", "tile AS origin", "ones AS origin_ones"
    )
    expanded_probes = probes.withColumn(
        "ones", F.expr(f"explode(sequence(origin_ones, origin_ones + {radius}))")
    )
    candidates = expanded_probes.join(tile_counts, group_keys).selectExpr(
        *group_keys,
        "visitors",
        "explode(sequence(IF(ones = origin_ones, origin, 0), tiles - 1)) AS tile",
    )
    # This stage is small in bytes but CPU-heavy, so repartition explicitly to stop AQE from coalescing partitions.
    pairs = (
        candidates.repartition(num_partitions, *tile_keys)
        .join(tiles, tile_keys)
        .select("own", "visitors")
    )
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "source bigint, target bigint"
    )


def _assign_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's id, key and `fingerprint`, with the id and key of its group's representative as `leader`."""
    rows = store(
        documents.select(
            "doc_id",
            *row_key(),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    return join_skewed(
        rows,
        materialize_step(rows, partial(_find_representatives, radius=radius)),
        "fingerprint",
    )


def _find_representatives(rows: DataFrame, radius: int) -> DataFrame:
    min_row = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY))
    distinct = store(rows.groupBy("fingerprint").agg(min_row.alias("leader")))
    components = connected_components(
        find_near_duplicate_edges(distinct, radius)
    ).selectExpr("node AS fingerprint", "component")
    labeled = distinct.join(components, "fingerprint", "left")
    labeled = store(
        labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = labeled.groupBy("component").agg(F.min("leader").alias("leader"))
    return join_skewed(labeled.drop("leader"), representatives, "component").select(
        "fingerprint", "leader"
    )


def _lsh_buckets(num_fingerprints: int, radius: int, bucket_size: int) -> Column:
    """Return a fingerprint's buckets: one per mask, or a single bucket if all fit in it or masking costs too much.

    When split into `radius + n` bit blocks, two fingerprints within the radius match on at least `n` blocks. More
    blocks give more masks, but wider ones, which a larger corpus needs to fill its buckets evenly.
    """
    num_buckets = math.ceil(num_fingerprints / bucket_size)
    matching_blocks = next(
        (
            n
            for n in range(1, 65 - radius)
            if 2 ** (64 * n // (radius + n)) >= num_buckets
        ),
        64 - radius,
    )
    num_blocks = radius + matching_blocks
    if num_buckets <= 1 or math.comb(num_blocks, matching_blocks) > max(
        num_buckets, 64
    ):
        return F.array(F.lit(0).cast("bigint"))
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks in blocks)
        for blocks in combinations(range(num_blocks), matching_blocks)
    ]
    masked = [
        F.col("fingerprint").bitwiseAND(mask)
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    return F.array(
        *(
            F.pmod(F.xxhash64(bits), F.lit(num_buckets)) + n * num_buckets
            for n, bits in enumerate(masked)
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.of(texts, _LOWERCASE_TABLE)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_ids, positions = expand_counts(shingle_counts)
    first_word = words.firsts[text_ids] + positions
    starts = words.offsets[first_word]
    ends = (
        words.offsets[
            np.minimum(first_word + shingle_words, words.firsts[text_ids + 1])
        ]
        - 1
    )
    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_ids), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        hashes = [
            xxh64_intdigest(data[a:b], SEED)
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).astype(
            np.uint16
        )
        # Add four 16-bit counters at once as a 64-bit word; batches are small enough that none can overflow.
        run_offsets = np.flatnonzero(run_starts(text_ids[batch]))
        bit_counts[text_ids[batch][run_offsets]] += np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), run_offsets
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(batch["own"], batch["visitors"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            nodes = np.concatenate([left, right]).view(np.int64)
            roots = nodes[
                _find_component_roots(
                    matches // len(right), len(left) + matches % len(right), len(nodes)
                )
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"source": nodes[is_non_root], "target": roots[is_non_root]}
                )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from `left` to `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
