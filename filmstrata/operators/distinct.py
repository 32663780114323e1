"""Exact distinct counts of integer ids that shuffle less data than `count_distinct`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.joins import find_hot_keys
from filmstrata.session import shuffle_partitions


def totals_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    id_col: str,
    count_col: str,
    long_tail: bool = False,
) -> DataFrame:
    """Compute `aggs` (sums or counts) per group, plus the distinct count of non-null `id_col` values as `count_col`.

    Groups are pre-aggregated before the shuffle and spread over the cluster, which only pays off if they are large.
    Set `long_tail` if most rows are in small groups: only hot or null values of the first key are then handled this
    way, and every other group goes to a single task. The split takes extra scans, so `df` should then be materialized.
    """
    if not long_tail:
        return _totals_via_bitmap(df, keys, aggs, id_col, count_col)
    if (hot_keys := find_hot_keys(df.select(keys[0]))) is None:
        groups = _totals_via_sort(df, keys, aggs, id_col, count_col)
    else:
        # Unlike the join in `HotKeys.split`, an IN list is pushed down to the scan.
        hot_values = [
            row[0] for row in hot_keys.salts.select("_key.*").dropna().collect()
        ]
        is_hot = F.col(keys[0]).isin(hot_values) | F.col(keys[0]).isNull()
        small_groups = _totals_via_sort(
            df.where(~is_hot), keys, aggs, id_col, count_col
        )
        groups = small_groups.unionByName(
            _totals_via_bitmap(df.where(is_hot), keys, aggs, id_col, count_col)
        )
    # There are far fewer groups than rows, so downstream joins and writes should not inherit the sort's partitioning.
    return groups.hint("rebalance", *keys)


def _totals_via_bitmap(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    id_col: str,
    count_col: str,
) -> DataFrame:
    """Aggregate groups of any size, counting distinct ids with bitmaps.

    The first stage also groups by buckets of 64 consecutive ids, and records the ids present in a 64-bit bitmap.
    This spreads a hot group over the cluster, and sequentially assigned ids share a bitmap.
    """
    bitmaps = df.groupBy(*keys, F.shiftright(id_col, 6)).agg(
        F.expr(f"bit_or(shiftleft(1L, INT(`{id_col}` & 63))) AS _seen"),
        *(agg.alias(column) for column, agg in aggs.items()),
    )
    return bitmaps.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in aggs),
        F.expr("coalesce(sum(bit_count(_seen)), 0)").alias(count_col),
    )


def _totals_via_sort(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    id_col: str,
    count_col: str,
) -> DataFrame:
    """Aggregate groups that each fit in one task, using a single shuffle with no partial aggregates.

    Each group is sorted by id, and an id counts if it differs from the previous one. Nulls sort first, so never count.
    """
    # Rows sorted by key compress better and are faster to sort again. Without an explicit partition count,
    # the smaller shuffle would be coalesced into fewer, larger sort tasks.
    partitioned = df.sortWithinPartitions(*keys).repartition(
        shuffle_partitions(df.sparkSession), *keys
    )
    with_previous = partitioned.withColumn(
        "_before", F.lag(id_col).over(Window.partitionBy(*keys).orderBy(id_col))
    )
    return with_previous.groupBy(*keys).agg(
        *(agg.alias(column) for column, agg in aggs.items()),
        F.count_if(~F.col(id_col).eqNullSafe(F.col("_before"))).alias(count_col),
    )
