"""Set-overlap join for finding pairs of members that share multiple items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import join_skewed
from filmstrata.operators.rows import union_all
from filmstrata.sources.scratch import materialize

HOT_ITEM_PAIR_THRESHOLD = 10_000
HOT_ITEM_COUNT_THRESHOLD = 32


def join_on_shared_items(
    left: DataFrame,
    left_member: str,
    right: DataFrame,
    right_member: str,
    item: str,
    min_shared: int,
    hot_pair_threshold: int = HOT_ITEM_PAIR_THRESHOLD,
    hot_count_threshold: int = HOT_ITEM_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the rows of `left.join(right, item)` for every member pair with at least `min_shared` shared items.

    Each side must have one row per member and item, both non-null. Pairs with fewer shared items may also be
    returned, so callers must count and filter. Every returned pair includes all of its shared items.

    A hot item (one producing over `hot_pair_threshold` pairs) would explode the join with mostly irrelevant pairs,
    so only cold items are joined directly. A qualifying pair with no shared cold item must share two hot items, and
    is found by joining on each member's hot item pairs. The hot items are then looked up for the candidate pairs.
    Heavy members (over `hot_count_threshold` hot items) would have too many item pairs, so they are joined directly.
    """
    tagged_items = left.select(item, F.lit(1).alias("_left")).union(
        right.select(item, F.lit(0))
    )
    pair_counts = tagged_items.groupBy(item).agg(
        (F.sum("_left").cast("double") * F.sum(1 - F.col("_left"))).alias("_pairs")
    )
    hot_items = pair_counts.where(F.col("_pairs") > hot_pair_threshold)
    if min_shared < 2 or hot_items.isEmpty():
        return join_skewed(left, right, item)
    hot_items = materialize(hot_items)

    def split_by_skew(df: DataFrame, member: str) -> list[DataFrame]:
        """Split rows into cold items, hot items of light members, and hot items of heavy members."""
        flagged = join_skewed(df, hot_items, item, "left")
        hot_counts = flagged.groupBy(member).agg(F.count("_pairs").alias("_crowds"))
        category = F.expr(
            f"CASE WHEN _pairs IS NULL THEN 0 WHEN _crowds <= {hot_count_threshold} THEN 1 ELSE 2 END AS _kind"
        )
        classified = materialize(
            join_skewed(flagged, hot_counts, member, probe=df).select(
                *df.columns, category
            )
        )
        return [
            classified.where(f"_kind = {category_id}").drop("_kind")
            for category_id in range(3)
        ]

    def build_item_pairs(df: DataFrame, member: str) -> DataFrame:
        other_items = df.select(member, F.col(item).alias("_other"))
        return (
            df.select(member, item)
            .join(other_items, member)
            .where(F.col(item) < F.col("_other"))
        )

    left_cold, left_light, left_heavy = split_by_skew(left, left_member)
    right_cold, right_light, right_heavy = split_by_skew(right, right_member)
    cold_matches = materialize(join_skewed(left_cold, right_cold, item))
    hot_matches = join_skewed(
        build_item_pairs(left_light, left_member),
        build_item_pairs(right_light, right_member),
        [item, "_other"],
    )
    candidate_pairs = union_all(
        df.select(left_member, right_member) for df in (cold_matches, hot_matches)
    ).distinct()
    return union_all(
        [
            cold_matches,
            candidate_pairs.join(left_light, left_member).join(
                right_light, [item, right_member]
            ),
            join_skewed(right_light.union(right_heavy), left_heavy, item),
            join_skewed(left_light, right_heavy, item),
        ]
    )
