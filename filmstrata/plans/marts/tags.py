"""User tag aggregates and rankings. Tags are matched exactly, and movies with the same title are grouped together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.ranking import ranking_order, top_k_per_group, top_k_rows


def movies_by_tag(tags: DataFrame) -> DataFrame:
    """Count occurrences and distinct users per tag and title from the weighted `tags`."""
    return tags.groupBy("tag", "title").agg(
        F.sum("copies").alias("tag_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def top_tags(tag_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most used tags."""
    totals = tag_counts.groupBy("tag").agg(F.sum("tag_count").alias("tag_total"))
    return top_k_rows(totals, ranking_order("tag_total", "tag"), k, "tag_position")


def movies_for_tag(tag_counts: DataFrame, tag: str, k: int = 10) -> DataFrame:
    """Return the `k` titles most often tagged with `tag`."""
    return top_k_rows(
        tag_counts.where(F.col("tag") == tag).drop("tag"),
        ranking_order("tag_count", "title"),
        k,
    )


def top_tag_movies(
    tag_counts: DataFrame, tags: int = 20, titles: int = 10
) -> DataFrame:
    """Compute `movies_for_tag` for each of the `top_tags`. The `tags` limit bounds the broadcast size."""
    top_tag_counts = tag_counts.join(F.broadcast(top_tags(tag_counts, tags)), "tag")
    return top_k_per_group(
        top_tag_counts, ["tag"], ranking_order("tag_count", "title"), titles
    ).select(
        "tag_position",
        "tag",
        "tag_total",
        "position",
        "title",
        "tag_count",
        "unique_users",
    )


def most_tagged_movies(tag_counts: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` most tagged titles. A user is counted once per distinct tag they applied to the title."""
    totals = tag_counts.groupBy("title").agg(
        F.sum("tag_count").alias("tag_count"),
        F.sum("unique_users").alias("unique_users"),
    )
    return top_k_rows(totals, ranking_order("tag_count", "title"), k)
