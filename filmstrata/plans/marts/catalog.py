"""Composition and growth metrics for the streaming catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import percent
from filmstrata.functions.text import pieces
from filmstrata.operators.ranking import ranking_order, add_group_row_number


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Count titles, movies and TV shows, and compute the percentage of titles that are movies."""
    return catalog.agg(
        F.count("*").alias("total_titles"),
        _count_type("Movie").alias("movies_count"),
        _count_type("TV Show").alias("tv_shows_count"),
        percent(_count_type("Movie"), F.count("*")).alias("movie_share"),
    )


def type_counts(summary: DataFrame) -> DataFrame:
    """Unpivot `catalog_summary` to one row per title type."""
    return summary.selectExpr(
        "stack(2, 'Movie', movies_count, 'TV Show', tv_shows_count) AS (type, title_count)"
    )


def added_by_year(catalog: DataFrame) -> DataFrame:
    """Count the titles, movies and TV shows added in each year."""
    return (
        catalog.where("added_year IS NOT NULL")
        .groupBy("added_year")
        .agg(
            F.count("*").alias("titles_added"),
            _count_type("Movie").alias("movies_added"),
            _count_type("TV Show").alias("tv_shows_added"),
        )
    )


def growth(by_year: DataFrame, since: int = 2010) -> DataFrame:
    """Return `added_by_year` from `since` onward, sorted by year."""
    return by_year.where(F.col("added_year") >= since).orderBy("added_year")


def breakdown(catalog: DataFrame) -> DataFrame:
    """Count titles per country, genre and maturity rating in a single scan, ranked by count within each facet."""
    facets = F.create_map(
        F.lit("country"),
        pieces("country", ","),
        F.lit("genre"),
        pieces("genre", ","),
        F.lit("maturity"),
        F.array_compact(F.array("maturity_rating")),
    )
    labels = catalog.select(F.explode(facets).alias("facet", "labels")).selectExpr(
        "facet", "explode(labels) AS label"
    )
    counts = labels.groupBy("facet", "label").agg(F.count("*").alias("title_count"))
    ranked = add_group_row_number(
        counts, "facet", ranking_order("title_count", "label"), "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def leading_labels(facets: DataFrame, facet: str, k: int) -> DataFrame:
    """Return the top `k` labels for one facet of `breakdown`."""
    return (
        facets.where((F.col("facet") == facet) & (F.col("position") <= k))
        .drop("facet")
        .orderBy("position")
    )


def _count_type(title_type: str) -> Column:
    return F.sum(F.when(F.col("type") == title_type, 1).otherwise(0))
