"""Reports on the streaming catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans.marts import catalog
from filmstrata.queries.common import view, with_side_outputs


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total title count and its split between movies and TV shows."""
    summary = catalog.catalog_summary(view(spark, folder, "silver_catalog"))
    return with_side_outputs(summary, catalog_type_counts=catalog.type_counts(summary))


def catalog_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movie and TV show counts, one row per type."""
    return catalog.type_counts(view(spark, folder, "catalog_summary"))


def catalog_added_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the titles, movies and TV shows added per year."""
    by_year = catalog.added_by_year(view(spark, folder, "silver_catalog"))
    return with_side_outputs(by_year, catalog_growth=catalog.growth(by_year))


def catalog_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly counts of titles added from 2010 onward, sorted by year."""
    return catalog.growth(view(spark, folder, "catalog_added_by_year"))


def catalog_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked title counts by country, by genre and by maturity rating."""
    return catalog.breakdown(view(spark, folder, "silver_catalog"))
