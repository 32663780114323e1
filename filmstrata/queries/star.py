"""Building and querying the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs import publishing
from filmstrata.plans import silver, star
from filmstrata.queries.common import build, tables
from filmstrata.sources.warehouse import Warehouse


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six dimensions, four fact tables and the bridge table, and return row and distinct key counts."""
    return publishing.build_star_schema(Warehouse.in_scratch(spark, folder))


def dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movie dimension from metadata and IMDb ratings, with consecutive surrogate keys."""
    return build(spark, folder, "dim_movies")


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Build the genre dimension, with a surrogate key per distinct genre in the metadata and IMDb titles."""
    return build(spark, folder, "dim_genres")


def dim_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the actor dimension, with surrogate keys assigned in name order."""
    return _publish_dimension(
        "dim_actors", star.dim_actors(_credited_people(spark, folder))
    )


def dim_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the director dimension, with surrogate keys assigned in name order."""
    return _publish_dimension(
        "dim_directors", star.dim_directors(_credited_people(spark, folder))
    )


def dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country dimension, with a surrogate key per country in the streaming catalog."""
    return build(spark, folder, "dim_countries")


def fact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ratings fact table, partitioned by rating year."""
    return build(spark, folder, "fact_ratings")


def fact_movie_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of profit, ROI and margin for each `dim_movies` row with a known budget and revenue."""
    return build(spark, folder, "fact_movie_financials")


def fact_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog fact table, with one row per title."""
    return build(spark, folder, "fact_catalog")


def fact_cast_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of acting and directing credits, each with the movie's IMDb rating and vote count."""
    return build(spark, folder, "fact_cast_performance")


def bridge_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Build the many-to-many bridge table between the movie and genre dimensions."""
    return build(spark, folder, "bridge_movie_genre")


def star_profit_by_genre_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit and ROI by genre and release quarter from the published star schema."""
    names = ["fact_movie_financials", "bridge_movie_genre", "dim_movies", "dim_date"]
    return star.profit_by_genre_and_quarter(
        *publishing.publish(Warehouse.in_scratch(spark, folder), names).values()
    )


def _credited_people(spark: SparkSession, folder: str) -> DataFrame:
    return silver.credited_people(*tables(spark, folder, *silver.CREDIT_TABLES))


def _publish_dimension(name: str, dimension_df: DataFrame) -> DataFrame:
    return Warehouse.in_scratch(dimension_df.sparkSession).publish(
        "gold", name, dimension_df
    )
