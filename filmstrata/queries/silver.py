"""Queries that publish the silver datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.queries.common import build


def silver_movies_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return movie metadata cast from strings to typed columns, dropping rows missing a numeric ID or a title."""
    return build(spark, folder, "silver_movies_metadata")


def silver_imdb_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature films that have a release year and at least 100 votes, with their IMDb ratings."""
    return build(spark, folder, "silver_imdb_movies")


def silver_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average rating, rating count and distinct user count for each movie with at least 50 ratings."""
    return build(spark, folder, "silver_movie_ratings")


def silver_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming catalog with parsed date and year columns."""
    return build(spark, folder, "silver_catalog")


def silver_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return user ratings enriched with the rating date, movie title and genres."""
    return build(spark, folder, "silver_user_ratings")


def silver_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return tags enriched with the tag date, movie title and genres."""
    return build(spark, folder, "silver_tags")


def silver_cast_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Return acting and directing credits for movies with at least 1000 votes, including names and IMDb ratings."""
    return build(spark, folder, "silver_cast_crew")
