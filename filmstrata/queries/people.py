"""Reports on actors and directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import silver
from filmstrata.plans.marts import people
from filmstrata.plans.weighted import credits_from_bronze
from filmstrata.queries.common import tables, with_side_outputs
from filmstrata.sources.exports import read_table


def people_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings and votes for actors with at least five movies and directors with at least three."""
    performance_df = people.people_performance(_read_credits(spark, folder))
    return with_side_outputs(
        performance_df, people_counts=people.people_counts(performance_df)
    )


def people_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actors and the directors who meet the minimum movie count for their role."""
    return people.people_counts(people.people_performance(_read_credits(spark, folder)))


def people_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top actors by rating, and the top directors by rating and by total votes."""
    return people.people_leaders(
        people.people_performance(_read_credits(spark, folder))
    )


def actor_director_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Return actor-director pairs with at least two movies together, and the mean rating of those movies."""
    pairs_df = people.actor_director_combos(_read_credits(spark, folder))
    return with_side_outputs(pairs_df, top_pairs=people.top_pairs(pairs_df))


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 actor-director pairs with the most movies together."""
    return people.top_pairs(people.actor_director_combos(_read_credits(spark, folder)))


def collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components in the graph of repeated actor-director collaborations."""
    credits_df = silver.popular_movie_credits(
        *tables(spark, folder, "title_principals", "title_basics", "title_ratings")
    )
    return people.collaboration_groups(
        credits_df, read_table(spark, folder, "name_basics")
    )


def _read_credits(spark: SparkSession, folder: str) -> DataFrame:
    return credits_from_bronze(*tables(spark, folder, *silver.CREDIT_TABLES))
