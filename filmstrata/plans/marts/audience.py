"""User activity and rating metrics. `ratings` is always a DataFrame from `filmstrata.plans.weighted`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import (
    mean_of_tenths,
    rounded_rating,
    rounded_ratio,
    to_tenths,
)
from filmstrata.operators.distinct import totals_with_distinct
from filmstrata.operators.ranking import ranking_order, top_k_rows


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count ratings by value, lowest value first."""
    return (
        ratings.groupBy("rating")
        .agg(F.sum("copies").alias("rating_count"))
        .orderBy(F.asc_nulls_last("rating"))
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean rating, and first and last rating dates."""
    user_totals = ratings.groupBy("user_id").agg(
        *(agg_expr.alias(name) for name, agg_expr in _rating_aggregates().items()),
        F.min("rating_date").alias("first_rating"),
        F.max("rating_date").alias("last_rating"),
    )
    return user_totals.select(
        "user_id", "rating_count", _mean_rating(), "first_rating", "last_rating"
    )


def top_users(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` users by rating count."""
    return top_k_rows(
        activity.select("user_id", "rating_count", "avg_rating"),
        ranking_order("rating_count", "user_id"),
        k,
    )


def rating_totals(activity: DataFrame) -> DataFrame:
    """Compute total ratings, total users and the average of the rounded user means, weighted by rating count."""
    weighted_sum = F.sum(
        F.col("avg_rating").cast("decimal(4,2)") * F.col("rating_count")
    )
    return activity.agg(
        F.sum("rating_count").alias("total_ratings"),
        F.count("*").alias("unique_users"),
        rounded_ratio(weighted_sum, F.sum("rating_count"), 2).alias("avg_rating"),
    )


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, active users and mean rating for each year that has ratings."""
    dated_ratings = ratings.where("rating_year IS NOT NULL").withColumnRenamed(
        "rating_year", "year"
    )
    yearly_totals = totals_with_distinct(
        dated_ratings, ["year"], _rating_aggregates(), "user_id", "active_users"
    )
    return yearly_totals.select(
        "year",
        F.col("rating_count").alias("total_ratings"),
        "active_users",
        _mean_rating(),
    )


def activity_trend(by_year: DataFrame, since: int = 2000) -> DataFrame:
    """Return `ratings_by_year` from `since` onward, sorted by year, adding the counts in thousands."""
    recent = by_year.where(F.col("year") >= since)
    return recent.selectExpr(
        "*", "total_ratings / 1e3 AS ratings_k", "active_users / 1e3 AS users_k"
    ).orderBy("year")


def engagement_by_genre(genre_ratings: DataFrame) -> DataFrame:
    """Compute the rating count, distinct users and mean rating per genre, sorted by descending rating count."""
    genre_totals = totals_with_distinct(
        genre_ratings, ["genre"], _rating_aggregates(), "user_id", "unique_users"
    )
    engagement = genre_totals.select(
        "genre", "rating_count", "unique_users", _mean_rating()
    )
    return engagement.orderBy(*ranking_order("rating_count", "genre"))


def most_engaging_genres(engagement: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` genres by rating count, adding the count in thousands."""
    counts = engagement.selectExpr(
        "genre", "rating_count", "rating_count / 1e3 AS ratings_k"
    )
    return top_k_rows(counts, ranking_order("rating_count", "genre"), k)


def _rating_aggregates() -> dict[str, Column]:
    return {
        "rating_count": F.sum("copies"),
        "with_value": F.expr("sum(IF(rating IS NULL, 0, copies))"),
        "rating_tenths": F.sum(to_tenths("rating") * F.col("copies")),
    }


def _mean_rating() -> Column:
    return rounded_rating(
        mean_of_tenths(F.col("rating_tenths"), F.col("with_value"))
    ).alias("avg_rating")
