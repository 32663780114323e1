"""Reports and recommendations based on user ratings and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmstrata.models import recommendations, tastes
from filmstrata.plans import silver
from filmstrata.plans.marts import audience, shortlists, tags
from filmstrata.plans.weighted import (
    genre_ratings_from_bronze,
    ratings_from_bronze,
    tags_from_bronze,
)
from filmstrata.queries.common import MONTH_START, tables, view, with_side_outputs
from filmstrata.sources.exports import read_table
from filmstrata.sources.scratch import materialize
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming import audience_summaries


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings by rating value."""
    return audience.rating_distribution(_read_ratings(spark, folder, only=["rating"]))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rating count, mean rating, and first and last rating dates."""
    activity = audience.user_activity(_read_ratings(spark, folder))
    return with_side_outputs(activity, top_users=audience.top_users(activity))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 users by rating count."""
    return audience.top_users(audience.user_activity(_read_ratings(spark, folder)))


def rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up per-user statistics into total ratings, total users and the overall mean rating."""
    return audience.rating_totals(audience.user_activity(_read_ratings(spark, folder)))


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count, active user count and mean rating per year."""
    by_year = audience.ratings_by_year(_read_ratings(spark, folder))
    return with_side_outputs(by_year, activity_trend=audience.activity_trend(by_year))


def activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating activity from 2000 onward, sorted by year, with counts also given in thousands."""
    return audience.activity_trend(
        audience.ratings_by_year(_read_ratings(spark, folder))
    )


def engagement_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count, distinct user count and mean rating per genre."""
    ratings, movies = tables(spark, folder, "ml_ratings", "ml_movies")
    return audience.engagement_by_genre(
        genre_ratings_from_bronze(silver.dated_ratings(ratings), movies)
    )


def most_engaging_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 genres by rating count."""
    return audience.most_engaging_genres(engagement_by_genre(spark, folder))


def approx_genre_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per genre and year from stored per-batch rating summaries."""
    summaries = audience_summaries.summarise_new_deliveries(
        Warehouse.in_scratch(spark, folder)
    )
    return audience_summaries.genre_audience(summaries)


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return movies with at least 50 ratings, with the mean rating rounded to two decimal places."""
    return shortlists.top_rated(view(spark, folder, "silver_movie_ratings"))


def rated_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genres available for recommendations."""
    return shortlists.rated_genres(top_rated(spark, folder))


def recommend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 highest-rated movies per genre among those with at least 100 ratings."""
    return shortlists.best_in_each_genre(materialize(top_rated(spark, folder)))


def movie_shortlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `most_rated`, `popular_but_disliked`, `best` and `hidden_gems` movie shortlists."""
    return shortlists.all_shortlists(top_rated(spark, folder))


def movies_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tag count and distinct user count per tag and title."""
    return tags.movies_by_tag(
        tags_from_bronze(*tables(spark, folder, "ml_tags", "ml_movies"))
    )


def top_tag_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most used tags, each with its top 10 titles by tag count."""
    return tags.top_tag_movies(materialize(movies_by_tag(spark, folder)))


def most_tagged_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 titles by tag count."""
    return tags.most_tagged_movies(movies_by_tag(spark, folder))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return this month's actual ratings with predictions from a model trained on earlier batches."""
    predictions = tastes.backtest(read_table(spark, folder, "ml_ratings"), MONTH_START)
    errors = tastes.prediction_errors(predictions)
    return with_side_outputs(
        predictions.drop("movie_mean", "overall_mean"), prediction_errors=errors
    )


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the error of `predict_ratings` with the global mean and per-movie mean baselines."""
    return tastes.prediction_errors(
        tastes.backtest(read_table(spark, folder, "ml_ratings"), MONTH_START)
    )


def recommend_for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 movies each user has not rated, using a model trained on all users' ratings."""
    ratings = read_table(spark, folder, "ml_ratings")
    return recommendations.recommend(
        tastes.train(ratings), ratings, read_table(spark, folder, "ml_movies")
    )


def _read_ratings(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    return ratings_from_bronze(*tables(spark, folder, "ml_ratings", "ml_movies"), only)
