"""Plans for the keyed tables, which deduplicate bronze's full version history to the latest row per key.

Rows that fail a table's filters are ignored: they neither supersede an earlier version nor delete the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import (
    exact_mean,
    mean_of_tenths,
    percent,
    to_tenths,
    to_wide_decimal,
)
from filmstrata.functions.text import stripped_names
from filmstrata.functions.times import at
from filmstrata.operators.changes import change_feed
from filmstrata.operators.distinct import totals_with_distinct
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.rows import latest_per_key
from filmstrata.plans import silver
from filmstrata.plans.marts.finance import with_profit
from filmstrata.sources.scratch import materialize


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded version of each key."""
    return latest_per_key(versions, [key]).drop("loaded_at")


def metadata_versions(movies_metadata: DataFrame) -> DataFrame:
    return silver.movies_metadata(movies_metadata, carry=["loaded_at"])


def listing_versions(ml_movies: DataFrame) -> DataFrame:
    return ml_movies.where("movie_id IS NOT NULL").select(
        "movie_id", "title", "genres", "loaded_at"
    )


def imdb_movies(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Join each feature film's latest title record to its latest IMDb score."""
    titles = get_latest_versions(silver.movies_with_year(title_basics), "tconst")
    return titles.join(
        get_latest_versions(silver.scores_with_min_votes(title_ratings), "tconst"),
        "tconst",
    )


def movies_metadata(raw_metadata: DataFrame) -> DataFrame:
    """Return the latest typed metadata per movie. The ids `7`, ` 7 ` and `7.0` normalize to the same key."""
    return get_latest_versions(metadata_versions(raw_metadata), "movie_id")


def rating_totals(ml_ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate row count, non-null rating count, sum in tenths and exact distinct users by movie and `group_cols`."""
    aggs = {
        "row_count": F.count("*"),
        "rating_count": F.count("rating"),
        "rating_tenths": F.sum(to_tenths("rating")),
    }
    ratings = ml_ratings.select("user_id", "rating", "movie_id", *group_cols)
    totals = totals_with_distinct(
        ratings,
        ["movie_id", *group_cols],
        aggs,
        "user_id",
        "unique_users",
        long_tail=True,
    )
    return totals.where("movie_id IS NOT NULL")


def rating_stats(ml_ratings: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Compute statistics over all ratings of each movie in `ml_movies`. `rating_count` includes null ratings."""
    return (
        get_latest_versions(listing_versions(ml_movies), "movie_id")
        .join(rating_totals(ml_ratings), "movie_id")
        .select(
            "movie_id",
            "title",
            "genres",
            mean_of_tenths(F.col("rating_tenths"), F.col("rating_count")).alias(
                "avg_rating"
            ),
            F.col("row_count").alias("rating_count"),
            "unique_users",
        )
    )


def movie_popularity(
    movies: DataFrame, stats: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Enrich movies with MovieLens statistics, joined on exact title, and TMDB metrics, joined on IMDb id.

    If several rows match, use the most rated MovieLens row and the most popular TMDB row. Both lookups are
    deduplicated before joining so that a common title cannot cause fan-out.
    """
    ml_lookup = stats.groupBy("title").agg(
        F.max(F.struct("rating_count", "avg_rating")).alias("rated")
    )
    tmdb_lookup = metadata.groupBy(F.col("imdb_id").alias("tconst")).agg(
        F.max(F.struct("popularity", "vote_average")).alias("billed")
    )
    imdb_titles = movies.select(
        "tconst", "title", "genres", "release_year", "imdb_rating", "numvotes"
    )
    return (
        join_skewed(imdb_titles, ml_lookup, "title", "left")
        .join(tmdb_lookup, "tconst", "left")
        .selectExpr(
            *imdb_titles.columns,
            "rated.avg_rating AS movielens_avg_rating",
            "rated.rating_count AS movielens_rating_count",
            "billed.popularity AS tmdb_popularity",
            "billed.vote_average AS tmdb_vote_average",
        )
    )


def financial_performance(metadata: DataFrame) -> DataFrame:
    """Compute profit and unrounded ROI and margin for each movie with a known budget and revenue."""
    return with_profit(metadata).select(
        "movie_id",
        "title",
        "budget",
        "revenue",
        "profit",
        percent(F.col("profit"), F.col("budget")).alias("roi"),
        percent(F.col("profit"), F.col("revenue")).alias("profit_margin"),
        "release_year",
        "genres",
        "production_companies",
    )


def genre_financials(financials: DataFrame) -> DataFrame:
    """`financial_performance` averaged per genre and release year."""
    exploded = financials.where("release_year IS NOT NULL").withColumn(
        "genre", F.explode(stripped_names("genres"))
    )
    return exploded.groupBy("genre", "release_year").agg(
        F.count("*").alias("total_movies"),
        F.avg("roi").alias("avg_roi"),
        exact_mean(to_wide_decimal("revenue")).alias("avg_revenue"),
        exact_mean(to_wide_decimal("budget")).alias("avg_budget"),
        exact_mean(to_wide_decimal("profit")).alias("avg_profit"),
        F.sum(to_wide_decimal("revenue")).try_cast("bigint").alias("total_revenue"),
    )


def title_changes(title_basics: DataFrame, since: datetime) -> DataFrame:
    """Build the change feed between the movie snapshot just before `since` and the current snapshot.

    A snapshot holds all movie-type rows from each title's latest load. Only titles loaded at or after `since`
    can have changed, so only their rows are compared.
    """
    is_prior_load = F.col("loaded_at") < at(since)
    load_times = (
        title_basics.where("tconst IS NOT NULL")
        .groupBy("tconst")
        .agg(
            F.max(F.when(is_prior_load, F.col("loaded_at"))).alias("old_at"),
            F.max("loaded_at").alias("new_at"),
        )
    )
    candidate_keys = load_times.where(F.col("new_at") >= at(since))
    movies = join_skewed(
        title_basics.where("titletype = 'movie'"), candidate_keys, "tconst"
    )
    versions = materialize(movies.where("loaded_at IN (old_at, new_at)"))
    columns = title_basics.drop("loaded_at").columns
    old, new = (
        versions.where(f"loaded_at = {time_col}").select(*columns)
        for time_col in ("old_at", "new_at")
    )
    return change_feed(old, new, "tconst")
