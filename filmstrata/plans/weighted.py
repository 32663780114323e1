"""Weighted versions of the joined silver datasets, used as input to the mart aggregations.

Silver's joins fan out every rating, tag and credit across duplicate movie and person rows, so the row count grows
quadratically for a join key that is skewed on both sides. Marts only need totals, so the `*_from_bronze` functions
carry duplicate counts as weights instead of materializing the rows. The `*_from_silver` functions add the same
weight columns to stored silver tables, and both paths produce identical marts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import to_wide_decimal
from filmstrata.operators.joins import join_skewed
from filmstrata.plans import silver

ROLE_SQL = "IF(category = 'director', 'director', 'actor') AS role"


def ratings_from_bronze(
    ml_ratings: DataFrame, ml_movies: DataFrame, group_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return dated ratings for movies in `ml_movies`, with the equivalent silver row count in `copies`.

    A mart that only reads a few low-cardinality rating columns can pass them as `group_cols`. Ratings are then
    pre-aggregated by movie and those columns before the join, which removes the skew on `movie_id`.
    """
    ratings = silver.dated_ratings(ml_ratings)
    if group_cols is None:
        return join_skewed(ratings, _count_listings(ml_movies), "movie_id")
    rating_counts = ratings.groupBy("movie_id", *group_cols).agg(
        F.count("*").alias("given")
    )
    return (
        rating_counts.join(_count_listings(ml_movies), "movie_id")
        .withColumn("copies", F.expr("copies * given"))
        .drop("given")
    )


def genre_ratings_from_bronze(
    dated_ratings: DataFrame, ml_movies: DataFrame
) -> DataFrame:
    """Return one row per rating and `genre`, with the genre's occurrence count for that movie in `copies`."""
    return join_skewed(
        dated_ratings, _count_listings(_explode_genres(ml_movies), "genre"), "movie_id"
    )


def tags_from_bronze(ml_tags: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Return one row per tag record and movie `title`, with the number of matching movie rows in `copies`."""
    non_null_tags = ml_tags.where("tag IS NOT NULL").select(
        "user_id", "movie_id", "tag"
    )
    return join_skewed(non_null_tags, _count_listings(ml_movies, "title"), "movie_id")


def rows_from_silver(ratings_or_tags: DataFrame) -> DataFrame:
    return ratings_or_tags.withColumn("copies", F.lit(1).cast("bigint"))


def genre_ratings_from_silver(user_ratings: DataFrame) -> DataFrame:
    return _explode_genres(rows_from_silver(user_ratings))


def _count_listings(ml_movies: DataFrame, *group_cols: str) -> DataFrame:
    return ml_movies.groupBy("movie_id", *group_cols).agg(F.count("*").alias("copies"))


def _explode_genres(df: DataFrame) -> DataFrame:
    return df.withColumn("genre", F.explode(F.split("genres", r"\|"))).withColumn(
        "genre", F.trim("genre")
    )


def credits_from_bronze(
    title_principals: DataFrame,
    name_basics: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    min_votes: int = silver.MIN_VOTES_FOR_CREDITS,
) -> DataFrame:
    """Return credits with their `role` and the equivalent silver row count in `copies`.

    `rated` counts those rows with a non-null rating; `rating_sum` and `vote_sum` total their ratings and votes.
    """
    movie_counts = (
        title_basics.where("titletype = 'movie'")
        .groupBy("tconst")
        .agg(F.count("*").alias("listings"))
    )
    rating_totals = (
        silver.scores_with_min_votes(title_ratings, min_votes)
        .groupBy("tconst")
        .agg(
            F.count("*").alias("copies"),
            F.count("imdb_rating").alias("rated"),
            F.sum("imdb_rating").alias("rating_sum"),
            F.sum(to_wide_decimal("numvotes")).alias("vote_sum"),
        )
    )
    name_counts = name_basics.groupBy("nconst", "primaryname").agg(
        F.count("*").alias("namings")
    )
    credits = silver.filter_credit_categories(title_principals).selectExpr(
        "tconst", "nconst", ROLE_SQL
    )
    movie_credits = join_skewed(
        credits, movie_counts.join(rating_totals, "tconst"), "tconst"
    )
    return join_skewed(movie_credits, name_counts, "nconst", probe=credits).selectExpr(
        "tconst",
        "nconst",
        "role",
        "primaryname",
        *(
            f"{metric} * (listings * namings) AS {metric}"
            for metric in ("copies", "rated", "rating_sum", "vote_sum")
        ),
    )


def credits_from_silver(cast_crew: DataFrame) -> DataFrame:
    return cast_crew.selectExpr(
        "tconst",
        "nconst",
        ROLE_SQL,
        "primaryname",
        "1L AS copies",
        "IF(imdb_rating IS NULL, 0L, 1L) AS rated",
        "imdb_rating AS rating_sum",
        "CAST(numvotes AS DECIMAL(28,0)) AS vote_sum",
    )
