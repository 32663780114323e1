"""The star schema: six dimensions, four fact tables and a movie-genre bridge table.

Surrogate keys are consecutive, start at 1 and are reassigned on every rebuild.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import exact_mean, to_wide_decimal
from filmstrata.functions.text import json_names, pieces
from filmstrata.functions.times import date_key
from filmstrata.operators.joins import left_join_skewed_lookup, join_skewed
from filmstrata.operators.ranking import ascending, add_row_number
from filmstrata.plans import silver
from filmstrata.plans.marts.finance import with_roi_and_margin

CALENDAR_START = date(1950, 1, 1)
CALENDAR_DAYS = 29_220


def dim_movies(metadata: DataFrame, imdb_movies: DataFrame) -> DataFrame:
    """Build the movie dimension by left joining metadata to IMDb scores on `imdb_id`."""
    scores = imdb_movies.selectExpr(
        "tconst AS imdb_id", "tconst", "imdb_rating", "numvotes"
    )
    movies = left_join_skewed_lookup(metadata, scores, "imdb_id").selectExpr(
        "movie_id",
        "title",
        "original_language",
        "status",
        "runtime",
        "release_date",
        "release_year",
        "budget",
        "revenue",
        "imdb_id",
        "tconst",
        "imdb_rating",
        "numvotes",
        "popularity AS tmdb_popularity",
        "vote_average AS tmdb_vote_average",
        "vote_count AS tmdb_vote_count",
        "production_companies",
        "genres AS genres_json",
    )
    return add_row_number(movies, ascending(*movies.columns), "movie_sk")


def dim_movies_from_bronze(
    metadata: DataFrame, title_basics: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Build `dim_movies` from bronze, joining only the titles and scores that the metadata references."""
    referenced_movies = silver.imdb_movies_for_keys(
        title_basics, title_ratings, F.col("tconst"), metadata.select("imdb_id")
    )
    return dim_movies(metadata, referenced_movies)


def dim_genres_from_bronze(
    metadata: DataFrame, title_basics: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Build `dim_genres` from bronze, semi joining titles to scores to avoid fan-out."""
    return dim_genres(metadata, silver.scored_movies(title_basics, title_ratings))


def dim_genres(metadata: DataFrame, imdb_movies: DataFrame) -> DataFrame:
    """Build the genre dimension from the distinct genres in either source."""
    metadata_genres = (
        metadata.select("genres")
        .distinct()
        .select(F.explode(json_names("genres")).alias("genre"))
    )
    imdb_genres = (
        imdb_movies.select("genres")
        .distinct()
        .select(F.explode(pieces("genres", ",")).alias("genre"))
    )
    return _build_lookup_dimension(metadata_genres.union(imdb_genres), "genre_sk")


def dim_countries(catalog: DataFrame) -> DataFrame:
    """Build the country dimension from the streaming catalog."""
    return _build_lookup_dimension(
        catalog.select(F.explode(pieces("country", ",")).alias("country")), "country_sk"
    )


def dim_actors(cast_crew: DataFrame) -> DataFrame:
    """Build the actor dimension: one row per `nconst`, name and category, with keys assigned in name order."""
    actors = cast_crew.where("category IN ('actor', 'actress')").select(
        "nconst", "primaryname", "category"
    )
    return add_row_number(
        actors.distinct(), ascending("primaryname", "nconst", "category"), "actor_sk"
    )


def dim_directors(cast_crew: DataFrame) -> DataFrame:
    """Build the director dimension: one row per `nconst` and name, with keys assigned in name order."""
    directors = cast_crew.where("category = 'director'").select("nconst", "primaryname")
    return add_row_number(
        directors.distinct(), ascending("primaryname", "nconst"), "director_sk"
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension, covering 1950 to 2029 by default. Sunday is day 0 and weeks are ISO weeks."""
    calendar = spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    return calendar.select(
        date_key(F.col("full_date")).alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.monthname("full_date").alias("month_name"),
        F.day("full_date").alias("day"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        F.dayname("full_date").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
    )


def fact_ratings(user_ratings: DataFrame) -> DataFrame:
    """Return the ratings fact table: one row per rating, using natural keys."""
    return user_ratings


def fact_catalog(catalog: DataFrame) -> DataFrame:
    """Return the catalog fact table: one row per catalog title, using its natural key."""
    return catalog


def fact_cast_performance(cast_crew: DataFrame) -> DataFrame:
    """Return the cast performance fact table: one row per credit, using natural keys."""
    return cast_crew.drop("job", "characters")


def fact_movie_financials(movies: DataFrame) -> DataFrame:
    """Compute profit, ROI and margin for each `dim_movies` row with a known budget and revenue."""
    return with_roi_and_margin(movies).select(
        "movie_sk",
        "movie_id",
        "title",
        "budget",
        "revenue",
        "profit",
        "roi",
        "profit_margin",
        "release_year",
        "imdb_rating",
        "numvotes",
        "tmdb_popularity",
    )


def bridge_movie_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the bridge table linking each `dim_movies` row to its genres in `dim_genres`."""
    movie_genres = movies.select(
        "movie_sk",
        "movie_id",
        "title",
        F.explode(json_names("genres_json")).alias("genre"),
    )
    return join_skewed(movie_genres, genres, "genre").select(
        "movie_sk", "movie_id", "title", "genre_sk", "genre"
    )


def profit_by_genre_and_quarter(
    financials: DataFrame, bridge: DataFrame, movies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate revenue, profit and ROI by genre and release quarter, joining on the star schema's keys."""
    release_dates = movies.selectExpr("movie_sk", "release_date AS full_date")
    quarters = join_skewed(
        release_dates,
        calendar.selectExpr("full_date", "BIGINT(quarter) AS quarter"),
        "full_date",
    )
    facts = financials.join(quarters, "movie_sk").join(
        bridge.select("movie_sk", "genre"), "movie_sk"
    )
    return facts.groupBy("genre", "quarter").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.sum(to_wide_decimal("revenue")).try_cast("bigint").alias("total_revenue"),
        F.sum(to_wide_decimal("profit")).try_cast("bigint").alias("total_profit"),
        exact_mean(F.col("roi").cast("decimal(28,2)")).alias("avg_roi"),
    )


def _build_lookup_dimension(df: DataFrame, surrogate_key: str) -> DataFrame:
    (value_column,) = df.columns
    return add_row_number(
        df.where(F.col(value_column) != "").distinct(),
        ascending(value_column),
        surrogate_key,
    )
