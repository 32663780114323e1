"""The seven silver datasets, built by casting, filtering and joining bronze tables.

Bronze doesn't enforce unique keys and silver doesn't deduplicate, so duplicate rows and multiple versions of a key
fan out in joins. See `filmstrata.plans.keyed` for tables with one current row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import mean_of_tenths, to_tenths
from filmstrata.functions.parsing import (
    try_double,
    try_integer,
    try_iso_date,
    try_long_date,
)
from filmstrata.functions.times import epoch_date
from filmstrata.operators.distinct import totals_with_distinct
from filmstrata.operators.joins import SkewedJoiner, join_skewed
from filmstrata.operators.ranking import ranking_order, top_k_per_group

MIN_VOTES = 100
MIN_RATINGS = 50
MIN_VOTES_FOR_CREDITS = 1000
CREDIT_CATEGORIES = ("actor", "actress", "director")
CREDIT_TABLES = ("title_principals", "name_basics", "title_basics", "title_ratings")


def movies_metadata(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast the all-string metadata feed, dropping rows that lack a numeric ID or a title.

    Other unparseable values become null. `carry` lists raw columns to pass through after the typed ones.
    """
    typed = raw.select(
        try_integer("id").alias("movie_id"),
        "title",
        try_integer("budget").alias("budget"),
        try_integer("revenue").alias("revenue"),
        try_double("popularity").alias("popularity"),
        try_double("vote_average").alias("vote_average"),
        try_integer("vote_count").alias("vote_count"),
        "genres",
        "production_companies",
        try_integer("runtime").alias("runtime"),
        try_iso_date("release_date").alias("release_date"),
        F.year(try_iso_date("release_date")).cast("bigint").alias("release_year"),
        "original_language",
        "status",
        "imdb_id",
        *carry,
    )
    return typed.where("movie_id IS NOT NULL AND title IS NOT NULL")


def movies_with_year(title_basics: DataFrame) -> DataFrame:
    """Return feature films with a release year: the title side of the `imdb_movies` join."""
    return title_basics.where(
        "titletype = 'movie' AND startyear IS NOT NULL AND tconst IS NOT NULL"
    ).selectExpr(
        "tconst",
        "primarytitle AS title",
        "originaltitle",
        "genres",
        "startyear AS release_year",
        "runtimeminutes AS runtime",
        "loaded_at",
    )


def scores_with_min_votes(
    title_ratings: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return scores with at least `min_votes` votes: the rating side of the `imdb_movies` join."""
    scores = title_ratings.where(F.col("numvotes") >= min_votes).where(
        "tconst IS NOT NULL"
    )
    return scores.selectExpr(
        "tconst", "averagerating AS imdb_rating", "numvotes", "loaded_at"
    )


def imdb_movies(
    title_basics: DataFrame, title_ratings: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Join feature films that have a release year to all of their scores with at least `min_votes` votes."""
    scores = scores_with_min_votes(title_ratings, min_votes).drop("loaded_at")
    return join_skewed(
        movies_with_year(title_basics).drop("loaded_at"), scores, "tconst"
    )


def imdb_movies_for_keys(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    join_key: Column,
    filter_keys: DataFrame,
) -> DataFrame:
    """Return the `imdb_movies` rows whose `join_key` appears in the single-column DataFrame `filter_keys`.

    Titles are filtered before the join to scores, avoiding quadratic fan-out on duplicate titles that aren't needed.
    """
    titles = (
        movies_with_year(title_basics).drop("loaded_at").withColumn("_wanted", join_key)
    )
    matched_titles = join_skewed(
        titles, filter_keys.toDF("_wanted").distinct(), "_wanted", "left_semi"
    ).drop("_wanted")
    return join_skewed(
        matched_titles,
        scores_with_min_votes(title_ratings).drop("loaded_at"),
        "tconst",
        probe=titles,
    )


def scored_movies(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Return the title rows that appear in `imdb_movies`, using a semi join so multiple scores don't add rows."""
    scored_keys = scores_with_min_votes(title_ratings).select("tconst").distinct()
    return join_skewed(
        movies_with_year(title_basics).drop("loaded_at"),
        scored_keys,
        "tconst",
        "left_semi",
    )


def top_k_candidate_scores(title_ratings: DataFrame, measure: str, k: int) -> DataFrame:
    """Prune `scores_with_min_votes` to the top `k` rows per `tconst` by `numvotes` or `imdb_rating`.

    A title row ranks higher with one of its key's top `k` scores than with any other. Pruning therefore leaves
    top-k lists unchanged, and avoids quadratic fan-out when a key is duplicated on both sides of the join.
    """
    scores = scores_with_min_votes(title_ratings).drop("loaded_at")
    return top_k_per_group(
        scores, ["tconst"], ranking_order(measure, "numvotes", "imdb_rating"), k
    ).drop("position")


def movie_ratings(
    ml_ratings: DataFrame,
    ml_movies: DataFrame,
    min_ratings: int = MIN_RATINGS,
    as_view: bool = False,
) -> DataFrame:
    """Compute average rating, rating count and distinct users per movie record with at least `min_ratings` ratings.

    A movie record ingested twice has its ratings counted twice. Both sides are pre-aggregated, so the join runs
    at movie grain rather than rating grain. Use `as_view` for reports that may not select `unique_users`: the
    distinct count then shuffles more data, but Spark prunes it entirely if the column is not read.
    """
    movies = ml_movies.groupBy("movie_id", "title", "genres").agg(
        F.count("*").alias("copies")
    )
    ratings = ml_ratings.select("user_id", "rating", "movie_id")
    aggregates = {
        "rating_tenths": F.sum(to_tenths("rating")),
        "ratings": F.count("rating"),
    }
    if as_view:
        totals = ratings.groupBy("movie_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.count_distinct("user_id").alias("unique_users"),
        )
    else:
        totals = totals_with_distinct(
            ratings, ["movie_id"], aggregates, "user_id", "unique_users", long_tail=True
        )
    avg_ratings = totals.withColumn(
        "avg_rating", mean_of_tenths(F.col("rating_tenths"), F.col("ratings"))
    )
    rated_movies = join_skewed(
        movies, avg_ratings.drop("rating_tenths"), "movie_id", probe=ml_movies
    ).selectExpr(
        "movie_id",
        "title",
        "genres",
        "avg_rating",
        "ratings * copies AS rating_count",
        "unique_users",
    )
    return rated_movies.where(F.col("rating_count") >= min_ratings)


def catalog(show_catalog: DataFrame) -> DataFrame:
    """Return streaming catalog rows with a non-null title, parsing the date added and release year."""
    return show_catalog.where("title IS NOT NULL").select(
        "show_id",
        "type",
        "title",
        "director",
        F.col("cast_list").alias("cast_members"),
        "country",
        try_long_date("date_added").alias("date_added"),
        F.year(try_long_date("date_added")).cast("bigint").alias("added_year"),
        try_integer("release_year").alias("release_year"),
        F.col("rating").alias("maturity_rating"),
        "duration",
        F.col("listed_in").alias("genre"),
        "description",
    )


def dated_ratings(ml_ratings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ratings with a positive timestamp, adding the UTC date: the rating side of the `user_ratings` join."""
    ratings_with_date = ml_ratings.where("rating_timestamp > 0").withColumn(
        "rating_date", epoch_date("rating_timestamp")
    )
    return ratings_with_date.selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "rating_date",
        "BIGINT(year(rating_date)) AS rating_year",
        "BIGINT(month(rating_date)) AS rating_month",
        *carry,
    )


def user_ratings(ml_ratings: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Inner join `dated_ratings` to `ml_movies`, adding each movie's title and genres."""
    return _with_title_and_genres(dated_ratings(ml_ratings), ml_movies)


def tags(ml_tags: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Inner join non-null tags to `ml_movies`, adding the UTC tag date and each movie's title and genres."""
    non_null_tags = ml_tags.where("tag IS NOT NULL")
    tags_with_date = non_null_tags.select(
        "user_id", "movie_id", "tag", epoch_date("tag_timestamp").alias("tag_date")
    )
    return _with_title_and_genres(tags_with_date, ml_movies)


def filter_credit_categories(title_principals: DataFrame) -> DataFrame:
    return title_principals.where(F.col("category").isin(*CREDIT_CATEGORIES))


def cast_crew(
    title_principals: DataFrame,
    name_basics: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    min_votes: int = MIN_VOTES_FOR_CREDITS,
) -> DataFrame:
    """Return acting and directing credits for popular movies, with the person's name and the movie's score.

    Credits are first filtered to movies with at least `min_votes` votes, so no join fans out beyond the
    result size.
    """
    credits = filter_credit_categories(title_principals).select(
        "tconst", "nconst", "category", "job", "characters"
    )
    movies = title_basics.where("titletype = 'movie'").selectExpr(
        "tconst", "primarytitle AS title", "startyear AS release_year"
    )
    title_joiner = SkewedJoiner(credits.select("tconst"))
    popular_credits = title_joiner.join(
        credits,
        _popular_movie_keys(title_basics, title_ratings, min_votes),
        "left_semi",
    )
    with_names = join_skewed(
        popular_credits,
        name_basics.select("nconst", "primaryname"),
        "nconst",
        probe=credits,
    )
    with_scores = title_joiner.join(
        title_joiner.join(with_names, movies),
        scores_with_min_votes(title_ratings, min_votes).drop("loaded_at"),
    )
    return with_scores.select(
        *credits.columns,
        "primaryname",
        "title",
        "release_year",
        "imdb_rating",
        "numvotes",
    )


def popular_movie_credits(
    title_principals: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    min_votes: int = MIN_VOTES_FOR_CREDITS,
) -> DataFrame:
    """Return acting and directing credits for popular movies. Unlike in `cast_crew`, duplicate titles add no rows."""
    credits = filter_credit_categories(title_principals).select(
        "tconst", "nconst", "category"
    )
    return join_skewed(
        credits,
        _popular_movie_keys(title_basics, title_ratings, min_votes),
        "tconst",
        "left_semi",
    )


def credited_people(
    title_principals: DataFrame,
    name_basics: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
) -> DataFrame:
    """Return the people in `cast_crew` with each of their categories and names, without fanning out the credits."""
    person_categories = (
        popular_movie_credits(title_principals, title_basics, title_ratings)
        .select("nconst", "category")
        .distinct()
    )
    return join_skewed(
        name_basics.select("nconst", "primaryname"), person_categories, "nconst"
    )


def _popular_movie_keys(
    title_basics: DataFrame, title_ratings: DataFrame, min_votes: int
) -> DataFrame:
    movie_keys = title_basics.where("titletype = 'movie'").select("tconst").distinct()
    return (
        scores_with_min_votes(title_ratings, min_votes)
        .select("tconst")
        .distinct()
        .join(movie_keys, "tconst", "left_semi")
    )


def _with_title_and_genres(df: DataFrame, ml_movies: DataFrame) -> DataFrame:
    joined = join_skewed(
        df, ml_movies.select("movie_id", "title", "genres"), "movie_id"
    )
    return joined.select(*df.columns, "title", "genres")
