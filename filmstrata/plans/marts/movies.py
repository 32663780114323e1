"""Movie popularity and rating rankings, and comparisons of IMDb and MovieLens ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import join_on_substring, join_skewed
from filmstrata.operators.ranking import (
    TopKSpec,
    ascending,
    ranking_order,
    build_top_k_lists,
    top_k_per_group,
    top_k_rows,
)
from filmstrata.operators.rows import union_all
from filmstrata.plans.silver import (
    top_k_candidate_scores,
    movies_with_year,
    scored_movies,
    scores_with_min_votes,
)
from filmstrata.sources.scratch import materialize

TOP_MOVIES = {
    "by_votes": TopKSpec("numvotes", 100),
    "by_rating": TopKSpec("imdb_rating", 100),
}
MOVIES_PER_GENRE = 10

_TOP_MOVIE_COLUMNS = (
    "tconst",
    "title",
    "numvotes",
    "imdb_rating",
    "release_year",
    "genres",
)
_TITLE_TIEBREAKERS = ("title", "release_year", "genres")
_GENRE_MOVIE_COLUMNS = ("tconst", "title", "imdb_rating", "numvotes", "release_year")
_COMPARISON_COLUMNS = ("tconst", "movie_id", "title", "imdb_rating", "movielens_rating")


def top_movies(
    imdb_movies: DataFrame, specs: Mapping[str, TopKSpec] = TOP_MOVIES
) -> DataFrame:
    """Return the top movies by vote count and by rating."""
    return build_top_k_lists(
        imdb_movies.select(*_TOP_MOVIE_COLUMNS), specs, ties=_TOP_MOVIE_COLUMNS
    )


def top_movies_from_bronze(
    title_basics: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Compute `top_movies` from bronze, pruning titles and scores to top-k candidates before the join."""
    max_k = max(spec.k for spec in TOP_MOVIES.values())
    titles = top_k_per_group(
        movies_with_year(title_basics),
        ["tconst"],
        ascending(*_TITLE_TIEBREAKERS),
        max_k,
    )
    scores = union_all(
        top_k_candidate_scores(title_ratings, spec.measure, spec.k).withColumn(
            "drawn_for", F.lit(name)
        )
        for name, spec in TOP_MOVIES.items()
    )
    specs = {
        name: spec._replace(condition=f"drawn_for = '{name}'")
        for name, spec in TOP_MOVIES.items()
    }
    return build_top_k_lists(
        titles.join(scores, "tconst").select(*_TOP_MOVIE_COLUMNS, "drawn_for"),
        specs,
        _TOP_MOVIE_COLUMNS,
    ).drop("drawn_for")


def top_voted_candidates(
    title_basics: DataFrame, title_ratings: DataFrame, k: int
) -> DataFrame:
    """Return the silver movie rows that could rank in the top `k` by votes for a year or genre."""
    return join_skewed(
        movies_with_year(title_basics),
        top_k_candidate_scores(title_ratings, "numvotes", k),
        "tconst",
    )


def most_popular_by_year(imdb_movies: DataFrame) -> DataFrame:
    """Return the movie with the most votes for each release year."""
    order = ranking_order("numvotes", "tconst", "title", "imdb_rating")
    top_per_year = top_k_per_group(imdb_movies, ["release_year"], order, 1)
    return top_per_year.select(
        "release_year", "tconst", "title", "numvotes", "imdb_rating"
    )


def year_winners(by_year: DataFrame, first: int = 2000, last: int = 2023) -> DataFrame:
    """Filter `most_popular_by_year` to an inclusive range of years, newest first."""
    return by_year.where(F.col("release_year").between(first, last)).orderBy(
        F.desc("release_year")
    )


def movies_with_genres(imdb_movies: DataFrame) -> DataFrame:
    """Select the columns used by the genre browser, leaving `genres` as a single string."""
    return imdb_movies.select(*_GENRE_MOVIE_COLUMNS, "genres")


def popular_in_genre(
    imdb_movies: DataFrame, genre: str, k: int = MOVIES_PER_GENRE
) -> DataFrame:
    """Return the top `k` movies by votes in `genre`. Matching is by substring, so `Music` also matches `Musical`."""
    return top_k_rows(
        imdb_movies.where(F.col("genres").contains(genre)).select(
            *_GENRE_MOVIE_COLUMNS
        ),
        _votes_order(),
        k,
    )


def popular_in_each_genre(
    imdb_movies: DataFrame, genres: DataFrame, k: int = MOVIES_PER_GENRE
) -> DataFrame:
    """Compute `popular_in_genre` for every `genre` at once.

    Only the top `k` movies per `genres` string can rank in a genre's top `k`, so the rest are pruned before the join.
    """
    candidates = top_k_per_group(
        movies_with_genres(imdb_movies), ["genres"], _votes_order(), k
    )
    matched = join_on_substring(candidates, "genres", genres, "genre")
    return top_k_per_group(matched, ["genre"], _votes_order(), k).select(
        "genre", "position", *_GENRE_MOVIE_COLUMNS
    )


def rating_comparison(imdb_movies: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Join IMDb and MovieLens ratings on title, ignoring case."""
    scores = imdb_movies.selectExpr(
        "tconst", "title", "imdb_rating", "lower(title) AS folded"
    )
    return join_skewed(
        scores, _ratings_by_lowercase_title(movie_ratings), "folded"
    ).select(*_COMPARISON_COLUMNS)


def rating_comparison_from_bronze(
    title_basics: DataFrame, title_ratings: DataFrame, movie_ratings: DataFrame
) -> DataFrame:
    """Compute `rating_comparison` from bronze, joining IMDb scores only to titles with a MovieLens match."""
    return _join_rating_sources(
        title_basics,
        title_ratings,
        _ratings_by_lowercase_title(movie_ratings),
        "folded",
    )


def rating_comparison_by_links(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    movie_ratings: DataFrame,
    ml_links: DataFrame,
) -> DataFrame:
    """Join IMDb and MovieLens ratings through the `ml_links` ID mapping, regardless of title."""
    links = (
        ml_links.where("movie_id IS NOT NULL AND imdb_id > 0")
        .select("movie_id", "imdb_id")
        .distinct()
    )
    tconst_sql = "'tt' || lpad(STRING(imdb_id), greatest(7, length(STRING(imdb_id))), '0') AS tconst"
    avg_ratings = movie_ratings.selectExpr("movie_id", "avg_rating AS movielens_rating")
    linked_ratings = join_skewed(
        links.selectExpr("movie_id", tconst_sql), avg_ratings, "movie_id"
    )
    return _join_rating_sources(title_basics, title_ratings, linked_ratings, "tconst")


def _ratings_by_lowercase_title(movie_ratings: DataFrame) -> DataFrame:
    return movie_ratings.selectExpr(
        "movie_id", "avg_rating AS movielens_rating", "lower(title) AS folded"
    )


def _join_rating_sources(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    avg_ratings: DataFrame,
    join_key: str,
) -> DataFrame:
    """Join IMDb and MovieLens ratings, dropping unscored titles first so no join fans out beyond the result size."""
    lowercase_title = F.lower("title").alias("folded")
    probe = movies_with_year(title_basics).select("tconst", lowercase_title)
    titles = scored_movies(title_basics, title_ratings).select(
        "tconst", "title", lowercase_title
    )
    matched = join_skewed(titles, materialize(avg_ratings), join_key, probe=probe)
    return join_skewed(
        matched, scores_with_min_votes(title_ratings), "tconst", probe=probe
    ).select(*_COMPARISON_COLUMNS)


def _votes_order() -> list[Column]:
    return ranking_order("numvotes", "tconst", "title", "imdb_rating", "release_year")
