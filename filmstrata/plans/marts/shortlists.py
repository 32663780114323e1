"""Movie shortlists based on user ratings. Filters and sorts use the rounded average from `top_rated`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import rounded_rating
from filmstrata.functions.text import pieces
from filmstrata.operators.joins import join_on_substring
from filmstrata.operators.ranking import (
    TopKSpec,
    ranking_order,
    build_top_k_lists,
    top_k_per_group,
    top_k_rows,
)

_TIEBREAKERS = ("movie_id", "title", "genres")

SHORTLISTS = {
    "most_rated": TopKSpec("rating_count", 15),
    "popular_but_disliked": TopKSpec(
        "rating_count", 10, "avg_rating < 2.5 AND rating_count > 100"
    ),
    "best": TopKSpec("rating_count", 15, "avg_rating >= 4 AND rating_count >= 500"),
    "hidden_gems": TopKSpec(
        "avg_rating", 15, "avg_rating >= 4 AND rating_count BETWEEN 50 AND 200"
    ),
}


def top_rated(movie_ratings: DataFrame) -> DataFrame:
    """Return every movie with enough ratings to be listed, with its average rounded to two decimal places."""
    avg_rating = rounded_rating(F.col("avg_rating")).alias("avg_rating")
    return movie_ratings.select(
        "movie_id", "title", avg_rating, "rating_count", "genres"
    )


def rated_genres(rated: DataFrame) -> DataFrame:
    """Return the distinct genres in `rated`, sorted by name."""
    return (
        rated.select(F.explode(pieces("genres", "|")).alias("genre"))
        .distinct()
        .orderBy("genre")
    )


def shortlist(rated: DataFrame, name: str, k: int | None = None) -> DataFrame:
    """Build the named list from `SHORTLISTS`, optionally overriding its length with `k`."""
    return SHORTLISTS[name]._replace(k=k or SHORTLISTS[name].k).of(rated, _TIEBREAKERS)


def most_viewed(rated: DataFrame, k: int | None = None) -> DataFrame:
    """Return the most viewed movies, using rating count as a proxy for view count."""
    return shortlist(rated, "most_rated", k).withColumnRenamed(
        "rating_count", "view_count"
    )


def all_shortlists(rated: DataFrame) -> DataFrame:
    return build_top_k_lists(rated, SHORTLISTS, _TIEBREAKERS)


def best_in_genre(
    rated: DataFrame, genre: str, min_ratings: int = 100, k: int = 10
) -> DataFrame:
    """Return the `k` highest-rated movies whose genres contain `genre` as a substring."""
    candidates = rated.where(
        F.col("genres").contains(genre) & (F.col("rating_count") >= min_ratings)
    )
    return top_k_rows(candidates, _rating_order(), k)


def best_in_each_genre(
    rated: DataFrame, min_ratings: int = 100, k: int = 10
) -> DataFrame:
    """Compute `best_in_genre` for all `rated_genres`. `rated` is scanned twice, so it should be materialized."""
    candidates = top_k_per_group(
        rated.where(F.col("rating_count") >= min_ratings),
        ["genres"],
        _rating_order(),
        k,
    )
    matched = join_on_substring(candidates, "genres", rated_genres(rated), "genre")
    return top_k_per_group(matched, ["genre"], _rating_order(), k).select(
        "genre", "position", *rated.columns
    )


def _rating_order() -> list[Column]:
    return [F.desc("avg_rating"), *ranking_order("rating_count", *_TIEBREAKERS)]
