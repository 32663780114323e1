"""Rating and box office metrics by genre, built from the typed metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import rounded_mean, rounded_ratio, to_wide_decimal
from filmstrata.functions.text import json_names
from filmstrata.operators.ranking import (
    ranking_order,
    add_group_row_number,
    rank_descending,
)

TREND_GENRES = ("Drama", "Comedy", "Action")
_AVERAGED_COLUMNS = ("revenue", "budget", "runtime")
_RANKING_MEASURES = {
    "rating_position": "avg_rating",
    "revenue_position": "avg_revenue",
    "movies_position": "total_movies",
}


def genre_performance(metadata: DataFrame) -> DataFrame:
    """Compute mean rating, financials and runtime per genre, ranked by votes. Unknown amounts are averaged in as 0."""
    profit_numerator = F.expr("revenue * budgets - budget * revenues")
    genre_metrics = _totals_per_genre(metadata).select(
        "genre",
        F.col("movies").alias("total_movies"),
        _mean_score().alias("avg_rating"),
        rounded_ratio(F.col("revenue"), F.col("revenues"), 0).alias("avg_revenue"),
        rounded_ratio(F.col("budget"), F.col("budgets"), 0).alias("avg_budget"),
        rounded_ratio(
            profit_numerator, to_wide_decimal("revenues") * F.col("budgets"), 0
        ).alias("avg_profit"),
        rounded_ratio(F.col("runtime"), F.col("runtimes"), 1).alias("avg_runtime"),
        F.col("votes").try_cast("bigint").alias("total_votes"),
    )
    ranked = rank_descending(genre_metrics, "total_votes", "genre_popularity_rank")
    return ranked.withColumn(
        "genre_popularity_rank", F.col("genre_popularity_rank").cast("int")
    )


def genre_by_year(metadata: DataFrame) -> DataFrame:
    """Compute the movie count, mean rating and mean revenue per genre and release year."""
    return _totals_per_genre(
        metadata.where("release_year IS NOT NULL"), "release_year"
    ).select(
        "genre",
        "release_year",
        F.col("movies").alias("movie_count"),
        _mean_score().alias("avg_rating"),
        rounded_ratio(F.col("revenue"), F.col("revenues"), 0).alias("avg_revenue"),
    )


def genre_options(by_year: DataFrame) -> DataFrame:
    """Return the distinct genres in sorted order, for use as filter options."""
    return by_year.select("genre").distinct().orderBy("genre")


def genre_stats(by_year: DataFrame) -> DataFrame:
    """Roll up `genre_by_year`, weighting years equally, whereas `genre_performance` weights movies equally."""
    genre_totals = by_year.groupBy("genre").agg(
        F.sum("movie_count").alias("total_movies"),
        rounded_mean(to_wide_decimal("avg_revenue"), 0).alias("avg_revenue"),
        *_score_totals("avg_rating"),
    )
    return genre_totals.select(
        "genre", "total_movies", _mean_score().alias("avg_rating"), "avg_revenue"
    )


def genre_leaders(by_year: DataFrame) -> DataFrame:
    """Return `genre_stats` with each genre's rank by rating, revenue and movie count.

    Each genre is exploded to one row per ranking so that a single distributed sort computes all three.
    """
    stats = genre_stats(by_year)
    exploded = stats.withColumn("league", F.explode(F.lit(list(_RANKING_MEASURES))))
    order = [
        F.when(F.col("league") == ranking, F.col(measure)).desc()
        for ranking, measure in _RANKING_MEASURES.items()
    ]
    ranked = add_group_row_number(
        exploded, "league", [*order, F.asc("genre")], "position"
    )
    return ranked.groupBy(*stats.columns).agg(
        *(
            F.max(F.when(F.col("league") == ranking, F.col("position")))
            .cast("int")
            .alias(ranking)
            for ranking in _RANKING_MEASURES
        )
    )


def genre_headlines(by_year: DataFrame) -> DataFrame:
    """Return the genre count and the top genre by rating and by movie count. Ties are broken alphabetically."""

    def top_genre_by(measure: str) -> Column:
        return F.min_by(
            "genre",
            F.when(F.col(measure).isNotNull(), F.struct(-F.col(measure), "genre")),
        )

    return genre_stats(by_year).agg(
        F.count("*").alias("genres"),
        top_genre_by("avg_rating").alias("best_rated"),
        top_genre_by("total_movies").alias("most_movies"),
    )


def top_genres(by_year: DataFrame, measure: str, k: int = 15) -> DataFrame:
    """Return the top `k` rows of `genre_stats` by `measure`, adding mean revenue in millions."""
    top_k = genre_stats(by_year).orderBy(*ranking_order(measure, "genre")).limit(k)
    return top_k.withColumn("avg_revenue_m", F.col("avg_revenue") / 1e6)


def genre_trend_matrix(
    by_year: DataFrame,
    genres: Sequence[str] = TREND_GENRES,
    first: int = 1980,
    last: int = 2023,
) -> DataFrame:
    """Pivot movie counts per release year into one column for each of `genres`, named in lowercase."""
    filtered = by_year.where(
        F.col("genre").isin(*genres) & F.col("release_year").between(first, last)
    )
    return filtered.groupBy("release_year").agg(
        *(
            F.sum(
                F.when(F.col("genre") == genre, F.col("movie_count")).otherwise(0)
            ).alias(genre.lower())
            for genre in genres
        )
    )


def _totals_per_genre(metadata: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sums (e.g. `revenue`) and non-null counts (e.g. `revenues`) by genre and `group_cols`.

    Movies are pre-aggregated by genre list to avoid parsing the same list for every movie.
    """
    subtotals = metadata.groupBy("genres", *group_cols).agg(
        F.count("*").alias("movies"),
        F.sum(to_wide_decimal("vote_count")).alias("votes"),
        *(F.sum(to_wide_decimal(name)).alias(name) for name in _AVERAGED_COLUMNS),
        *(F.count(name).alias(f"{name}s") for name in _AVERAGED_COLUMNS),
        *_score_totals("vote_average"),
    )
    aggs = (
        F.expr(f"sum({name}) AS {name}")
        for name in subtotals.drop("genres", *group_cols).columns
    )
    return (
        subtotals.withColumn("genre", F.explode(json_names("genres")))
        .groupBy("genre", *group_cols)
        .agg(*aggs)
    )


def _score_totals(column: str) -> list[Column]:
    """Return sum and count aggregates for a score column, both as doubles and cast to exact decimals."""
    decimal_expr = f"try_cast({column} AS DECIMAL(28,18))"
    return [
        F.expr(f"sum({column}) AS score"),
        F.expr(f"count({column}) AS scores"),
        F.expr(f"sum({decimal_expr}) AS written_score"),
        F.expr(f"count({decimal_expr}) AS written_scores"),
    ]


def _mean_score() -> Column:
    """Compute the mean from `_score_totals` to two decimal places. Exact unless a score overflows the decimal type."""
    decimal_mean = rounded_ratio(F.col("written_score"), F.col("scores"), 2)
    return F.when(F.expr("written_scores = scores"), decimal_mean).otherwise(
        F.expr("round(score / scores, 2)")
    )
