"""Reports on movie popularity, genres and financials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans.marts import finance, genres, movies
from filmstrata.queries.common import tables, view, with_side_outputs
from filmstrata.queries.ingestion import load_feed


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 movies by vote count and the top 100 by rating."""
    return movies.top_movies_from_bronze(
        *tables(spark, folder, "title_basics", "title_ratings")
    )


def most_popular_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most-voted movie for each release year."""
    most_popular_df = movies.most_popular_by_year(
        _read_top_voted_candidates(spark, folder, 1)
    )
    return with_side_outputs(
        most_popular_df, year_winners=movies.year_winners(most_popular_df)
    )


def year_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most-voted movie for each year from 2000 to 2023, newest first."""
    return movies.year_winners(
        movies.most_popular_by_year(_read_top_voted_candidates(spark, folder, 1))
    )


def movies_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rated movie with its genres string, for filtering by genre."""
    return movies.movies_with_genres(view(spark, folder, "silver_imdb_movies"))


def genre_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genres available as filter options."""
    return genres.genre_options(view(spark, folder, "genre_by_year"))


def popular_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by vote count for each genre in `genre_options`."""
    candidates_df = _read_top_voted_candidates(spark, folder, movies.MOVIES_PER_GENRE)
    return movies.popular_in_each_genre(candidates_df, genre_options(spark, folder))


def rating_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare IMDb and MovieLens ratings using a case-insensitive join on title."""
    return movies.rating_comparison_from_bronze(*_read_rating_sources(spark, folder))


def rating_comparison_by_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compare IMDb and MovieLens ratings, joined through the ID mapping in the staged link files."""
    return movies.rating_comparison_by_links(
        *_read_rating_sources(spark, folder), load_feed(spark, folder, "ml_links")
    )


def genre_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return genres ranked by total votes, with their mean rating, revenue, budget, profit and runtime."""
    return genres.genre_performance(view(spark, folder, "silver_movies_metadata"))


def genre_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movie count, mean rating and mean revenue per genre and release year."""
    return genres.genre_by_year(view(spark, folder, "silver_movies_metadata"))


def genre_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by rating, by revenue and by movie count."""
    by_year_df = genre_by_year(spark, folder)
    return with_side_outputs(
        genres.genre_leaders(by_year_df),
        genre_headlines=genres.genre_headlines(by_year_df),
    )


def genre_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre count, the highest-rated genre and the genre with the most movies."""
    return genres.genre_headlines(genre_by_year(spark, folder))


def genre_trend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drama, comedy and action movies released in each year from 1980 to 2023."""
    return genres.genre_trend_matrix(genre_by_year(spark, folder))


def movie_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Compute profit, ROI, revenue-to-budget ratio and margin for each movie with a known budget and revenue."""
    return finance.movie_financials(view(spark, folder, "silver_movies_metadata"))


def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary financial metrics, including the exact median ROI."""
    return finance.financial_summary(movie_financials(spark, folder))


def financial_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top movies by revenue, by profit and, among those meeting a minimum budget, by ROI."""
    return finance.financial_leaders(movie_financials(spark, folder))


def budget_against_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return budget and revenue, both unscaled and in millions, for the top 500 movies by revenue."""
    return finance.budget_against_revenue(movie_financials(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean revenue for each release year from 1980 to 2023."""
    return finance.revenue_trend(movie_financials(spark, folder))


def approx_roi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate ROI quartiles, per release year and overall."""
    return finance.roi_quartiles(movie_financials(spark, folder))


def _read_top_voted_candidates(spark: SparkSession, folder: str, k: int) -> DataFrame:
    return movies.top_voted_candidates(
        *tables(spark, folder, "title_basics", "title_ratings"), k
    )


def _read_rating_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        *tables(spark, folder, "title_basics", "title_ratings"),
        view(spark, folder, "silver_movie_ratings"),
    ]
