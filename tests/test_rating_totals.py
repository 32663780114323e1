"""Tests for per-movie rating aggregates: edge-case handling and shuffle volume."""

import pytest

from filmstrata.jobs.publishing import publish
from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.targets import TARGETS
from filmstrata.plans import keyed, silver
from filmstrata.plans.datasets import views
from tests.plan_checks import checking_every_write, counting_rows
from tests.support import NOW, append_to_bronze, make_table_df, rating, collect_sorted

STATS_COLUMNS = ("movie_id", "avg_rating", "rating_count", "unique_users")
HOT_MOVIE, FANS = 0, 10_000
SMALL_MOVIES, RATERS = range(1, 3001), 8
SMALL_RATINGS = len(SMALL_MOVIES) * RATERS

# Synthetic data: nulls in every column, duplicates, out-of-range values, and movie IDs present in only one table.
EDGE_CASE_RATINGS = [
    *[rating(1, 1, 4.0)] * 2,
    rating(1, 1, 1.0),
    rating(2, 1, None),
    rating(None, 1, 3.0),
    *[rating(None, 2, 9.9)] * 2,
    rating(0, 3, None),
    rating(-1, 3, None),
    rating(1, None, 5.0),
    rating(1, 9, 5.0),
]
EDGE_CASE_MOVIES = [
    {"movie_id": 1, "title": "One"},
    *({"movie_id": key} for key in (None, 1, 2, 2, 3, 4)),
]


@pytest.fixture
def long_tail(warehouse):
    """Load skewed data: many sparsely rated movies, plus a hot key with over half of its ratings from user 0."""
    tail_ratings = (
        rating(1000 * user + key, key, 3.0)
        for user in range(RATERS)
        for key in SMALL_MOVIES
    )
    hot_key_ratings = (
        rating(user, HOT_MOVIE, 4.0) for user in [*range(FANS), *[0] * FANS]
    )
    append_to_bronze(warehouse, "ml_ratings", *tail_ratings, *hot_key_ratings)
    append_to_bronze(
        warehouse,
        "ml_movies",
        *({"movie_id": key} for key in (HOT_MOVIE, *SMALL_MOVIES)),
    )
    return warehouse


def test_refresh_shuffles_long_tail_once_and_preaggregates_hot_key(
    spark, long_tail, as_if_large
):
    with checking_every_write(), counting_rows(spark) as row_counts:
        refresh(long_tail, NOW, targets=["rating_stats"])
    assert collect_sorted(
        TARGETS["rating_stats"].stored(long_tail).read(), *STATS_COLUMNS
    ) == [
        (HOT_MOVIE, 4.0, 2 * FANS, FANS),
        *((key, 3.0, RATERS, RATERS) for key in SMALL_MOVIES),
    ]
    assert row_counts.shuffled < SMALL_RATINGS + 3 * len(SMALL_MOVIES)


def test_rating_stats_count_all_rows_but_ignore_null_users_and_ratings(
    spark, as_if_large
):
    movies_df = make_table_df(spark, "ml_movies", EDGE_CASE_MOVIES)
    stats_df = keyed.rating_stats(
        make_table_df(spark, "ml_ratings", EDGE_CASE_RATINGS), movies_df
    )
    assert collect_sorted(stats_df, *STATS_COLUMNS) == [
        (1, 3.0, 5, 2),
        (2, 9.9, 2, 0),
        (3, None, 2, 2),
    ]
    assert (
        collect_sorted(
            keyed.rating_stats(make_table_df(spark, "ml_ratings", []), movies_df)
        )
        == []
    )


def test_publish_shuffles_long_tail_once_and_preaggregates_hot_key(
    spark, long_tail, as_if_large
):
    with checking_every_write(), counting_rows(spark) as row_counts:
        published = publish(long_tail, ["silver_movie_ratings"])
    assert collect_sorted(published["silver_movie_ratings"], *STATS_COLUMNS) == [
        (HOT_MOVIE, 4.0, 2 * FANS, FANS)
    ]
    assert row_counts.shuffled < SMALL_RATINGS + 5 * len(SMALL_MOVIES)


def test_view_without_unique_users_shuffles_only_per_movie_rows(
    spark, long_tail, as_if_large
):
    with counting_rows(spark) as row_counts:
        avg_ratings_df = views(spark, long_tail.bronze())["silver_movie_ratings"].drop(
            "unique_users"
        )
        long_tail.table("gold", "means").replace(avg_ratings_df)
    assert row_counts.shuffled < 5 * len(SMALL_MOVIES)


@pytest.mark.parametrize("as_view", [False, True])
def test_silver_counts_non_null_ratings_per_duplicate_movie_row_and_users_once(
    spark, as_if_large, as_view
):
    ratings_df = make_table_df(spark, "ml_ratings", EDGE_CASE_RATINGS)
    movies_df = make_table_df(spark, "ml_movies", EDGE_CASE_MOVIES)
    assert collect_sorted(
        silver.movie_ratings(ratings_df, movies_df, 0, as_view), *STATS_COLUMNS, "title"
    ) == [
        (1, 3.0, 4, 2, None),
        (1, 3.0, 4, 2, "One"),
        (2, 9.9, 4, 0, None),
        (3, None, 0, 2, None),
    ]
    assert (
        collect_sorted(
            silver.movie_ratings(
                make_table_df(spark, "ml_ratings", []), movies_df, 0, as_view
            )
        )
        == []
    )
