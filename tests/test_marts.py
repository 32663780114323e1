"""Tests for marts and their options, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from filmstrata.plans import keyed, silver, star, weighted
from filmstrata.plans.marts import catalog, finance, genres, movies, people
from tests.support import make_table_df, movie, rating, make_df, score, collect_sorted


def genre_list(*names):
    return str([{"id": genre_id, "name": name} for genre_id, name in enumerate(names)])


def make_typed_metadata(spark, *rows):
    fields = (
        "id",
        "title",
        "budget",
        "revenue",
        "vote_average",
        "vote_count",
        "runtime",
        "release_date",
        "genres",
    )
    return silver.movies_metadata(
        make_table_df(
            spark, "movies_metadata", (dict(zip(fields, row)) for row in rows)
        )
    )


@pytest.fixture(scope="module")
def metadata(spark):
    return make_typed_metadata(
        spark,
        (
            "1",
            "One",
            "100",
            "300",
            "8.0",
            "10",
            "81.0",
            "2000-01-05",
            genre_list("Drama", "Comedy"),
        ),
        (
            "2",
            "Two",
            "200",
            "100",
            "6.0",
            "30",
            "100",
            "2000-06-01",
            genre_list("Drama"),
        ),
        (
            "3",
            "Three",
            "0",
            None,
            "7.0",
            "30",
            None,
            "1995-13-45",
            genre_list("Comedy"),
        ),
        (
            "4",
            "Four",
            "unknown",
            "50",
            "5.0",
            "5",
            "90",
            "2001-02-03",
            genre_list("Horror"),
        ),
        ("1997-08-20", "Cut in two"),
        ("6",),
    )


def test_genre_performance(metadata):
    assert collect_sorted(genres.genre_performance(metadata)) == [
        ("Comedy", 2, 7.5, 300, 50, 250, 81.0, 40, 1),
        ("Drama", 2, 7.0, 200, 150, 50, 90.5, 40, 1),
        ("Horror", 1, 5.0, 50, None, None, 90.0, 5, 3),
    ]


def test_financial_metrics(metadata):
    financials_df = finance.movie_financials(metadata)
    assert collect_sorted(
        financials_df, "profit", "roi", "revenue_to_budget_ratio", "profit_margin"
    ) == [
        (-100, -50.0, 0.5, -100.0),
        (200, 200.0, 3.0, 66.67),
    ]
    assert collect_sorted(finance.financial_summary(financials_df)) == [
        (2, 200, 50, 75)
    ]
    per_genre_df = keyed.genre_financials(keyed.financial_performance(metadata))
    assert collect_sorted(per_genre_df, "genre", "total_movies", "avg_roi") == [
        ("Comedy", 1, 200.0),
        ("Drama", 2, 75.0),
    ]


def test_ratings_use_decimal_rounding_and_tolerate_extreme_values(spark):
    rows = [
        ("1", "One", None, None, text, None, None, None, genre_list(text))
        for text in ("1.005", "1e30")
    ]
    assert collect_sorted(
        genres.genre_performance(make_typed_metadata(spark, *rows)), "avg_rating"
    ) == [(1.01,), (1e30,)]


def test_thresholds_are_inclusive(spark):
    titles_df = make_table_df(spark, "title_basics", [movie("tt1"), movie("tt2")])
    scores_df = make_table_df(
        spark, "title_ratings", [score("tt1", numvotes=99), score("tt2", numvotes=100)]
    )
    assert collect_sorted(silver.imdb_movies(titles_df, scores_df), "tconst") == [
        ("tt2",)
    ]
    counts = {1: 49, 2: 50, 3: 25}
    ratings_df = make_table_df(
        spark,
        "ml_ratings",
        (
            rating(user_id, movie_id, 4.0)
            for movie_id in counts
            for user_id in range(counts[movie_id])
        ),
    )
    movies_df = make_table_df(
        spark, "ml_movies", ({"movie_id": movie_id} for movie_id in (1, 2, 3, 3))
    )
    movie_ratings_df = silver.movie_ratings(ratings_df, movies_df)
    assert collect_sorted(
        movie_ratings_df, "movie_id", "rating_count", "unique_users"
    ) == [(2, 50, 50), (3, 50, 25)]


def test_empty_country_appears_in_breakdown_but_not_in_dimension(spark):
    titles_df = silver.catalog(
        make_table_df(
            spark, "show_catalog", [{"title": "One", "country": "Peru, France,"}]
        )
    )
    assert collect_sorted(catalog.breakdown(titles_df), "position", "label") == [
        (1, ""),
        (2, "France"),
        (3, "Peru"),
    ]
    assert collect_sorted(star.dim_countries(titles_df)) == [(1, "France"), (2, "Peru")]


def test_date_dimension_range_and_attributes(spark):
    days = collect_sorted(star.dim_date(spark))
    assert days[0] == (19500101, date(1950, 1, 1), 1950, 1, 1, "Jan", 1, 0, "Sun", 52)
    assert days[-1][0] == 20291231


def test_matches_genre_at_end_of_long_string(spark):
    genres_text = ",".join(f"Genre {n}" for n in range(10_000)) + ",Musical"
    movies_df = silver.imdb_movies(
        make_table_df(spark, "title_basics", [movie("tt1", genres=genres_text)]),
        make_table_df(spark, "title_ratings", [score("tt1")]),
    )
    genres_df = make_df(spark, "genre string", [("Music",), ("Drama",)])
    assert collect_sorted(
        movies.popular_in_each_genre(movies_df, genres_df), "genre", "tconst"
    ) == [("Music", "tt1")]


def test_people_with_same_name_are_merged_unless_grouped_by_id(spark):
    credits = weighted.credits_from_bronze(
        make_table_df(
            spark,
            "title_principals",
            (
                {"tconst": f"tt{n}", "nconst": f"nm{n}", "category": "actor"}
                for n in (1, 2, 2)
            ),
        ),
        make_table_df(
            spark,
            "name_basics",
            ({"nconst": f"nm{n}", "primaryname": "Same Name"} for n in (1, 2)),
        ),
        make_table_df(spark, "title_basics", [movie("tt1"), movie("tt2")]),
        make_table_df(
            spark,
            "title_ratings",
            [score("tt1", averagerating=9.0), score("tt2", averagerating=4.0)],
        ),
    )
    metric_columns = ("movie_count", "avg_rating", "total_votes")
    assert collect_sorted(
        people.people_performance(credits, min_acted=1), *metric_columns
    ) == [(2, 5.67, 3000)]
    by_id_df = people.people_performance(
        credits, min_acted=1, person=["nconst", "primaryname"]
    )
    assert collect_sorted(by_id_df, *metric_columns) == [(1, 4.0, 2000), (1, 9.0, 1000)]
