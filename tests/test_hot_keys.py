"""Reports with small results avoid a quadratic join explosion when a key is skewed on both sides.

Each table repeats one key so often that the full silver join would produce at least ten billion rows.
"""

import threading
from decimal import Decimal

import pytest

from filmstrata.queries import audience, movies, people, silver, star
from tests.support import NOW, movie, rating, score, collect_sorted, write_export

COPIES = 100_000
PAIRS = COPIES * COPIES
TIMEOUT_SECONDS = 90


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    credits = [
        {"nconst": "nm1", "category": "actress"},
        {"nconst": "nm2", "category": "director"},
    ]
    return write_export(
        tmp_path_factory.mktemp("hot"),
        title_basics=[
            movie("tt2"),
            *(
                movie("tt1", primarytitle=f"{n:06}", genres="Drama")
                for n in range(COPIES)
            ),
        ],
        title_ratings=[
            score("tt2"),
            *(score("tt1", numvotes=2000 + n) for n in range(COPIES)),
        ],
        title_principals=[
            {**credit, "tconst": title}
            for title in ["tt2", *["tt1"] * COPIES]
            for credit in credits
        ],
        name_basics=[{"nconst": "nm1", "primaryname": "Ann"}, {"nconst": "nm2"}]
        * COPIES,
        movies_metadata=[
            {
                "id": "1",
                "title": "One",
                "release_date": "2000-01-01",
                "genres": "[{'name': 'Drama'}]",
            }
        ],
        ml_movies=[{"movie_id": 1, "title": "One", "genres": "Drama"}] * COPIES,
        ml_ratings=[rating(n % 2, 1, 4.0) for n in range(COPIES)],
        ml_tags=[
            {"user_id": n % 2, "movie_id": 1, "tag": "fun"} for n in range(COPIES)
        ],
    )


@pytest.fixture
def deadline(spark):
    timer = threading.Timer(TIMEOUT_SECONDS, spark.sparkContext.cancelAllJobs)
    timer.start()
    yield
    timer.cancel()


CASES = [
    (
        movies.top_movies,
        ("list_name", "position", "title", "numvotes"),
        [("by_rating", n + 1, "000000", 2000 + n) for n in range(100)]
        + [("by_votes", n + 1, f"{n:06}", 1999 + COPIES) for n in range(100)],
    ),
    (
        movies.most_popular_by_year,
        (),
        [(2000, "tt1", "000000", 1999 + COPIES, Decimal("7.0"))],
    ),
    (
        movies.popular_in_genre,
        ("position", "title"),
        [(n + 1, f"{n:06}") for n in range(10)],
    ),
    (star.dim_genres, (), [(1, "Drama")]),
    (star.dim_actors, (), [(1, "nm1", "Ann", "actress")]),
    (star.dim_directors, (), [(1, "nm2", None)]),
    (people.collaboration_groups, (), [("nm1", "nm1", 2, 1), ("nm2", "nm1", 2, 1)]),
    (audience.movies_by_tag, (), [("fun", "One", PAIRS, 2)]),
    (audience.rating_distribution, (), [(Decimal("4.0"), PAIRS)]),
    (audience.ratings_by_year, (), [(1970, PAIRS, 2, 4.0)]),
    (audience.engagement_by_genre, (), [("Drama", PAIRS, 2, 4.0)]),
    (
        audience.approx_genre_audience,
        (),
        [("Drama", "1970", PAIRS, 2), ("Drama", "ALL", PAIRS, 2)],
    ),
]


@pytest.mark.parametrize(
    ("query", "columns", "expected"), CASES, ids=[query.__name__ for query, *_ in CASES]
)
def test_hot_key_does_not_cause_join_explosion(
    spark, export, deadline, query, columns, expected
):
    assert collect_sorted(query(spark, export), *columns) == expected


def test_weighted_mean_handles_pair_weight_exceeding_64_bits(spark, tmp_path, deadline):
    roles = [
        {"nconst": "nm1", "category": "actor"},
        {"nconst": "nm1", "category": "director"},
    ]
    export = write_export(
        tmp_path,
        title_basics=[movie("tt2"), *[movie("tt1")] * COPIES],
        title_ratings=[score("tt2", averagerating=1.0), *[score("tt1")] * COPIES],
        title_principals=[
            {**role, "tconst": title} for title in ("tt1", "tt2") for role in roles
        ],
        name_basics=[{"nconst": "nm1", "primaryname": "Ann"}],
    )
    assert collect_sorted(people.actor_director_combos(spark, export)) == [
        ("Ann", "Ann", 2, 7.0)
    ]


@pytest.fixture(scope="module")
def unmatched(spark, tmp_path_factory):
    """Write an export whose hot title matches no metadata, rated movie title, link or known person's credit."""
    metadata = {
        "id": "1",
        "title": "One",
        "imdb_id": "tt0000002",
        "genres": "[{'name': 'Drama'}]",
    }
    links = {
        "file_path": "ml/links.csv",
        "stage": "ml",
        "arrived_at": NOW,
        "file_text": "header\n1,2,1\n",
    }
    return write_export(
        tmp_path_factory.mktemp("unmatched"),
        title_basics=[movie("tt0000002", primarytitle="One"), *[movie("tt1")] * COPIES],
        title_ratings=[score("tt0000002"), *[score("tt1")] * COPIES],
        title_principals=[
            {"tconst": "tt0000002", "nconst": "nm1", "category": "actor"},
            {"tconst": "tt1", "nconst": "nm9", "category": "actor"},
        ],
        name_basics=[{"nconst": "nm1", "primaryname": "Ann"}],
        movies_metadata=[
            {**metadata, "budget": "10", "revenue": "30", "release_date": "2000-05-01"}
        ],
        ml_movies=[{"movie_id": 1, "title": "ONE"}],
        ml_ratings=[rating(n, 1, 4.0) for n in range(50)],
        staged_files=[links],
    )


UNMATCHED_CASES = [
    (star.dim_movies, ("movie_sk", "tconst", "numvotes"), [(1, "tt0000002", 1000)]),
    (star.fact_movie_financials, ("movie_sk", "profit", "numvotes"), [(1, 20, 1000)]),
    (star.bridge_movie_genre, (), [(1, 1, "One", 1, "Drama")]),
    (star.star_profit_by_genre_quarter, (), [("Drama", 2, 1, 1, 30, 20, 200.0)]),
    (
        star.build_star_schema,
        ("row_count",),
        list(zip([0, 0, 0, 1, 1, 1, 1, 1, 1, 50, 29_220])),
    ),
    (movies.rating_comparison, (), [("tt0000002", 1, "One", Decimal("7.0"), 4.0)]),
    (
        movies.rating_comparison_by_links,
        (),
        [("tt0000002", 1, "One", Decimal("7.0"), 4.0)],
    ),
    (silver.silver_cast_crew, ("primaryname", "title"), [("Ann", "One")]),
    (star.fact_cast_performance, ("primaryname", "title"), [("Ann", "One")]),
]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    UNMATCHED_CASES,
    ids=[query.__name__ for query, *_ in UNMATCHED_CASES],
)
def test_unmatched_hot_key_avoids_join_explosion(
    spark, unmatched, as_if_large, deadline, query, columns, expected
):
    assert collect_sorted(query(spark, unmatched), *columns) == expected
