"""Registry of datasets and their dependencies, used for both publishing and lineage."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import silver, star
from filmstrata.plans.marts import (
    audience,
    catalog,
    finance,
    genres,
    movies,
    people,
    tags,
)
from filmstrata.plans.weighted import (
    credits_from_silver,
    genre_ratings_from_silver,
    rows_from_silver,
)
from filmstrata.sources.exports import LazyTables


@dataclass(frozen=True)
class Dataset:
    """A dataset definition. `build` receives the `inputs` in order, or the SparkSession if there are none.

    Partitioned datasets declare a `schema` because directory names don't preserve partition column types.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    schema: str | None = None

    def plan(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
        return (
            self.build(*(tables[name] for name in self.inputs))
            if self.inputs
            else self.build(spark)
        )


def _silver_dataset(build: Callable[..., DataFrame], *inputs: str) -> Dataset:
    return Dataset("silver", build, inputs)


def _gold_dataset(build: Callable[..., DataFrame], *inputs: str) -> Dataset:
    return Dataset("gold", build, inputs)


def _ratings_mart(build_mart: Callable[[DataFrame], DataFrame]) -> Dataset:
    return _gold_dataset(
        lambda df: build_mart(rows_from_silver(df)), "silver_user_ratings"
    )


def _credits_mart(build_mart: Callable[[DataFrame], DataFrame]) -> Dataset:
    return _gold_dataset(
        lambda df: build_mart(credits_from_silver(df)), "silver_cast_crew"
    )


SILVER = {
    "silver_movies_metadata": _silver_dataset(
        silver.movies_metadata, "movies_metadata"
    ),
    "silver_imdb_movies": _silver_dataset(
        silver.imdb_movies, "title_basics", "title_ratings"
    ),
    "silver_movie_ratings": _silver_dataset(
        silver.movie_ratings, "ml_ratings", "ml_movies"
    ),
    "silver_catalog": _silver_dataset(silver.catalog, "show_catalog"),
    "silver_user_ratings": _silver_dataset(
        silver.user_ratings, "ml_ratings", "ml_movies"
    ),
    "silver_tags": _silver_dataset(silver.tags, "ml_tags", "ml_movies"),
    "silver_cast_crew": _silver_dataset(silver.cast_crew, *silver.CREDIT_TABLES),
}

MARTS = {
    "top_movies": _gold_dataset(movies.top_movies, "silver_imdb_movies"),
    "most_popular_by_year": _gold_dataset(
        movies.most_popular_by_year, "silver_imdb_movies"
    ),
    "rating_comparison": _gold_dataset(
        movies.rating_comparison, "silver_imdb_movies", "silver_movie_ratings"
    ),
    "genre_performance": _gold_dataset(
        genres.genre_performance, "silver_movies_metadata"
    ),
    "genre_by_year": _gold_dataset(genres.genre_by_year, "silver_movies_metadata"),
    "movie_financials": _gold_dataset(
        finance.movie_financials, "silver_movies_metadata"
    ),
    "catalog_summary": _gold_dataset(catalog.catalog_summary, "silver_catalog"),
    "catalog_added_by_year": _gold_dataset(catalog.added_by_year, "silver_catalog"),
    "catalog_breakdown": _gold_dataset(catalog.breakdown, "silver_catalog"),
    "rating_distribution": _ratings_mart(audience.rating_distribution),
    "user_activity": _ratings_mart(audience.user_activity),
    "ratings_by_year": _ratings_mart(audience.ratings_by_year),
    "engagement_by_genre": _gold_dataset(
        lambda df: audience.engagement_by_genre(genre_ratings_from_silver(df)),
        "silver_user_ratings",
    ),
    "movies_by_tag": _gold_dataset(
        lambda df: tags.movies_by_tag(rows_from_silver(df)), "silver_tags"
    ),
    "people_performance": _credits_mart(people.people_performance),
    "actor_director_combos": _credits_mart(people.actor_director_combos),
}

STAR = {
    "dim_movies": _gold_dataset(
        star.dim_movies, "silver_movies_metadata", "silver_imdb_movies"
    ),
    "dim_genres": _gold_dataset(
        star.dim_genres, "silver_movies_metadata", "silver_imdb_movies"
    ),
    "dim_actors": _gold_dataset(star.dim_actors, "silver_cast_crew"),
    "dim_directors": _gold_dataset(star.dim_directors, "silver_cast_crew"),
    "dim_date": _gold_dataset(star.dim_date),
    "dim_countries": _gold_dataset(star.dim_countries, "silver_catalog"),
    "fact_ratings": Dataset(
        "gold",
        star.fact_ratings,
        ("silver_user_ratings",),
        partition_by=("rating_year",),
        schema="user_id bigint, movie_id bigint, rating decimal(2,1), rating_date date, rating_month bigint, "
        "title string, genres string, rating_year bigint",
    ),
    "fact_movie_financials": _gold_dataset(star.fact_movie_financials, "dim_movies"),
    "fact_catalog": _gold_dataset(star.fact_catalog, "silver_catalog"),
    "fact_cast_performance": _gold_dataset(
        star.fact_cast_performance, "silver_cast_crew"
    ),
    "bridge_movie_genre": _gold_dataset(
        star.bridge_movie_genre, "dim_movies", "dim_genres"
    ),
}

DATASETS = {**SILVER, **MARTS, **STAR}

# Equivalent plans that bypass `silver_imdb_movies`, whose join fans out quadratically on duplicate titles
# even when those rows are not needed.
_TITLE_INPUTS = SILVER["silver_imdb_movies"].inputs
_FROM_BRONZE_TITLES = {
    "rating_comparison": _gold_dataset(
        movies.rating_comparison_from_bronze, *_TITLE_INPUTS, "silver_movie_ratings"
    ),
    "dim_movies": _gold_dataset(
        star.dim_movies_from_bronze, "silver_movies_metadata", *_TITLE_INPUTS
    ),
    "dim_genres": _gold_dataset(
        star.dim_genres_from_bronze, "silver_movies_metadata", *_TITLE_INPUTS
    ),
}

# An equivalent plan that only counts distinct users when that column is selected.
_RATINGS_VIEW = {
    "silver_movie_ratings": _silver_dataset(
        partial(silver.movie_ratings, as_view=True), "ml_ratings", "ml_movies"
    ),
}


def resolve_datasets(stored: Collection[str]) -> dict[str, Dataset]:
    """Return the dataset definitions to use, given that the datasets in `stored` will be materialized."""
    datasets = (
        DATASETS if "silver_imdb_movies" in stored else DATASETS | _FROM_BRONZE_TITLES
    )
    return datasets if "silver_movie_ratings" in stored else datasets | _RATINGS_VIEW


def views(spark: SparkSession, bronze: Mapping[str, DataFrame]) -> LazyTables:
    """Expose the bronze tables and all derived datasets as lazy views, without publishing anything."""
    datasets = resolve_datasets(stored=())
    tables = LazyTables(
        lambda name: (
            datasets[name].plan(spark, tables) if name in datasets else bronze[name]
        )
    )
    return tables
