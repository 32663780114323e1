"""Build and publish the silver datasets, the marts and the star schema."""

from __future__ import annotations

import uuid
from collections import ChainMap
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from filmstrata.concurrency import run_dag, select_with_dependencies
from filmstrata.functions.times import utc_now
from filmstrata.jobs.targets import TARGETS
from filmstrata.operators.rows import union_all
from filmstrata.plans.datasets import DATASETS, MARTS, SILVER, STAR, resolve_datasets
from filmstrata.sources.exports import LazyTables
from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.tables import run_label
from filmstrata.sources.warehouse import Warehouse

# Key column used for the distinct count of each star schema table.
STAR_KEYS = {
    "dim_movies": "movie_sk",
    "dim_genres": "genre_sk",
    "dim_actors": "actor_sk",
    "dim_directors": "director_sk",
    "dim_date": "date_sk",
    "dim_countries": "country_sk",
    "fact_ratings": "movie_id",
    "fact_movie_financials": "movie_sk",
    "fact_catalog": "show_id",
    "fact_cast_performance": "tconst",
    "bridge_movie_genre": "movie_sk",
}


def publish(
    warehouse: Warehouse,
    names: Iterable[str],
    now: datetime | None = None,
    bronze: LazyTables | None = None,
) -> dict[str, DataFrame]:
    """Create or replace the named datasets from a single `bronze` snapshot and return the stored tables.

    Inputs that are also in `names` are read from their materialized tables. Other inputs are computed on the fly.
    `now` is recorded as the datasets' write timestamp.
    """
    requested, bronze = list(names), warehouse.bronze() if bronze is None else bronze
    datasets = resolve_datasets(requested)
    label = run_label(now or utc_now(), uuid.uuid4().hex)

    def build_dataset(name: str, inputs: dict[str, DataFrame]) -> DataFrame:
        dataset = datasets[name]
        df = dataset.plan(warehouse.spark, ChainMap(inputs, bronze))
        return (
            warehouse.publish(dataset.layer, name, df, dataset.partition_by, label)
            if name in requested
            else df
        )

    dependencies = select_with_dependencies(
        requested, {name: dataset.inputs for name, dataset in datasets.items()}
    )
    with scratch_scope():
        outputs = run_dag(warehouse.spark, dependencies, build_dataset)
    return {name: outputs[name] for name in requested}


def read_current_rows(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """Read the current rows of any table in the warehouse's `data_tables`."""
    if layer == "bronze":
        return warehouse.bronze()[name]
    for target in TARGETS.values():
        if (target.layer, target.table) == (layer, name):
            return target.stored(warehouse).read()
    return warehouse.table(
        layer, name, DATASETS[name].schema if name in DATASETS else None
    ).read()


def read_published_tables(warehouse: Warehouse) -> LazyTables:
    """Return a lazy mapping of the bronze tables and the latest published version of each dataset."""
    return LazyTables(
        lambda name: read_current_rows(
            warehouse, DATASETS[name].layer if name in DATASETS else "bronze", name
        )
    )


def build_gold_marts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Publish the seven silver datasets and the sixteen marts built from them, and return each mart's row count."""
    published = publish(warehouse, [*SILVER, *MARTS], now)
    return union_all(
        published[name].selectExpr(f"'{name}' AS mart_name", "count(*) AS row_count")
        for name in MARTS
    )


def build_star_schema(
    warehouse: Warehouse, now: datetime | None = None, bronze: LazyTables | None = None
) -> DataFrame:
    """Publish the star schema and return each table's row count and distinct key count.

    Silver datasets shared by several of its tables are also published, so each is computed only once.
    """
    published = publish(
        warehouse, ["silver_movies_metadata", "silver_cast_crew", *STAR], now, bronze
    )
    return union_all(
        published[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
        )
        for name, key in STAR_KEYS.items()
    )
