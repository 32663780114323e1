"""Table-level lineage and table statistics. Lineage edges are derived from the definitions that the jobs run."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.jobs.logs import Entry, merge_audit
from filmstrata.jobs.publishing import read_current_rows
from filmstrata.jobs.targets import TARGETS
from filmstrata.operators.graph import find_reachable_nodes
from filmstrata.operators.rows import union_all
from filmstrata.plans.datasets import DATASETS
from filmstrata.session import create_small_df
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.routing import ROUTES, SKIP_FILE
from filmstrata.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")
LINEAGE_SCHEMA = (
    "source_system string, source_location string, source_table string, target_location string, target_table string, "
    "layer string, transformation_type string, refresh_frequency string, is_active boolean"
)
TABLE_STATS_SCHEMA = "layer string, table_name string, row_count bigint, table_size_bytes bigint, last_modified timestamp_ntz"


def collect_table_stats(warehouse: Warehouse) -> DataFrame:
    """Publish and return the row count, size in bytes and modification time of every bronze, silver and gold table."""
    stats = run_in_parallel(
        warehouse.spark,
        (
            partial(_collect_table_stats, warehouse, *table)
            for table in warehouse.data_tables()
        ),
    )
    return warehouse.publish(
        "metadata",
        "table_stats",
        create_small_df(warehouse.spark, stats, TABLE_STATS_SCHEMA).coalesce(1),
    )


def _collect_table_stats(warehouse: Warehouse, layer: str, name: str) -> Entry:
    table = warehouse.table(layer, name)
    seed_path = warehouse.seed_path(name) if layer == "bronze" else None
    locations = [
        (FileSystem(warehouse.spark, path), path)
        for path in filter(None, [seed_path, *table.live_folders()])
    ]
    last_modified = datetime.fromtimestamp(
        max(fs.changed_at(path) for fs, path in locations), UTC
    )
    return {
        "layer": layer.upper(),
        "table_name": name,
        "row_count": read_current_rows(warehouse, layer, name).count(),
        "table_size_bytes": sum(fs.size(path) for fs, path in locations),
        "last_modified": last_modified.replace(tzinfo=None),
    }


class Edge(NamedTuple):
    """A lineage edge from a stage or table to a table. A location is a stage or a layer-qualified logical name."""

    source_system: str
    source_location: str
    source_table: str
    target_location: str
    target_table: str
    transformation_type: str
    refresh_frequency: str


def declared_edges() -> Iterator[Edge]:
    """Yield a lineage edge for every file route, dataset input and target input."""

    def dataset_node(name: str) -> tuple[str, str]:
        return f"{DATASETS[name].layer if name in DATASETS else 'bronze'}.{name}", name

    def target_node(name: str) -> tuple[str, str]:
        return f"{TARGETS[name].layer}.{name}", TARGETS[name].table

    for route in ROUTES:
        system, frequency = (
            ("S3", "REALTIME")
            if route.on_error == SKIP_FILE
            else ("INTERNAL_UPLOAD", "5_MIN")
        )
        yield Edge(
            system,
            route.stage,
            route.stage,
            *dataset_node(route.table),
            "COPY",
            frequency,
        )
    for name, dataset in DATASETS.items():
        for source in map(dataset_node, dataset.inputs):
            yield Edge("WAREHOUSE", *source, *dataset_node(name), "CTAS", "ON_DEMAND")
    for name, target in TARGETS.items():
        for source in map(
            target_node if target.upstream else dataset_node, target.reads
        ):
            yield Edge(
                "WAREHOUSE",
                *source,
                *target_node(name),
                "MERGE" if target.keys else "CTAS",
                "5_MIN",
            )


def record_lineage(warehouse: Warehouse) -> DataFrame:
    """Publish and return the declared edges. An edge is active once its job has run in this warehouse, even as a no-op."""
    active_tables = {name for layer in LAYERS for name in warehouse.table_names(layer)}
    if merge_audit(warehouse).version():
        audited_targets = (
            merge_audit(warehouse).read().select("target_table").distinct().collect()
        )
        active_tables |= {TARGETS[name].table for (name,) in audited_targets}
    if {"arrivals", "load_history"} & set(warehouse.table_names("ops")):
        active_tables |= {route.table for route in ROUTES}
    edges = (
        edge._asdict()
        | {
            "layer": edge.target_location.split(".")[0].upper(),
            "is_active": edge.target_table in active_tables,
        }
        for edge in declared_edges()
    )
    return warehouse.publish(
        "metadata",
        "data_lineage",
        create_small_df(warehouse.spark, edges, LINEAGE_SCHEMA).coalesce(1),
    )


def source_lineage(
    lineage_df: DataFrame, stats_df: DataFrame, loads_df: DataFrame
) -> DataFrame:
    """Return the active edges from source system to gold. A stage's row count is the total loaded by its route."""
    route_totals_df = loads_df.groupBy(
        F.col("stage").alias("source_table"), "target_table"
    ).agg(F.sum("rows_loaded").alias("rows_loaded"))
    return (
        _join_table_stats(lineage_df, stats_df)
        .join(route_totals_df, ["source_table", "target_table"], "left")
        .selectExpr(
            "source_system",
            "source_location",
            "target_location AS target_table",
            "layer",
            "transformation_type",
            "refresh_frequency",
            "coalesce(rows_loaded, source_row_count, 0) AS source_row_count",
            "coalesce(current_row_count, 0) AS current_row_count",
            "table_size_bytes",
            "last_modified",
        )
        .orderBy("layer", "target_table", "source_location")
    )


def lineage_metrics(lineage_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return the active edges with source and target row counts. Stages are not tables, so their count is null."""
    return (
        _join_table_stats(lineage_df, stats_df)
        .select(
            "source_table",
            "target_table",
            "layer",
            "source_row_count",
            "current_row_count",
            "table_size_bytes",
            "last_modified",
        )
        .orderBy("layer", "target_table", "source_table")
    )


def _join_table_stats(lineage_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    source_stats_df = stats_df.selectExpr(
        "table_name AS source_table", "row_count AS source_row_count"
    )
    target_stats_df = stats_df.selectExpr(
        "table_name AS target_table",
        "row_count AS current_row_count",
        "table_size_bytes",
        "last_modified",
    )
    return (
        lineage_df.where("is_active")
        .join(source_stats_df, "source_table", "left")
        .join(target_stats_df, "target_table", "left")
    )


def layer_totals(stats_df: DataFrame) -> DataFrame:
    """Return the table count and total row count for each layer."""
    return stats_df.groupBy("layer").agg(
        F.count("*").alias("table_count"), F.sum("row_count").alias("total_rows")
    )


def overview(lineage_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Count the declared source systems, stages, routes and change feeds, and the tables in each layer."""
    lineage_counts_df = lineage_df.selectExpr(
        "count(DISTINCT IF(layer = 'BRONZE', source_system, NULL)) AS data_sources",
        "count(DISTINCT IF(layer = 'BRONZE', source_table, NULL)) AS source_stages",
        "count_if(layer = 'BRONZE') AS file_routes",
        "count(DISTINCT IF(layer = 'SILVER' AND transformation_type = 'MERGE', source_table, NULL)) AS change_feeds",
    )
    table_counts_df = stats_df.selectExpr(
        *(f"count_if(layer = '{layer.upper()}') AS {layer}_tables" for layer in LAYERS)
    )
    return union_all(
        df.unpivot([], df.columns, "category", "item_count")
        for df in (lineage_counts_df, table_counts_df)
    )


def downstream_of(lineage_df: DataFrame, table_name: str) -> DataFrame:
    """Return every dataset downstream of `table_name` along active edges, with its shortest-path depth."""
    edges_df = lineage_df.where("is_active").selectExpr(
        "source_table AS source", "target_table AS target"
    )
    reachable_df = find_reachable_nodes(
        edges_df,
        create_small_df(lineage_df.sparkSession, [{"root": table_name}], "root string"),
    )
    return reachable_df.where("depth > 0").selectExpr("node AS table_name", "depth")
