"""Warehouse operations and monitoring: the mart build, alerts, the run log, lineage and the data dictionary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata.concurrency import run_in_parallel
from filmstrata.jobs import dashboard, lineage, publishing
from filmstrata.jobs.end_to_end import files_to_gold
from filmstrata.jobs.logs import RunLog, load_history
from filmstrata.jobs.quality import column_registry
from filmstrata.plans import column_rules, monitoring
from filmstrata.plans.datasets import SILVER
from filmstrata.queries.common import AS_OF, with_side_outputs
from filmstrata.sources.exports import read_table, table_path
from filmstrata.sources.schemas import CORE_BRONZE_TABLES
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.ingestion import FileLoader

TRACKED_DATASETS = (*SILVER, "dim_movies", "movie_financials", "genre_performance")


def build_gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven silver datasets and the sixteen marts, and return each mart's row count."""
    return publishing.build_gold_marts(Warehouse.in_scratch(spark, folder))


def alert_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the alerts for failed tasks, stale gold data, compute usage and the dead-letter backlog."""
    return monitoring.operational_alerts(
        _read_run_log(spark, folder), read_table(spark, folder, "dead_letters"), AS_OF
    )


def close_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Close refresh runs started in the last 30 minutes, write the log and return all runs with a `closed` flag."""
    return (
        RunLog(Warehouse.in_scratch(spark, folder))
        .close_recent(AS_OF)
        .select(
            "execution_id",
            "task_name",
            "status",
            "execution_start",
            "execution_end",
            "duration_seconds",
            "closed",
        )
    )


def sla_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify runs from the last 7 days against the 5- and 10-minute SLA thresholds."""
    run_log_df = _read_run_log(spark, folder)
    return with_side_outputs(
        monitoring.sla_status(run_log_df, AS_OF),
        latest_runs=monitoring.latest_runs(run_log_df),
    )


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently started runs."""
    return monitoring.latest_runs(_read_run_log(spark, folder))


def usage_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's credit usage per compute pool."""
    return monitoring.usage_today(_read_run_log(spark, folder), AS_OF)


def task_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream tasks of each root refresh task, with their depth in the dependency graph."""
    return monitoring.task_dependents(_read_run_log(spark, folder))


def lineage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tracked datasets and return their lineage edges with current source and target sizes."""
    edges_df, stats_df = _lineage_and_stats(spark, folder)
    return with_side_outputs(
        lineage.lineage_metrics(edges_df, stats_df),
        layer_totals=lineage.layer_totals(stats_df),
        warehouse_overview=lineage.overview(edges_df, stats_df),
    )


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Run the files-to-gold pipeline and return source lineage edges with type, refresh frequency and row counts."""
    warehouse = Warehouse.in_scratch(spark, folder)
    files_to_gold(warehouse, read_table(spark, folder, "staged_files"), AS_OF)
    edges_df, stats_df = _collect_warehouse_metadata(warehouse)
    lineage_df = lineage.source_lineage(
        edges_df, stats_df, load_history(warehouse).read()
    )
    return with_side_outputs(
        lineage_df, warehouse_overview=lineage.overview(edges_df, stats_df)
    )


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged files, publish the panels of all nine tabs from one gold snapshot and return their sizes."""
    warehouse = Warehouse.in_scratch(spark, folder)
    FileLoader(warehouse, lambda: AS_OF).load_staged(
        read_table(spark, folder, "staged_files")
    )
    return dashboard.publish_dashboard(warehouse, AS_OF).drop("folder")


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tracked datasets and return each stored table's row count, byte size and last-modified time."""
    return _lineage_and_stats(spark, folder)[1]


def layer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tracked datasets and return table and row counts per layer."""
    return lineage.layer_totals(table_stats(spark, folder))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """List each column in the stored bronze schemas with its registered key flag and validation rule."""
    bronze_dfs = run_in_parallel(
        spark,
        (
            partial(spark.read.parquet, table_path(folder, name))
            for name in CORE_BRONZE_TABLES
        ),
    )
    registry_df = column_registry(Warehouse.in_scratch(spark, folder)).read()
    return column_rules.data_dictionary(
        dict(zip(CORE_BRONZE_TABLES, bronze_dfs)), registry_df
    )


def _read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "execution_log")


def _lineage_and_stats(spark: SparkSession, folder: str) -> list[DataFrame]:
    warehouse = Warehouse.in_scratch(spark, folder)
    publishing.publish(warehouse, TRACKED_DATASETS)
    return _collect_warehouse_metadata(warehouse)


def _collect_warehouse_metadata(warehouse: Warehouse) -> list[DataFrame]:
    jobs = (lineage.record_lineage, lineage.collect_table_stats)
    return run_in_parallel(warehouse.spark, (partial(job, warehouse) for job in jobs))
