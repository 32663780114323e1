"""Ingestion queries for the export's staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.times import since
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.publishing import publish
from filmstrata.plans import monitoring
from filmstrata.queries.common import AS_OF, with_side_outputs
from filmstrata.sources.exports import read_table
from filmstrata.sources.routing import CONTINUE, SKIP_FILE, route_files
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.ingestion import FileLoader

_OUTCOME_COLUMNS = (
    "file_path",
    "target_table",
    "file_size",
    "rows_parsed",
    "rows_loaded",
    "error_count",
    "status",
)


def read_staged_files(
    spark: SparkSession, folder: str, on_error: str, table: str | None = None
) -> DataFrame:
    """Read staged feed files or uploads by `on_error` policy, optionally filtered to one bronze table."""
    files_df = route_files(read_table(spark, folder, "staged_files")).where(
        F.col("on_error") == on_error
    )
    return files_df.where(F.col("target_table") == table) if table else files_df


def load(staged_df: DataFrame, clear: bool = False) -> FileLoader:
    """Land staged files and stream them into the bronze layer of a new, empty warehouse."""
    loader = FileLoader(Warehouse.in_scratch(staged_df.sparkSession), lambda: AS_OF)
    loader.load_staged(staged_df, clear)
    return loader


def load_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the feed files for one bronze table and return the ingested rows."""
    return (
        load(read_staged_files(spark, folder, SKIP_FILE, table))
        .warehouse.loaded(table)
        .read()
    )


def route_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target bronze table and error policy for each staged file."""
    return route_files(read_table(spark, folder, "staged_files")).select(
        "file_path", "stage", "target_table", "on_error"
    )


def auto_ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load feed files into bronze, skipping any file with an invalid record, and return the load history."""
    history_df = load(read_staged_files(spark, folder, SKIP_FILE)).history.read()
    return with_side_outputs(
        history_df.select(*_OUTCOME_COLUMNS),
        load_failure_alert=monitoring.load_failure(history_df, AS_OF),
    )


def load_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads, quarantining only invalid records, then purge the files and return the load history."""
    return (
        load(read_staged_files(spark, folder, CONTINUE), clear=True)
        .history.read()
        .select(*_OUTCOME_COLUMNS)
    )


def ingest_title_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the gzipped TSV title files as typed rows, skipping any file with an invalid record."""
    return load_feed(spark, folder, "title_basics").drop("loaded_at")


def ingest_metadata_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the quoted, multi-line metadata files, keeping fields as strings."""
    return load_feed(spark, folder, "movies_metadata").drop("loaded_at")


def ingest_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the rating files as typed rows, skipping any file with an invalid record."""
    return load_feed(spark, folder, "ml_ratings").drop("loaded_at")


def upload_catalog_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded catalog files into bronze and publish the silver catalog."""
    warehouse = load(
        read_staged_files(spark, folder, CONTINUE, "show_catalog"), clear=True
    ).warehouse
    return publish(warehouse, ["silver_catalog"])["silver_catalog"]


def capture_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dead-letter record with the first error for each failed or partial file load in the last hour."""
    return (
        Queues(_load_last_hour(spark, folder).warehouse)
        .table("INGESTION")
        .read()
        .selectExpr(
            "file_path",
            "source_name AS source_stage",
            "target_table",
            "load_status AS status",
            "error_record_number",
            "error_column_name",
            "rejected_value",
            "error_code",
            "reason AS error_message",
        )
    )


def load_failure_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the load failure alert, counting the files that failed completely in the last hour."""
    return monitoring.load_failure(_load_last_hour(spark, folder).history.read(), AS_OF)


def rejected_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected upload record with the field that failed to cast."""
    rejected_df = load(
        read_staged_files(spark, folder, CONTINUE)
    ).rejected_records.read()
    return rejected_df.select(
        "file_path", "target_table", "error_column_name", "rejected_value"
    )


def recent_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds and uploads, and return the last 24 hours of load history, newest first."""
    history_df = load(read_table(spark, folder, "staged_files")).history.read()
    return monitoring.recent_loads(history_df, AS_OF).select(
        *_OUTCOME_COLUMNS, "arrived_at", "error_record_number"
    )


def _load_last_hour(spark: SparkSession, folder: str) -> FileLoader:
    return load(
        read_table(spark, folder, "staged_files").where(
            since("arrived_at", AS_OF, hours=1)
        )
    )
