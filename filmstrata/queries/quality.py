"""Data quality checks, source profiling and dead-letter queue (DLQ) queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.publishing import build_star_schema
from filmstrata.jobs.quality import (
    check_bronze_tables,
    check_gold_freshness,
    count_rule_violations,
    results_history,
    run_quality_suite,
)
from filmstrata.jobs.refresh import refresh
from filmstrata.operators.rows import union_all
from filmstrata.plans import dead_letters, health, monitoring, quality
from filmstrata.queries.common import (
    AS_OF,
    MONTH_START,
    tables_loaded_before,
    with_side_outputs,
)
from filmstrata.queries.incremental import run_two_refreshes
from filmstrata.sources.exports import read_table, read_tables
from filmstrata.sources.routing import route_files
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.ingestion import FileLoader

EARLIER_CHECK_TIMES = (datetime(2024, 1, 20, 12), datetime(2024, 1, 30, 18))
LAST_NIGHT = datetime(2024, 1, 30, 23)
GOLD_CHECK_TIMES = (
    datetime(2024, 1, 31, 13),
    datetime(2024, 2, 1, 13),
    datetime(2024, 2, 7, 13),
)
_RESULT_COLUMNS = (
    "executed_at",
    "test_name",
    "test_category",
    "table_name",
    "column_name",
    "actual_value",
)


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all bronze checks, persist the results, and return them ordered by status descending, then name."""
    return run_quality_suite(Warehouse.in_scratch(spark, folder), AS_OF).drop(
        "test_id", "executed_at"
    )


def quality_failure_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Run all bronze checks and return the alert status and failure count for the stored results."""
    return monitoring.quality_failure(
        run_quality_suite(Warehouse.in_scratch(spark, folder), AS_OF), AS_OF
    )


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass rate per category over the last day, from a history of three suite runs."""
    history_df = _build_three_run_history(spark, folder)
    return with_side_outputs(
        quality.quality_summary(history_df, AS_OF),
        quality_recent_failures=quality.recent_failures(history_df, AS_OF),
        quality_latest_results=quality.latest_results(history_df),
    )


def quality_recent_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checks that failed in the last day, newest first, using the same history as `quality_summary`."""
    failures_df = quality.recent_failures(
        _build_three_run_history(spark, folder), AS_OF
    )
    return failures_df.select(*_RESULT_COLUMNS)


def quality_latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent check results, using the same history as `quality_summary`."""
    return quality.latest_results(_build_three_run_history(spark, folder)).select(
        *_RESULT_COLUMNS, "status"
    )


def gold_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check gold freshness at three timestamps, after a month-start star schema build and two refreshes."""
    warehouse = Warehouse.in_scratch(spark, folder)
    build_star_schema(
        warehouse, MONTH_START, tables_loaded_before(spark, folder, MONTH_START)
    )
    refresh(warehouse, LAST_NIGHT, tables_loaded_before(spark, folder, LAST_NIGHT))
    refresh(warehouse, AS_OF)
    checks = (
        check_gold_freshness(warehouse, now).select(at(now).alias("checked_at"), "*")
        for now in GOLD_CHECK_TIMES
    )
    return union_all(checks).withColumnsRenamed(
        {"last_changed": "last_altered", "freshness_status": "status"}
    )


def bronze_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Append all staged files to bronze, then check all 21 bronze tables for completeness and freshness."""
    warehouse = Warehouse.in_scratch(spark, folder)
    FileLoader(warehouse, lambda: AS_OF).load_staged(
        read_table(spark, folder, "staged_files")
    )
    return check_bronze_tables(warehouse, AS_OF).selectExpr(
        "table_name",
        "row_count",
        "completeness_status",
        "last_changed AS last_loaded",
        "age_days",
        "freshness_status",
    )


def column_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, duplicate keys and violations for each registered column rule on bronze and refreshed gold."""
    # Of these tables, only financial_performance retains rows that a later refresh would not rewrite.
    warehouse = run_two_refreshes(
        spark,
        folder,
        "financial_performance",
        also_now=["dim_movies", "movie_popularity"],
    )
    return count_rule_violations(warehouse)


def source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts for the key and secondary fields of the main sources, with a health score."""
    profile_df = health.source_health(read_tables(spark, folder))
    return with_side_outputs(
        profile_df, null_breakdown=health.null_breakdown(profile_df)
    )


def source_health_with_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return `source_health` with a sixth source, credits, which exports contain only as staged files."""
    warehouse = Warehouse.in_scratch(spark, folder)
    credit_files_df = route_files(read_table(spark, folder, "staged_files")).where(
        "target_table = 'credits'"
    )
    FileLoader(warehouse, lambda: AS_OF).load_staged(credit_files_df)
    return health.source_health(warehouse.bronze(), health.MONITORED_FIELDS)


def null_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts in long format, with one row per source and field kind."""
    return health.null_breakdown(health.source_health(read_tables(spark, folder)))


def source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in the three sources whose keys should be unique."""
    return health.source_duplicates(read_tables(spark, folder))


def dlq_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid bronze rows, retry failed merges, and return a summary of the four queues."""
    return _create_scratch_queues(spark, folder).sweep(AS_OF)


def quarantine_transform_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine metadata and title rows that cannot be cleaned, and return them with their failure reasons."""
    return (
        _create_scratch_queues(spark, folder)
        .quarantine_transform_rejects(AS_OF)
        .selectExpr(
            "source_name AS source_table",
            "primary_key_value",
            "reason AS failure_reason",
            "loaded_at",
            "rejected_record",
        )
    )


def quarantine_quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orphaned user ratings and out-of-range IMDb ratings, and return them with the checks they failed."""
    return (
        _create_scratch_queues(spark, folder)
        .quarantine_quality_rejects(AS_OF)
        .selectExpr(
            "source_name AS source_table",
            "test_name",
            "test_category",
            "primary_key_value",
            "bad_value",
            "loaded_at",
            "rejected_record",
        )
    )


def resolve_quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality DLQ after runs at `MONTH_START` and `AS_OF`, resolving ratings for late-arriving movies."""
    queues = Queues(Warehouse.in_scratch(spark))
    queues.resolve_quality_rejects(
        MONTH_START, tables_loaded_before(spark, folder, MONTH_START)
    )
    return queues.resolve_quality_rejects(
        AS_OF, read_tables(spark, folder)
    ).entries.selectExpr(
        "source_name AS source_table",
        "test_name",
        "primary_key_value",
        "bad_value",
        "loaded_at",
        "failure_timestamp",
        "reprocessed AS resolved",
        "reprocessed_at AS resolved_at",
    )


def dlq_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Mark failed rating loads as reprocessed, retry failed merges, and return all entries with a `touched` flag."""
    queues = _create_scratch_queues(spark, folder)
    load_result, merge_result = run_in_parallel(
        spark,
        [
            lambda: queues.mark_reprocessed("ml_ratings", AS_OF),
            lambda: queues.retry_merges(AS_OF),
        ],
    )
    other_entries_df = (
        queues.read()
        .where("category NOT IN ('INGESTION', 'CDC')")
        .withColumn("touched", F.lit(False))
    )
    return union_all(
        [load_result.entries, merge_result.entries, other_entries_df]
    ).select(
        "category",
        "dlq_id",
        "target_table",
        "attempts",
        "max_retries",
        "reprocessed",
        "reprocessed_at",
        "touched",
    )


def dlq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current total, pending and resolved counts and the last failure time for each queue."""
    return dead_letters.summarize_queues(read_table(spark, folder, "dead_letters"))


def dlq_recent_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries from the last 24 hours across all four queues, newest first."""
    return dead_letters.recent_failures(
        read_table(spark, folder, "dead_letters"), AS_OF
    )


def dlq_aging_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed loads and merges that are still pending after 24 hours, with their age in hours."""
    return dead_letters.aging_failures(read_table(spark, folder, "dead_letters"), AS_OF)


def _build_three_run_history(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark, folder)
    bronze = warehouse.bronze()
    for check_time in EARLIER_CHECK_TIMES:
        run_quality_suite(
            warehouse, check_time, bronze.where(F.col("loaded_at") <= at(check_time))
        )
    run_quality_suite(warehouse, AS_OF, bronze)
    return results_history(warehouse).read()


def _create_scratch_queues(spark: SparkSession, folder: str) -> Queues:
    return Queues(Warehouse.in_scratch(spark, folder))
