"""Run change data capture (CDC) and the scheduled refresh over the export's batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at
from filmstrata.jobs import end_to_end
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.logs import merge_audit
from filmstrata.jobs.polling import POLLED_CAPTURES, poll_captures
from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.targets import TARGETS, drop_merge_metadata
from filmstrata.operators.rows import union_all
from filmstrata.plans import health, keyed
from filmstrata.queries.common import AS_OF, MONTH_START, tables_loaded_before
from filmstrata.queries.ingestion import read_staged_files
from filmstrata.sources.exports import read_table, read_tables
from filmstrata.sources.routing import SKIP_FILE
from filmstrata.sources.schemas import CORE_BRONZE_TABLES
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.capture import (
    CAPTURES,
    MetadataCapture,
    MovieCapture,
    RatingCapture,
)
from filmstrata.streaming.safe_merge import merge_deliveries

CONSUMED_UNTIL = datetime(2024, 1, 25)
POLL_TIMES = (MONTH_START, datetime(2024, 1, 31), AS_OF)
RUN_TIMES = (MONTH_START, AS_OF, AS_OF + timedelta(minutes=5))


def cdc_imdb_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the title and rating change streams and return the keyed movie table."""
    return drop_merge_metadata(
        MovieCapture(Warehouse.in_scratch(spark, folder), lambda: AS_OF).catch_up()
    )


def cdc_movies_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the raw metadata change stream and return the keyed, typed metadata table."""
    return drop_merge_metadata(
        MetadataCapture(Warehouse.in_scratch(spark, folder), lambda: AS_OF).catch_up()
    )


def cdc_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's running mean rating, rating count and sum of per-batch distinct user counts."""
    return drop_merge_metadata(
        RatingCapture(Warehouse.in_scratch(spark, folder), lambda: AS_OF).catch_up()
    )


def files_to_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest staged rating files and return each movie's running statistics with exact distinct user counts."""
    files = read_staged_files(spark, folder, SKIP_FILE, "ml_ratings")
    return drop_merge_metadata(
        end_to_end.files_to_rating_stats(
            Warehouse.in_scratch(spark, folder), files, AS_OF
        )
    )


def safe_merge_imdb_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyed movie table, merging only title batches that have no duplicate keys."""
    return _drop_merge_metadata(
        TARGETS["imdb_movies"].stored(_run_safe_merge(spark, folder)).read()
    )


def refused_title_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dead-letter record, with the first duplicate key, for each batch `safe_merge_imdb_movies` rejects."""
    dead_letters = (
        Queues(_run_safe_merge(spark, folder))
        .table("CDC")
        .read()
        .where("loaded_at IS NOT NULL")
    )
    return dead_letters.select(
        "loaded_at", "cdc_action", "error_code", "primary_key_value"
    )


def title_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net movie inserts and deletes since the start of the month."""
    return keyed.title_changes(read_table(spark, folder, "title_basics"), MONTH_START)


def pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which bronze feeds have unconsumed rows."""
    return health.pending_changes(
        read_tables(spark, folder), dict.fromkeys(CORE_BRONZE_TABLES, CONSUMED_UNTIL)
    )


def capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending and merged row counts for the three CDC jobs over three polls, as batches land in bronze.

    The rating job is suspended during the second poll and catches up in the third.
    """
    warehouse = Warehouse.in_scratch(spark)
    source_tables = read_tables(spark, folder)
    arrival_poll = (
        sum(
            (F.col("loaded_at") >= at(poll_time)).cast("int")
            for poll_time in POLL_TIMES[:-1]
        )
        + 1
    )
    feeds = {feed for name in POLLED_CAPTURES for feed in CAPTURES[name].feeds}
    poll_results = []
    for poll_number, now in enumerate(POLL_TIMES, 1):
        new_rows = source_tables.where(arrival_poll == poll_number)
        run_in_parallel(
            spark,
            (partial(warehouse.loaded(feed).append, new_rows[feed]) for feed in feeds),
        )
        active_captures = [
            name
            for name in POLLED_CAPTURES
            if (poll_number, name) != (2, "rating_stats")
        ]
        poll_results.append(
            poll_captures(warehouse, now, active_captures).withColumn(
                "poll_number", F.lit(poll_number)
            )
        )
    return union_all(poll_results).selectExpr(
        "poll_number",
        "'cdc_' || capture AS capture",
        "* EXCEPT (poll_number, capture, polled_at)",
    )


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log for refreshing all targets at `MONTH_START`, `AS_OF` and five minutes later (a no-op)."""
    warehouse = Warehouse.in_scratch(spark, folder)
    refresh(warehouse, RUN_TIMES[0], tables_loaded_before(spark, folder, MONTH_START))
    for now in RUN_TIMES[1:]:
        refresh(warehouse, now)
    return (
        merge_audit(warehouse)
        .read()
        .select(
            _run_number("run_time").alias("run_number"),
            "target_table",
            "status",
            "rows_before",
            "rows_inserted",
            "rows_updated",
            "rows_deleted",
            "rows_after",
        )
    )


def files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Append all staged files to bronze, refresh all targets and return the popularity table."""
    warehouse = Warehouse.in_scratch(spark, folder)
    end_to_end.files_to_gold(
        warehouse, read_table(spark, folder, "staged_files"), AS_OF
    )
    return drop_merge_metadata(TARGETS["movie_popularity"].stored(warehouse).read())


def run_two_refreshes(
    spark: SparkSession, folder: str, target: str, also_now: Sequence[str] = ()
) -> Warehouse:
    """Refresh `target` at `MONTH_START`, then `target` and `also_now` at `AS_OF`, and return the warehouse."""
    warehouse = Warehouse.in_scratch(spark, folder)
    initial_tables = tables_loaded_before(spark, folder, MONTH_START)
    refresh(
        warehouse,
        MONTH_START,
        initial_tables,
        [target],
        force=True,
        check_quality=False,
    )
    refresh(
        warehouse, AS_OF, targets=[target, *also_now], force=True, check_quality=False
    )
    return warehouse


def refresh_imdb_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyed movie table after two refreshes. The original title is never updated after insert."""
    return drop_merge_metadata(
        _with_first_run(_read_after_two_refreshes(spark, folder, "imdb_movies"))
    )


def refresh_movies_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyed metadata table after two refreshes, flagging rows changed by the second."""
    df = _with_first_run(_read_after_two_refreshes(spark, folder, "movies_metadata"))
    return drop_merge_metadata(
        df.withColumn("changed", F.col("merge_action") == "CHANGED")
    )


def refresh_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyed rating statistics after two refreshes. Title and genres are never updated after insert."""
    return drop_merge_metadata(
        _with_first_run(_read_after_two_refreshes(spark, folder, "rating_stats"))
    )


def refresh_dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the movie dimension from the keyed silver tables, with one row and surrogate key per movie."""
    warehouse = Warehouse.in_scratch(spark, folder)
    refresh(warehouse, AS_OF, targets=["dim_movies"], force=True, check_quality=False)
    return TARGETS["dim_movies"].stored(warehouse).read()


def refresh_movie_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's metrics from the three rating sources after two refreshes."""
    return drop_merge_metadata(
        _read_after_two_refreshes(spark, folder, "movie_popularity")
    )


def refresh_financial_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's profit, ROI and margin after two refreshes. Movies that no longer qualify are retained."""
    return _drop_merge_metadata(
        _read_after_two_refreshes(spark, folder, "financial_performance")
    )


def refresh_genre_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Return financial averages per genre and release year after two refreshes."""
    return _drop_merge_metadata(
        _read_after_two_refreshes(spark, folder, "genre_financials")
    )


def _run_safe_merge(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark, folder)
    merge_deliveries(warehouse, warehouse.bronze()["title_basics"], AS_OF)
    return warehouse


def _read_after_two_refreshes(
    spark: SparkSession, folder: str, target: str
) -> DataFrame:
    return TARGETS[target].stored(run_two_refreshes(spark, folder, target)).read()


def _run_number(timestamp_col: str) -> Column:
    return F.array_position(F.array(*map(at, RUN_TIMES)), F.col(timestamp_col)).cast(
        "int"
    )


def _with_first_run(df: DataFrame) -> DataFrame:
    return df.withColumn("first_run", _run_number("inserted_at"))


def _drop_merge_metadata(df: DataFrame) -> DataFrame:
    return df.drop("inserted_at", "merge_action")
