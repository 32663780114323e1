"""Poll the change data capture (CDC) streams and log their backlog and merge metrics."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at
from filmstrata.jobs.logs import Entry, merge_audit
from filmstrata.operators.rows import union_all, with_constants
from filmstrata.session import create_small_df
from filmstrata.sources.tables import Table, run_label
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.capture import CAPTURES

POLLED_CAPTURES = ("imdb_movies", "movies_metadata", "rating_stats")
POLL_LOG_SCHEMA = (
    "polled_at timestamp_ntz, capture string, status string, pending_rows bigint, oldest_pending timestamp_ntz, "
    "rows_inserted bigint, rows_updated bigint, rows_after bigint"
)


def poll_log(warehouse: Warehouse) -> Table:
    """Return the poll log table, which has one row per capture per poll."""
    return warehouse.table("ops", "capture_polls", POLL_LOG_SCHEMA)


def pending_rows(warehouse: Warehouse) -> DataFrame:
    """Return the backlog of each `capture`, measured from its own offset, without consuming it."""
    return union_all(
        with_constants(CAPTURES[name](warehouse).pending(), capture=name)
        for name in POLLED_CAPTURES
    )


def poll_captures(
    warehouse: Warehouse,
    now: datetime,
    active_captures: Collection[str] = POLLED_CAPTURES,
) -> DataFrame:
    """Merge pending changes for `active_captures`, then log and return one row per polled capture.

    Inactive captures are SUSPENDED, and active ones with no backlog are SKIPPED. An interrupted poll can be retried
    with the same `now` and reports the same results as an uninterrupted poll.
    """
    label = run_label(now, "poll")
    backlog_df = warehouse.table("ops", "capture_backlog").replace(
        pending_rows(warehouse), label
    )

    def poll_capture(backlog_entry: Entry) -> Entry:
        capture = CAPTURES[backlog_entry["capture"]](warehouse, lambda: now)
        status_if_active = "SUCCESS" if backlog_entry["pending_rows"] else "SKIPPED"
        status = (
            status_if_active
            if backlog_entry["capture"] in active_captures
            else "SUSPENDED"
        )
        if status == "SUCCESS":
            capture.start().awaitTermination()
        is_current_run = (F.col("job") == capture.name) & (F.col("run_time") == at(now))
        merges = merge_audit(warehouse).read().where(is_current_run).collect()
        counts = {
            column: sum(merge[column] for merge in merges)
            for column in ("rows_inserted", "rows_updated")
        }
        return {
            **backlog_entry,
            **counts,
            "polled_at": now,
            "status": status,
            "rows_after": capture.target.size(warehouse),
        }

    entries = run_in_parallel(
        warehouse.spark,
        (partial(poll_capture, row.asDict()) for row in backlog_df.collect()),
    )
    log_table = poll_log(warehouse)
    logged_df = log_table.append(
        create_small_df(warehouse.spark, entries, POLL_LOG_SCHEMA).coalesce(1), label
    )
    log_table.compact()
    return logged_df
