"""Operational log tables for task runs, errors, merges and file loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.times import at
from filmstrata.operators.mutations import RowCounts
from filmstrata.plans import monitoring
from filmstrata.session import create_small_df
from filmstrata.sources.schemas import EXECUTION_LOG_SCHEMA
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse

Entry = Mapping[str, Any]

ERROR_LOG_SCHEMA = (
    "error_id bigint, error_timestamp timestamp_ntz, task_name string, error_code string, error_message string, "
    "error_severity string, source_schema string, resolved boolean"
)
MERGE_AUDIT_SCHEMA = (
    "job string, run_time timestamp_ntz, target_table string, status string, rows_before bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, rows_after bigint, "
    "execution_time_ms bigint, feed_rows bigint, feed_mark string, version bigint"
)
LOAD_HISTORY_SCHEMA = (
    "file_path string, stage string, target_table string, on_error string, file_size bigint, "
    "arrived_at timestamp_ntz, ingested_at timestamp_ntz, rows_parsed bigint, rows_loaded bigint, "
    "error_count bigint, status string, error_record_number bigint, error_column_name string, "
    "rejected_value string, rejected_record string"
)


def load_history(warehouse: Warehouse) -> Table:
    """Return the load history table, which has one row per loaded or rejected file."""
    return warehouse.table("ops", "load_history", LOAD_HISTORY_SCHEMA)


def merge_audit(warehouse: Warehouse) -> Table:
    """Return the merge audit table, which has one row per merge into a keyed table."""
    return warehouse.table("ops", "merge_audit", MERGE_AUDIT_SCHEMA)


def error_log(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", "error_log", ERROR_LOG_SCHEMA)


def next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum ID plus one. The caller must hold the table's exclusive lock for it to stay unused."""
    return (df.agg(F.max(id_column)).first()[0] or 0) + 1


def assign_entry_ids(
    entries: Sequence[Entry], id_column: str, start_id: int
) -> list[Entry]:
    return [
        {**entry, id_column: entry_id}
        for entry_id, entry in enumerate(entries, start_id)
    ]


def audit_entry(
    job: str,
    run_time: datetime,
    target: str,
    status: str,
    counts: RowCounts,
    duration_seconds: float,
) -> Entry:
    return {
        "job": job,
        "run_time": run_time,
        "target_table": target,
        "status": status,
        **asdict(counts),
        "rows_after": counts.rows_after,
        "execution_time_ms": int(duration_seconds * 1000),
    }


def log_merges(
    warehouse: Warehouse, entries: Sequence[Entry], label: str | None
) -> None:
    audit_table = merge_audit(warehouse)
    audit_table.append(
        create_small_df(warehouse.spark, entries, MERGE_AUDIT_SCHEMA).coalesce(1), label
    )
    audit_table.compact()


def log_errors(warehouse: Warehouse, errors: Sequence[Entry], now: datetime) -> None:
    """Append unresolved entries to the error log."""
    table = error_log(warehouse)
    with table.exclusive():
        entries = [
            {"error_timestamp": now, "resolved": False, **error} for error in errors
        ]
        rows = assign_entry_ids(entries, "error_id", next_id(table.read(), "error_id"))
        table.append(
            create_small_df(warehouse.spark, rows, ERROR_LOG_SCHEMA).coalesce(1)
        )
        table.compact()


class RunLog:
    """Execution log with one row per task run. A refresh opens a RUNNING root row and closes it when logging its steps.

    Closing appends a finished row that supersedes the RUNNING row on read, so a run never rewrites the log.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse.table(
            "ops",
            "execution_log",
            EXECUTION_LOG_SCHEMA,
            warehouse.seeded("execution_log"),
        )

    def read(self) -> DataFrame:
        log_df = self._table.read()
        finished_df = log_df.where("status IS DISTINCT FROM 'RUNNING'")
        return finished_df.unionByName(
            log_df.where("status = 'RUNNING'").join(
                finished_df, "execution_id", "left_anti"
            )
        )

    def open(self, task_name: str, now: datetime) -> int:
        """Open a root row and return its execution ID. A restarted run reuses the row it left open."""
        with self._table.exclusive():
            open_id, available_id = self._find(task_name, now)
            if open_id is not None:
                return open_id
            self._append(
                [
                    {
                        **_root_entry(task_name, now),
                        "execution_id": available_id,
                        "status": "RUNNING",
                    }
                ]
            )
            return available_id

    def close(
        self,
        task_name: str,
        start: datetime,
        end: datetime,
        status: str,
        steps: Sequence[Entry],
    ) -> None:
        """Close only the root row opened for `start`, and append its steps in the same write."""
        duration_seconds = int((end - start).total_seconds())
        root = {
            **_root_entry(task_name, start),
            "status": status,
            "execution_end": end,
            "duration_seconds": duration_seconds,
        }
        with self._table.exclusive():
            open_id, available_id = self._find(task_name, start)
            root["execution_id"] = (
                available_id + len(steps) if open_id is None else open_id
            )
            self._append([root, *assign_entry_ids(steps, "execution_id", available_id)])
            self._table.compact()

    def close_recent(self, now: datetime) -> DataFrame:
        """Close all root rows opened in the last 30 minutes and return the stored log with those rows marked `closed`."""
        with self._table.exclusive():
            return self._table.replace(monitoring.close_recent_runs(self.read(), now))

    def _find(self, task_name: str, start: datetime) -> tuple[int | None, int]:
        """Return the ID of the open root row for `start` (or None) and the next available ID."""
        is_current_run = (F.col("task_name") == task_name) & (
            F.col("execution_start") == at(start)
        )
        latest_entry_expr = F.max(
            F.when(
                is_current_run,
                F.expr("struct(execution_id, status != 'RUNNING' AS finished)"),
            )
        )
        latest_entry, max_id = (
            self._table.read().agg(latest_entry_expr, F.max("execution_id")).first()
        )
        return (
            None
            if latest_entry is None or latest_entry.finished
            else latest_entry.execution_id
        ), (max_id or 0) + 1

    def _append(self, entries: Sequence[Entry]) -> None:
        self._table.append(
            create_small_df(self._spark, entries, EXECUTION_LOG_SCHEMA).coalesce(1)
        )


def _root_entry(task_name: str, start: datetime) -> Entry:
    return {
        "task_name": task_name,
        "task_type": "ORCHESTRATOR",
        "execution_start": start,
    }
