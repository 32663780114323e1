"""Determine each file's load outcome from its records and its error policy.

`files` holds the routed input files of one batch. Their number is bounded, so they are safe to broadcast, which
avoids shuffling all of a large file's records to a single task. `records` comes from `parse_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.rows import with_constants
from filmstrata.sources.delimited import cast_to_table_schema, file_id
from filmstrata.sources.routing import SKIP_FILE

_FILE = file_id("location")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the file, position and error of each invalid record."""
    return records.where("_error IS NOT NULL").select(
        "_file", "_block", "_place", "_error"
    )


def outcomes(files: DataFrame, records: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return each file's record counts, load status and first error. Empty files count as successful."""
    # Fail on records that match no input file; otherwise their file would be reported as empty.
    checked_location = F.expr(
        "coalesce(location, raise_error('records were read from a file that is no arrival'))"
    )
    file_stats = files.join(
        _count_records(records, invalid), F.expr(f"{_FILE} = _file"), "full_outer"
    )
    n_errors = F.col("error_count")
    n_loaded = F.col("rows_loaded")
    is_skipped = (n_errors > 0) & (F.col("on_error") == SKIP_FILE)
    return (
        file_stats.fillna(0, ["rows_parsed", "error_count"])
        .withColumn(
            "rows_loaded",
            F.when(is_skipped, 0).otherwise(F.col("rows_parsed") - n_errors),
        )
        .withColumn(
            "status",
            F.when(n_errors == 0, "SUCCESS")
            .when(n_loaded > 0, "PARTIAL")
            .otherwise("FAILED"),
        )
        .withColumn("location", checked_location)
        .drop("_file")
    )


def unreadable_file_outcomes(files: DataFrame) -> DataFrame:
    """Return a failed outcome for each file that cannot be parsed into records."""
    return with_constants(
        files, rows_parsed=0, rows_loaded=0, error_count=0, status="FAILED"
    )


def accepted_records(
    records: DataFrame, invalid: DataFrame, file_outcomes: DataFrame, table: str
) -> DataFrame:
    """Return a table's valid records from accepted files, with `file_path` and the arrival time as `loaded_at`."""
    accepted_files = file_outcomes.where("rows_loaded > 0")
    file_metadata = accepted_files.selectExpr(
        f"{_FILE} AS _file", "file_path", "arrived_at AS loaded_at"
    )
    joined = (
        records.drop("_error")
        .where(F.col("_table") == table)
        .join(F.broadcast(file_metadata), "_file")
    )
    # Anti-join on position to drop invalid records without validating them again.
    return cast_to_table_schema(
        joined.join(invalid, ["_file", "_place"], "left_anti"),
        table,
        "file_path",
        "loaded_at",
    )


def rejected_records(invalid: DataFrame, files: DataFrame) -> DataFrame:
    """Return the invalid records, each with the first field that failed type conversion."""
    file_metadata = files.selectExpr(f"{_FILE} AS _file", "file_path", "target_table")
    return invalid.join(F.broadcast(file_metadata), "_file").selectExpr(
        "file_path",
        "target_table",
        "named_struct('block', _block, 'place', _place) AS file_order",
        *_error_columns("_error"),
    )


def totals_per_table(load_history: DataFrame) -> DataFrame:
    return load_history.groupBy("target_table").agg(
        F.expr("sum(rows_loaded) AS rows_loaded"),
        F.expr("sum(error_count) AS error_count"),
        F.expr("count_if(status != 'SUCCESS') AS incomplete_files"),
    )


def _count_records(records: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return per-file counts and the first error. Counting uses only record positions, so it parses no fields."""
    errors = invalid.groupBy("_file").agg(
        F.expr("count(*) AS error_count"),
        F.expr("min(struct(_place, _error)) AS first"),
    )
    joined = records.join(
        F.broadcast(errors.selectExpr("_file", "first._place AS until")),
        "_file",
        "left",
    )
    counts = joined.groupBy("_file").agg(
        F.expr("count(*) AS rows_parsed"),
        F.expr("sum(INT(_place <= until)) AS error_record_number"),
    )
    return counts.join(
        errors.selectExpr("_file", "error_count", *_error_columns("first._error")),
        "_file",
        "left",
    )


def _error_columns(error_col: str) -> list[str]:
    aliases = {
        "column": "error_column_name",
        "value": "rejected_value",
        "record": "rejected_record",
    }
    return [f"{error_col}.{field} AS {alias}" for field, alias in aliases.items()]
