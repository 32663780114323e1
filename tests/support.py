"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.session import create_small_df
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.schemas import CORE_BRONZE_TABLES, SCHEMAS
from filmstrata.sources.warehouse import Warehouse

EXPORTED_TABLES = (*CORE_BRONZE_TABLES, "staged_files", "execution_log", "dead_letters")
NOW = datetime(2024, 1, 31, 12)
DECEMBER = datetime(2023, 12, 4)
JANUARY = datetime(2024, 1, 10)
LATE_JANUARY = datetime(2024, 1, 30)


def data_folder(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample export {scale}",
            pytrace=False,
        )
    return str(Path(root) / scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. `loaded_at` defaults to DECEMBER, other columns to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    records = [{"loaded_at": DECEMBER, **row} for row in rows]
    for row in records:
        row.update(
            {
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(ddl).names
    return create_small_df(spark, (dict(zip(columns, row)) for row in rows), ddl)


def movie(tconst: str, **overrides: object) -> dict:
    return {
        "tconst": tconst,
        "titletype": "movie",
        "primarytitle": tconst,
        "startyear": 2000,
        **overrides,
    }


def score(tconst: str, **overrides: object) -> dict:
    return {"tconst": tconst, "averagerating": 7.0, "numvotes": 1000, **overrides}


def rating(
    user_id: int | None, movie_id: int | None, stars: float | None, **overrides: object
) -> dict:
    return {
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": stars,
        "rating_timestamp": 1,
        **overrides,
    }


def staged(
    spark: SparkSession, texts: Mapping[str, str], arrived_at: datetime = NOW
) -> DataFrame:
    """Build a `staged_files` DataFrame from a mapping of file path to file contents."""
    return make_table_df(
        spark,
        "staged_files",
        (
            {
                "file_path": path,
                "stage": path.partition("/")[0],
                "arrived_at": arrived_at,
                "file_text": text,
            }
            for path, text in texts.items()
        ),
    )


def append_to_bronze(warehouse: Warehouse, table_name: str, *rows: Mapping) -> None:
    """Append rows to a bronze table to simulate a load."""
    warehouse.loaded(table_name).append(
        make_table_df(warehouse.spark, table_name, rows)
        .selectExpr("'test' AS file_path", "*")
        .coalesce(2)
    )


@contextmanager
def failing_write(path_suffix: str) -> Iterator[None]:
    """Simulate a storage outage by failing every write to the table whose path ends in `path_suffix`."""
    original_rename = FileSystem.rename

    def rename_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if target.rpartition("/")[0].endswith(path_suffix):
            raise OSError(f"{path_suffix} is unavailable")
        original_rename(fs, source, target)

    with mock.patch.object(FileSystem, "rename", rename_or_fail):
        yield


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet export with the given rows and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in EXPORTED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an export and return its column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in EXPORTED_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), sort_rows(result.fetchall())


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert result_df.columns == columns
    actual = collect_sorted(result_df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Force large-data query plans on small inputs: no broadcast joins, and many range partitions for sorted output.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
