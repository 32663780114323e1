"""Read tables from an export: a folder containing one `<name>.parquet` file or folder per table."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from filmstrata.sources.schemas import SCHEMAS


class LazyTables(dict[str, DataFrame]):
    """DataFrames keyed by table name. Each is opened on first access and reused, so all readers see one snapshot."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))

    def where(self, condition: Column) -> LazyTables:
        """Return the same tables, each filtered by `condition`."""
        return LazyTables(lambda name: self[name].where(condition))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> LazyTables:
    return LazyTables(lambda name: read_table(spark, folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table as a stream of inserts, starting with its existing rows."""
    # The file stream source requires a folder or a glob. This glob also matches single-file tables.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        table_path(escape_glob(folder), f"{{{name}}}")
    )
