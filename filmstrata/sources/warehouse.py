"""Warehouse storage, with tables laid out as `<root>/<layer>/<table>`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.exports import LazyTables, read_table, stream_table, table_path
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.schemas import BRONZE_FIELDS, bronze_schema
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import Table


class Warehouse:
    """The persistent state of a single deployment.

    `seed` is an export with the initial data for the bronze tables, execution log and dead-letter queues. It is
    read in place and is never copied or modified.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        if seed and not FileSystem(spark, seed).exists(seed):
            raise FileNotFoundError(f"there is no export at {seed}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    @classmethod
    def in_scratch(cls, spark: SparkSession, seed: str | None = None) -> Warehouse:
        """Create a warehouse in the cluster's shared scratch folder for a one-off run."""
        return cls(spark, scratch_folder(spark, "warehouse").path, seed)

    def table(
        self,
        layer: str,
        name: str,
        schema: str | None = None,
        initial: DataFrame | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", schema, initial, keys)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/streams/{stream_name}/checkpoint"

    def table_names(self, layer: str) -> list[str]:
        """Return the names of the tables in a layer that have at least one committed batch."""
        names = FileSystem(self.spark, self.root).names(f"{self.root}/{layer}")
        return [name for name in names if self.table(layer, name).live_folders()]

    def table_paths(self) -> list[str]:
        """Return the root-relative path of every table with a committed batch, including streaming state tables."""
        fs = FileSystem(self.spark, self.root)
        layers = [
            name for name in fs.names(self.root) if name not in ("landing", "streams")
        ]
        stream_folders = [
            f"streams/{name}" for name in fs.names(f"{self.root}/streams")
        ]
        return [
            f"{parent}/{name}"
            for parent in (*layers, *stream_folders)
            for name in self.table_names(parent)
        ]

    def data_tables(self) -> list[tuple[str, str]]:
        """Return (layer, name) for every bronze, silver and gold table that is seeded or has a committed batch."""
        loaded_names = self.table_names("bronze")
        bronze_tables = [
            ("bronze", name)
            for name in BRONZE_FIELDS
            if name in loaded_names or self.seed_path(name)
        ]
        return bronze_tables + [
            (layer, name)
            for layer in ("silver", "gold")
            for name in self.table_names(layer)
        ]

    def seed_path(self, name: str) -> str | None:
        """Return a table's path in the seed export, or None if it is not seeded."""
        if self.seed and FileSystem(self.spark, self.seed).exists(
            table_path(self.seed, name)
        ):
            return table_path(self.seed, name)
        return None

    def seeded(self, name: str) -> DataFrame | None:
        return read_table(self.spark, self.seed, name) if self.seed_path(name) else None

    def loaded(self, name: str) -> Table:
        """Return the bronze table of rows ingested from files, each with its source file path."""
        return self.table("bronze", name, f"file_path string, {bronze_schema(name)}")

    def bronze(self) -> LazyTables:
        """Return the current bronze tables, combining seed rows with ingested rows."""
        return LazyTables(self._bronze_rows)

    def bronze_mark(self, name: str) -> str:
        """Return a fingerprint that changes whenever rows are added to a bronze table. Only metadata is read."""
        seed_path = self.seed_path(name)
        return f"{name} {seed_path} {seed_path and FileSystem(self.spark, seed_path).size(seed_path)} {self.loaded(name).version()}"

    def bronze_changes(self, name: str) -> DataFrame:
        """Read a bronze table as a stream of inserts, starting with its existing rows."""
        loaded_df = self.loaded(name).stream().drop("file_path")
        return (
            stream_table(self.spark, self.seed, name).unionByName(loaded_df)
            if self.seed_path(name)
            else loaded_df
        )

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, register it as a temp view and return the committed data."""
        committed_df = self.table(layer, name).replace(df, label, partition_by)
        committed_df.createOrReplaceTempView(name)
        return committed_df

    def _bronze_rows(self, name: str) -> DataFrame:
        seed_df = self.seeded(name)
        loaded_table = self.loaded(name)
        if seed_df is not None and not loaded_table.live_folders():
            return seed_df
        loaded_df = loaded_table.read().drop("file_path")
        return loaded_df if seed_df is None else seed_df.unionByName(loaded_df)
