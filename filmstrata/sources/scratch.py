"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.filesystem import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch folders", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may go without that setting."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _local_temp_folder()
    folder = ManagedFolder(
        spark,
        f"{checkpoint_dir.rstrip('/')}/filmstrata-{spark_context.applicationId}",
        prefix,
    )
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@cache
def _local_temp_folder() -> str:
    """Return the fallback checkpoint folder for local sessions, which is deleted when Python exits."""
    folder = tempfile.TemporaryDirectory(
        prefix="filmstrata-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return Path(folder.name).as_uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be written elsewhere before then."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(
    rows: DataFrame, folder: ManagedFolder | None = None, **options: object
) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, so that they are computed only once.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = (folder or scratch_folder(spark, "rows")).path
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationState:
    """Materialized state of an iterative algorithm. Storing an iteration deletes the previous one's files."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame, **options: object) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, "pass"
        )
        materialized_df = materialize(rows, self._folder, **options)
        if previous_folder:
            previous_folder.remove()
        return materialized_df
