"""Tables stored as folders of atomically committed Parquet batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from filmstrata.operators.rows import latest_per_key
from filmstrata.session import create_small_df
from filmstrata.sources.filesystem import (
    FileSystem,
    LeaseLostError,
    ManagedFolder,
    lease,
)

WRITE_WAIT_SECONDS = 3600
MAX_LIVE_BATCHES = 24
_RUN_TIME_FORMAT = "%Y%m%dT%H%M%S"


def run_label(run_time: datetime, run_id: str) -> str:
    """Build a batch label prefixed with the run timestamp, which `Table.written_at` parses."""
    return f"{run_time:{_RUN_TIME_FORMAT}}-{run_id}"


class Table:
    """A table stored as plain Parquet in subfolders named `<number>.<full or more>.<label>`.

    The current snapshot consists of the latest `full` batch and any later `more` batches. Until a full batch is
    written, `initial` serves as the base. If `keys` is set, keys are unique within each batch and later batches
    act as upserts.

    Each batch is written to a staging folder and committed by renaming it, so readers never see partial data, a job
    can read the rows it is overwriting, and a failed write has no effect. Each label is written only once, which
    makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        initial: DataFrame | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._initial = initial
        self._keys = list(keys)
        self._files = FileSystem(spark, path)
        self._writer = threading.local()

    def read(
        self,
        before: str | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch labelled `before`.

        `only` filters rows by key and is applied as the batches are scanned.
        """
        batches = self._live_batches(before)
        if self._keys and len(batches) > 1:
            base_df = self._read(batches[:1])
            updates_df = only(
                self._read(batches[1:]).selectExpr("*", "_metadata.file_path AS _batch")
            )
            unchanged_df = only(base_df).join(updates_df, self._keys, "left_anti")
            latest_df = latest_per_key(updates_df, self._keys, "_batch").drop("_batch")
            return unchanged_df.unionByName(latest_df).select(*base_df.columns)
        if self._initial is None or (batches and _is_full(batches[0])):
            return only(self._read(batches))
        return only(
            self._initial.unionByName(self._read(batches)) if batches else self._initial
        )

    def version(self, before: str | None = None) -> int:
        """Return the number of the latest batch, or of the batch preceding the label `before`; 0 if there is none."""
        return max(map(_number, self._live_batches(before)), default=0)

    def written_at(self) -> datetime | None:
        """Return the latest batch's `run_label` timestamp, falling back to its modification time."""
        if not (batches := self._batches()):
            return None
        try:
            return datetime.strptime(
                _parse_label(batches[-1]).partition("-")[0], _RUN_TIME_FORMAT
            )
        except ValueError:
            return datetime.fromtimestamp(
                self._files.changed_at(self.live_folders()[-1]), UTC
            ).replace(tzinfo=None)

    def stream(self, **options: object) -> DataFrame:
        """Read appended rows as a stream, starting with those already appended."""
        self._files.make_folder(self.path)
        return (
            self.spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(f"{self.path}/*.more.*")
        )

    def live_folders(self) -> list[str]:
        """Return the batch folders in the current snapshot."""
        return [f"{self.path}/{batch}" for batch in self._live_batches()]

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded batches, needed only by reads or replays that started earlier."""
        batches = self._batches()
        return [
            f"{self.path}/{batch}" for batch in batches[: _last_full_index(batches)]
        ]

    def append(
        self, df: DataFrame, label: str | None = None, **options: object
    ) -> DataFrame:
        """Append `df` to the table and return the committed batch."""
        folder = self._write(df.write.options(**options), "more", label)
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the committed batch."""
        folder = self._write(df.write.partitionBy(*partition_by), "full", label)
        committed_df = self.spark.read.schema(df.schema).parquet(folder)
        return committed_df.select(*df.columns) if partition_by else committed_df

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> DataFrame:
        """Read, transform and overwrite the table while holding the write lease."""
        with self.exclusive():
            return self.replace(transform(self.read()), label)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the table into a single batch if it has more than `MAX_LIVE_BATCHES` live batches."""
        if len(self._live_batches()) > MAX_LIVE_BATCHES:
            self.rewrite(transform)

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the write lease, blocking other writers but not readers. Writes fail if the lease has expired."""
        if getattr(self._writer, "renew_lease", None):
            yield
            return
        with lease(self.spark, f"{self.path}/_writers", WRITE_WAIT_SECONDS) as renew:
            self._writer.renew_lease = renew
            try:
                yield
            finally:
                self._writer.renew_lease = None

    def _write(
        self, writer: DataFrameWriter, batch_type: str, label: str | None
    ) -> str:
        with self.exclusive():
            batches = self._batches()
            for batch in batches:
                if _parse_label(batch) == label:
                    return f"{self.path}/{batch}"
            next_version = max(map(_number, batches), default=0) + 1
            folder = (
                f"{self.path}/{next_version:08d}.{batch_type}.{label or 'unlabelled'}"
            )
            staging_folder = ManagedFolder(self.spark, self.path, "_draft")
            try:
                writer.parquet(staging_folder.path)
                self._writer.renew_lease()
                if self.version() >= next_version:
                    raise LeaseLostError(
                        f"another job has written to {self.path} meanwhile"
                    )
                self._files.rename(staging_folder.path, folder)
            except Exception:
                staging_folder.remove()
                raise
            return folder

    def _read(self, batches: list[str]) -> DataFrame:
        if batches:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            return reader.parquet(*(f"{self.path}/{batch}" for batch in batches))
        if self._schema is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return create_small_df(self.spark, [], self._schema)

    def _batches(self) -> list[str]:
        return [name for name in self._files.names(self.path) if name[0].isdigit()]

    def _live_batches(self, before: str | None = None) -> list[str]:
        batches = list(
            takewhile(lambda batch: _parse_label(batch) != before, self._batches())
        )
        return batches[_last_full_index(batches) :]


def _number(batch: str) -> int:
    return int(batch.split(".")[0])


def _is_full(batch: str) -> bool:
    return batch.split(".")[1] == "full"


def _last_full_index(batches: list[str]) -> int:
    return max(
        (index for index, batch in enumerate(batches) if _is_full(batch)), default=0
    )


def _parse_label(batch: str) -> str:
    return batch.split(".", 2)[2]
