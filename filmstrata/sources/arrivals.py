"""File discovery for the loader, by watching a folder or landing file contents from a staging table.

Both methods produce an arrivals DataFrame with one row per file. `location` is the file's URI, and `file_path`
is the stage-prefixed path used for routing and load tracking.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import shutil
import sys
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import suppress
from datetime import UTC
from fnmatch import fnmatchcase
from itertools import count
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from filmstrata.session import create_small_df
from filmstrata.sources.filesystem import FileSystem, ManagedFolder

ARRIVALS_SCHEMA = "location string, file_path string, stage string, arrived_at timestamp_ntz, file_size bigint"

# Glob patterns for files and folders that are still being written, and for Hadoop marker files.
IN_PROGRESS_PATTERNS = (
    "*.tmp",
    "*.part",
    "*._COPYING_",
    "*.crc",
    "_temporary",
    "_SUCCESS",
)

# Pickle this module by value with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def watch_folder(
    spark: SparkSession, folder: str, unfinished: Sequence[str] = IN_PROGRESS_PATTERNS
) -> DataFrame:
    """Return a stream that lists the files under `folder` whenever the listing changes. Each subfolder is a stage.

    Only paths with a segment matching a pattern in `unfinished` are excluded, so producers can write to a temporary
    name and then rename. Spark's built-in file source would also skip empty files and names starting with `_` or `.`.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    spark.dataSource.register(FolderListing)
    options = {
        "root": filesystem.uri(folder).rstrip("/"),
        "unfinished": "/".join(unfinished),
    }
    return spark.readStream.format(FolderListing.name()).options(**options).load()


class FolderListing(DataSource):
    """Streaming data source used by `watch_folder`."""

    def schema(self) -> str:
        return ARRIVALS_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ListingReader(
            self.options["root"], self.options["unfinished"].split("/")
        )


class _ListingReader(DataSourceStreamReader):
    """Stream reader that lists files, with one input partition per stage folder.

    The offset includes a hash of the file paths, so a micro-batch runs only when the set of paths changes.
    """

    def __init__(self, root: str, unfinished: Sequence[str]):
        self.root, self.unfinished = root, unfinished

    def initialOffset(self) -> dict:
        return {"stages": "", "paths": ""}

    def latestOffset(self) -> dict:
        paths = sorted(path for path, _ in self._files(self.root) if "/" in path)
        stages = dict.fromkeys(path.partition("/")[0] for path in paths)
        return {
            "stages": "/".join(stages),
            "paths": hashlib.sha256(repr(paths).encode()).hexdigest(),
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(stage) for stage in end["stages"].split("/") if stage]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        stage = partition.value
        folder = f"{self.root}/{_escape_path(partition.value)}"
        for path, file_info in self._files(folder):
            arrived_at = file_info.mtime.astimezone(UTC).replace(tzinfo=None)
            yield f"{folder}/{_escape_path(path)}", f"{stage}/{path}", stage, arrived_at, file_info.size

    def _files(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        filesystem, base_path = _resolve_location(folder)
        for file_info in filesystem.get_file_info(
            fs.FileSelector(base_path, allow_not_found=True, recursive=True)
        ):
            path = file_info.path[len(base_path) + 1 :]
            in_progress = any(
                fnmatchcase(part, pattern)
                for part in path.split("/")
                for pattern in self.unfinished
            )
            if file_info.is_file and not in_progress:
                yield path, file_info


def is_hidden(location: str) -> bool:
    """Return whether Spark readers treat the file name as hidden and skip it, even when given its exact path."""
    return location.rpartition("/")[2].startswith(("_", "."))


def copy_hidden_files(
    spark: SparkSession, locations: Collection[str], folder: ManagedFolder
) -> dict[str, str]:
    """Copy hidden files to non-hidden names in `folder` and return a mapping of source to target URIs.

    Missing source files are skipped but still appear in the mapping.
    """
    root = folder.uri(folder.path)
    folder.make_folder(folder.path)

    def copy_file(location: str) -> str:
        target = (
            f"{root}/{uuid.uuid4().hex}{'.gz' if location.endswith('.gz') else '.txt'}"
        )
        filesystem, path = _resolve_location(target)
        with suppress(FileNotFoundError), _open_input_stream(
            location
        ) as src, filesystem.open_output_stream(path, None) as dst:
            shutil.copyfileobj(src, dst)
        return target

    return _map_files(spark, locations, copy_file)


def find_unreadable(spark: SparkSession, locations: Collection[str]) -> set[str]:
    """Return the locations of missing files and corrupt gzip archives, checked in a single pass."""

    def get_read_error(location: str) -> str | None:
        try:
            with _open_input_stream(location) as file, gzip.open(file) as decompressed:
                while location.endswith(".gz") and decompressed.read(1 << 20):
                    pass
        except (FileNotFoundError, gzip.BadGzipFile, EOFError, zlib.error) as error:
            return repr(error)
        return None

    return {
        location
        for location, error in _map_files(spark, locations, get_read_error).items()
        if error
    }


def land_staged_files(
    staged_df: DataFrame, folder: ManagedFolder, files_per_batch: int
) -> DataFrame:
    """Write each staged file's contents to `folder`, gzipping `.gz` paths, and return the arrivals DataFrame.

    `staged_df` must already be routed. Executors write the files lazily when the result is evaluated. Each task
    attempt uses its own subfolder, so failed or retried attempts cannot corrupt the output. Files are named by
    the hash of their path, which prevents path traversal and names that Spark treats as hidden.

    Each task starts a new subfolder every `files_per_batch` files so that a batch can read whole folders, which is
    much faster than listing individual files.
    """
    root = folder.uri(folder.path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_uri = f"{root}/{uuid.uuid4().hex}"
        (filesystem, base_path), file_counter = _resolve_location(attempt_uri), count()
        for batch in batches:
            paths = [
                f"{next(file_counter) // files_per_batch}/{path}"
                for path in batch["location"].to_pylist()
            ]
            for table_dir in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(f"{base_path}/{table_dir}")
            for path, text in zip(paths, batch["file_text"]):
                with filesystem.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(
                        gzip.compress(text.as_buffer(), 1)
                        if path.endswith(".gz")
                        else text.as_buffer()
                    )
            locations = pa.array(
                [f"{attempt_uri}/{path}" for path in paths], batch["location"].type
            )
            yield batch.drop_columns("file_text").set_column(0, "location", locations)

    return staged_df.selectExpr(
        "target_table || '/' || sha2(file_path, 256) || IF(endswith(file_path, '.gz'), '.gz', '.txt') AS location",
        "file_path",
        "stage",
        "arrived_at",
        "BIGINT(octet_length(file_text)) AS file_size",
        "file_text",
    ).mapInArrow(write_files, ARRIVALS_SCHEMA)


def _map_files(
    spark: SparkSession, locations: Collection[str], func: Callable[[str], str | None]
) -> dict[str, str | None]:
    """Apply `func` to each location on the executors. Results are collected to the driver, so they must be small."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "answer",
                pa.array(map(func, batch["location"].to_pylist()), pa.string()),
            )

    files_df = create_small_df(
        spark, ({"location": location} for location in locations), "location string"
    )
    repartitioned_df = files_df.repartition(
        min(len(locations), spark.sparkContext.defaultParallelism)
    )
    return dict(
        repartitioned_df.mapInArrow(
            process_batches, "location string, answer string"
        ).collect()
    )


def _escape_path(path: str) -> str:
    """Percent-encode a path to match Hadoop's URI encoding, which leaves most non-ASCII characters unescaped."""
    return re.sub(
        r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]', lambda match: quote(match[0]), path
    )


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(unquote(location), safe="/:@").replace("s3a://", "s3://", 1)
    )


def _open_input_stream(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_location(location)
    return filesystem.open_input_stream(path, compression=None)
