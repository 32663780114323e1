"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

LEASE_SECONDS = 60
HEARTBEAT_SECONDS = 3


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, as it appears in Spark's `_metadata.file_path` column."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not (entries := self._entries(folder)):
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(
                f",{paths[0].toString().rpartition('/')[0]}/"
            )[1:]
        )

    def entry_count(self, folder: str) -> int:
        return len(self._entries(folder))

    def change_times(self, folder: str) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries(folder)
        }

    def changed_at(self, path: str) -> float:
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.setTimes(self._path(path), int(time.time() * 1000), -1)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _entries(self, folder: str) -> Sequence:
        return self._fs.listStatus(self._path(folder)) if self.exists(folder) else []


class ManagedFolder(FileSystem):
    """A folder with a unique, random name. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)


class LeaseHeld(RuntimeError):
    """Another job holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease expired without being renewed, so another job may have acquired it."""


@contextmanager
def lease(
    spark: SparkSession, folder: str, wait_seconds: float = 0
) -> Iterator[Callable[[], None]]:
    """Hold an exclusive lease across threads and applications for the duration of the context.

    The holder sends heartbeats by touching a marker in `folder`, so a crashed job's lease expires after
    `LEASE_SECONDS`. Acquisition always waits for such a lease to expire, but only waits `wait_seconds` for an active
    holder. Yields a function to call before committing, which raises `LeaseLostError` if the lease has ever expired.
    """
    marker = ManagedFolder(spark, folder, "holder")
    released = threading.Event()

    def renew() -> None:
        if (
            not marker.exists(marker.path)
            or marker.changed_at(marker.path) < time.time() - LEASE_SECONDS
        ):
            raise LeaseLostError(f"the lease on {folder} has run out")
        marker.touch(marker.path)

    def send_heartbeats() -> None:
        # A failed heartbeat is retried at the next interval. If the lease expires first, the holder's own renewal fails.
        while not released.wait(HEARTBEAT_SECONDS):
            with suppress(Py4JError, LeaseLostError):
                renew()

    try:
        _acquire_lease(marker, folder, deadline=time.monotonic() + wait_seconds)
        threading.Thread(target=send_heartbeats, daemon=True).start()
        yield renew
    finally:
        released.set()
        marker.remove()


def _acquire_lease(marker: ManagedFolder, folder: str, deadline: float) -> None:
    """Create the marker, then acquire the lease if no other marker is active. On a conflict, both contenders back off."""
    first_seen_heartbeat = None
    while True:
        marker.make_folder(marker.path)
        marker_mtimes = marker.change_times(folder)
        expiry_cutoff = marker_mtimes.pop(marker.name) - LEASE_SECONDS
        latest_heartbeat = max(marker_mtimes.values(), default=0)
        if latest_heartbeat < expiry_cutoff:
            return
        marker.remove()
        first_seen_heartbeat = first_seen_heartbeat or latest_heartbeat
        if latest_heartbeat > first_seen_heartbeat and time.monotonic() >= deadline:
            raise LeaseHeld(f"another job holds {folder}")
        time.sleep(random.uniform(0.05, 0.5))
