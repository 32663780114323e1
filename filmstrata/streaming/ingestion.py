"""Exactly-once ingestion of incoming files into bronze."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at, utc_now
from filmstrata.jobs.alerts import record_fired_alerts
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.logs import LOAD_HISTORY_SCHEMA, load_history
from filmstrata.operators.rows import conform_to_schema, union_all
from filmstrata.plans import loads, monitoring
from filmstrata.plans.dead_letters import load_errors
from filmstrata.session import create_small_df
from filmstrata.sources.arrivals import (
    ARRIVALS_SCHEMA,
    IN_PROGRESS_PATTERNS,
    copy_hidden_files,
    find_unreadable,
    is_hidden,
    land_staged_files,
    watch_folder,
)
from filmstrata.sources.delimited import is_unreadable, parse_records, store_lines
from filmstrata.sources.filesystem import ManagedFolder
from filmstrata.sources.routing import route_files
from filmstrata.sources.scratch import materialize, scratch_folder, scratch_scope
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

FILES_PER_BATCH = 20_000
REJECTED_RECORDS = (
    "file_path string, target_table string, file_order struct<block: bigint, place: bigint>, "
    "error_column_name string, rejected_value string, rejected_record string"
)

# Approximate Parquet size of one landed file's arrival record, mostly the hash used as its file name.
_BYTES_PER_ARRIVAL = 80
_ROUTED = f"{ARRIVALS_SCHEMA}, target_table string, on_error string"


class FileLoader:
    """Routes incoming files to their bronze tables and loads them according to their error policies.

    Each file is read once into temporary Parquet that is kept for the duration of its batch. A batch's file names
    (at most about `files_per_batch`) are collected to the driver for Spark's reader; file contents are not.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], datetime] = utc_now,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.history = load_history(warehouse)
        self.rejected_records = warehouse.table(
            "ops", "rejected_records", REJECTED_RECORDS
        )
        self.rows_loaded = 0
        self._clock = clock
        self._files_per_batch = files_per_batch

    def watch(
        self,
        folder: str,
        every: str | None = None,
        name: str = "inbox",
        unfinished: Sequence[str] = IN_PROGRESS_PATTERNS,
    ) -> StreamingQuery:
        """Load the files under `folder` once, or at the trigger interval `every` until stopped.

        The folder is not modified. Each watched folder needs a unique `name`. Files whose names match the
        `unfinished` patterns are skipped.
        """
        discovered_table = self.warehouse.table(
            "streams", f"watch_{name}/noticed", _ROUTED
        )

        def load_new_files(listing: DataFrame, label: str) -> None:
            # Persist the file list under the label so that a replay assigns the same files to the same batches.
            routed = route_files(listing).where("target_table IS NOT NULL")
            new_files = discovered_table.replace(
                routed.join(self.history.read(), "file_path", "left_anti"), label
            )
            num_batches = math.ceil(new_files.count() / self._files_per_batch)
            for index in range(num_batches):
                with scratch_scope():
                    self.load_batch(
                        new_files.where(
                            f"pmod(xxhash64(file_path), {num_batches}) = {index}"
                        ),
                        f"{label}-{index}",
                    )

        listings = watch_folder(self.spark, folder, unfinished)
        return start_foreach_batch(
            listings, self.warehouse.checkpoint(f"watch_{name}"), load_new_files, every
        )

    def load_staged(self, staged: DataFrame, clear: bool = False) -> None:
        """Write new staged texts to landing files and load them, after any still pending from an earlier call.

        If `clear` is set, delete the files written by this call once they are loaded. Rejected records are retained.
        """
        arrivals = self.warehouse.table("ops", "arrivals", ARRIVALS_SCHEMA)
        landing = ManagedFolder(self.spark, f"{self.warehouse.root}/landing", "files")
        with arrivals.exclusive():
            new_files = (
                route_files(staged)
                .where("target_table IS NOT NULL")
                .join(arrivals.read(), "file_path", "left_anti")
            )
            arrivals.append(
                land_staged_files(new_files, landing, self._files_per_batch),
                maxRecordsPerFile=self._files_per_batch,
            )
            stream = arrivals.stream(
                maxBytesPerTrigger=self._files_per_batch * _BYTES_PER_ARRIVAL
            )
            start_foreach_batch(
                stream, self.warehouse.checkpoint("staged_files"), self.load_batch
            ).awaitTermination()
        if clear:
            landing.remove()

    def load_batch(self, arrivals: DataFrame, label: str) -> None:
        """Load one batch of incoming files.

        An unreadable file, such as a corrupt archive, fails in isolation and does not block the stream.
        """
        with self.history.exclusive():
            if files := self._in_view(self._unloaded(arrivals)):
                self._load(files, label)

    def _frame(self, files: list[Row]) -> DataFrame:
        return create_small_df(self.spark, (file.asDict() for file in files), _ROUTED)

    def _unloaded(self, arrivals: DataFrame) -> list[Row]:
        files = route_files(arrivals).where("target_table IS NOT NULL").collect()
        if not self.history.live_folders():
            return files
        already_loaded = self.history.read().join(
            F.broadcast(self._frame(files)), "file_path", "left_semi"
        )
        loaded_paths = {
            row.file_path for row in already_loaded.select("file_path").collect()
        }
        return [file for file in files if file.file_path not in loaded_paths]

    def _in_view(self, files: list[Row]) -> list[Row]:
        if not (
            hidden_locations := [
                file.location for file in files if is_hidden(file.location)
            ]
        ):
            return files
        copies = copy_hidden_files(
            self.spark, hidden_locations, scratch_folder(self.spark, "hidden")
        )
        return [
            Row(
                **file.asDict() | {"location": copies.get(file.location, file.location)}
            )
            for file in files
        ]

    def _read(self, files: list[Row]) -> tuple[DataFrame | None, list[Row], list[Row]]:
        """Read the files and return the materialized lines, the readable files and the unreadable files."""
        unreadable_files: list[Row] = []
        while files:
            sizes_by_table: dict[str, dict[str, int]] = defaultdict(dict)
            for file in files:
                sizes_by_table[file.target_table][file.location] = file.file_size
            try:
                return store_lines(self.spark, sizes_by_table), files, unreadable_files
            except (PySparkException, Py4JJavaError) as error:
                message, locations = str(error), [file.location for file in files]
                reported_locations = {
                    location
                    for location in locations
                    if is_unreadable(location, message)
                }
                if not (
                    failed_locations := reported_locations
                    | find_unreadable(self.spark, locations)
                ):
                    raise
                unreadable_files += [
                    file for file in files if file.location in failed_locations
                ]
                files = [
                    file for file in files if file.location not in failed_locations
                ]
        return None, files, unreadable_files

    def _load(self, files: list[Row], label: str) -> None:
        lines, readable_files, unreadable_files = self._read(files)
        outcomes = loads.unreadable_file_outcomes(self._frame(unreadable_files))
        records = None
        bad_records = None
        if readable_files:
            records = parse_records(lines)
            bad_records = materialize(loads.bad_records(records))
            outcomes = union_all(
                [
                    loads.outcomes(self._frame(readable_files), records, bad_records),
                    outcomes,
                ]
            )
        self._commit(materialize(outcomes), records, bad_records, label)

    def _commit(
        self,
        outcomes: DataFrame,
        records: DataFrame | None,
        bad_records: DataFrame | None,
        label: str,
    ) -> None:
        """Write all outputs of the batch. Load history is written last, so a replay picks up the same files."""
        now = self._clock()
        history = conform_to_schema(
            outcomes.withColumn("ingested_at", at(now)), LOAD_HISTORY_SCHEMA
        )
        totals = loads.totals_per_table(history).collect()

        def append_to_bronze(table: str) -> None:
            self.warehouse.loaded(table).append(
                loads.accepted_records(records, bad_records, outcomes, table), label
            )

        writes = []
        if any(total.incomplete_files for total in totals):
            writes.append(
                lambda: Queues(self.warehouse).enqueue(
                    "INGESTION", load_errors(history), now, label
                )
            )
            writes.append(
                lambda: record_fired_alerts(
                    self.warehouse, monitoring.load_failure(history, now), label
                )
            )
        if any(total.error_count for total in totals):
            writes.append(
                lambda: self.rejected_records.append(
                    loads.rejected_records(bad_records, outcomes), label
                )
            )
        writes += [
            partial(append_to_bronze, total.target_table)
            for total in totals
            if total.rows_loaded
        ]
        run_in_parallel(self.spark, writes)

        self.history.append(history, label)
        self.history.compact()
        self.rows_loaded += sum(total.rows_loaded for total in totals)
        log.info(
            "loaded %s",
            ", ".join(
                f"{total.rows_loaded} rows into {total.target_table}"
                for total in totals
            ),
        )
