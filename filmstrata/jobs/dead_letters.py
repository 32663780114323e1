"""The four persisted dead-letter queues and their maintenance jobs. Rejected rows also remain in bronze."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at
from filmstrata.jobs.logs import next_id
from filmstrata.operators.ranking import ascending, add_row_number
from filmstrata.operators.rows import (
    conform_to_schema,
    diff_row_counts,
    repeat_rows,
    union_all,
    with_constants,
)
from filmstrata.plans import dead_letters
from filmstrata.plans.dead_letters import CATEGORIES, MAX_ATTEMPTS
from filmstrata.sources.exports import LazyTables
from filmstrata.sources.schemas import DEAD_LETTERS_SCHEMA
from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Queue-specific columns added to the common schema, and initial counter values for new entries.
_DETAIL_SCHEMAS = {
    "INGESTION": (
        "file_path string, load_status string, error_record_number bigint, error_column_name string, "
        "rejected_value string"
    ),
    "TRANSFORMATION": "loaded_at timestamp_ntz",
    "CDC": "loaded_at timestamp_ntz, cdc_action string",
    "DATA_QUALITY": "loaded_at timestamp_ntz, test_name string, test_category string, bad_value string",
}
_COUNTER_DEFAULTS = {
    "INGESTION": {"attempts": 0},
    "CDC": {"attempts": 0, "max_retries": MAX_ATTEMPTS},
}


class QueueUpdate(NamedTuple):
    """Result of a queue update: the stored entries, with modified rows flagged as `touched`, and the modified count."""

    entries: DataFrame
    touched: int


class Queues:
    """Dead-letter queues stored in separate tables, so updating a small queue never rewrites a large one."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._seed = warehouse.seeded("dead_letters")

    def table(self, category: str) -> Table:
        schema = _schema(category)
        seed_df = (
            None
            if self._seed is None
            else conform_to_schema(
                self._seed.where(F.col("category") == category), schema
            )
        )
        return self.warehouse.table("dlq", category.lower(), schema, seed_df)

    def read(self) -> DataFrame:
        """Return the union of all queues, plus any seed entries with an unknown category."""
        other_entries = (
            []
            if self._seed is None
            else [self._seed.where(~F.col("category").isin(*CATEGORIES))]
        )
        return union_all(
            [*(self.table(category).read() for category in CATEGORIES), *other_entries]
        )

    def enqueue(
        self,
        category: str,
        failures: DataFrame,
        now: datetime,
        label: str | None = None,
    ) -> DataFrame:
        """Append the `failures` that are not already queued as pending entries, and return the new entries.

        Duplicates are counted: a row that fails three times and is already queued twice is added once. If given,
        `label` acts as an idempotency key instead: all failures are appended unless that label was already written.
        """
        queue = self.table(category)
        with queue.exclusive(), scratch_scope():
            existing = queue.read()
            if label is None and queue.live_folders():
                failures = repeat_rows(
                    diff_row_counts(failures, existing.select(*failures.columns)),
                    "surplus",
                )
            entries = add_row_number(
                failures,
                ascending(*failures.columns),
                "dlq_id",
                start=next_id(existing, "dlq_id"),
            )
            return queue.append(_to_pending_entries(entries, category, now), label)

    def quarantine_transform_rejects(
        self, now: datetime, loaded_since: datetime | None = None
    ) -> DataFrame:
        """Enqueue metadata and title rows that cannot be cleaned, and return the new entries."""
        bronze = self._bronze(loaded_since)
        rejects = dead_letters.transform_rejects(
            bronze["movies_metadata"], bronze["title_basics"]
        )
        return self.enqueue("TRANSFORMATION", rejects, now)

    def quarantine_quality_rejects(
        self, now: datetime, loaded_since: datetime | None = None
    ) -> DataFrame:
        """Enqueue ratings of unknown movies and out-of-range scores, and return the new entries."""
        bronze = self._bronze(loaded_since)
        all_movies = self.warehouse.bronze()["ml_movies"]
        rejects = dead_letters.quality_rejects(
            bronze["ml_ratings"], all_movies, bronze["title_ratings"]
        )
        return self.enqueue("DATA_QUALITY", rejects, now)

    def resolve_quality_rejects(
        self, now: datetime, bronze: LazyTables | None = None
    ) -> QueueUpdate:
        """Enqueue new quality rejects from `bronze` and resolve queued orphan ratings whose movie has since arrived.

        Entries keep their ids and are never deleted. Out-of-range scores and ratings without a movie remain pending.
        """
        bronze = self.warehouse.bronze() if bronze is None else bronze
        rejects = dead_letters.quality_rejects(
            bronze["ml_ratings"], bronze["ml_movies"], bronze["title_ratings"]
        )
        self.enqueue("DATA_QUALITY", rejects, now)
        return self._update(
            "DATA_QUALITY",
            lambda queue: dead_letters.resolve_orphan_ratings(
                queue, bronze["ml_movies"], now
            ),
        )

    def mark_reprocessed(self, table_name: str, now: datetime) -> QueueUpdate:
        """Mark a bronze table's failed loads as reprocessed."""
        return self._update(
            "INGESTION",
            lambda queue: dead_letters.mark_reprocessed(queue, table_name, now),
        )

    def retry_merges(self, now: datetime, label: str | None = None) -> QueueUpdate:
        """Increment the retry count of failed merges. Idempotent per `label`, if one is given."""
        return self._update(
            "CDC", lambda queue: dead_letters.retry_merges(queue, now), label
        )

    def sweep(self, now: datetime, loaded_since: datetime | None = None) -> DataFrame:
        """Run the hourly job that quarantines invalid bronze rows and retries failed merges. Returns a queue summary.

        A valid row never becomes invalid, so on large bronze tables `loaded_since` can be used to skip batches
        that earlier sweeps already checked. Overlapping sweeps do not create duplicate entries.
        """
        run_in_parallel(
            self.warehouse.spark,
            [
                lambda: self.quarantine_transform_rejects(now, loaded_since),
                lambda: self.quarantine_quality_rejects(now, loaded_since),
                lambda: self.retry_merges(now, label=f"sweep-{now:%Y%m%dT%H%M%S}"),
            ],
        )
        return dead_letters.summarize_queues(self.read())

    def _bronze(self, loaded_since: datetime | None) -> LazyTables:
        bronze = self.warehouse.bronze()
        return (
            bronze
            if loaded_since is None
            else bronze.where(F.col("loaded_at") >= at(loaded_since))
        )

    def _update(
        self,
        category: str,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> QueueUpdate:
        entries = self.table(category).rewrite(transform, label)
        updated_count = entries.where("touched").count()
        log.info("updated %d entries of the %s queue", updated_count, category)
        return QueueUpdate(entries, updated_count)


def _schema(category: str) -> str:
    return f"{DEAD_LETTERS_SCHEMA}, {_DETAIL_SCHEMAS[category]}"


def _to_pending_entries(entries: DataFrame, category: str, now: datetime) -> DataFrame:
    defaults = {
        "category": category,
        "reprocessed": False,
        **_COUNTER_DEFAULTS.get(category, {}),
    }
    pending_entries = with_constants(entries, **defaults).withColumn(
        "failure_timestamp", at(now)
    )
    return conform_to_schema(pending_entries, _schema(category))
