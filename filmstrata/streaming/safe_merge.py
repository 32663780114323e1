"""Merge title deliveries atomically, routing those with duplicate keys to the dead-letter queue."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import utc_now
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.logs import audit_entry, log_merges
from filmstrata.jobs.targets import TARGETS
from filmstrata.operators.joins import build_key_filter, join_skewed
from filmstrata.operators.mutations import RowCounts
from filmstrata.operators.rows import union_all, with_constants
from filmstrata.plans import keyed, silver
from filmstrata.sources.scratch import materialize
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

JOB_NAME = "safe_merge"
TARGET = TARGETS["imdb_movies"]
REJECTIONS_SCHEMA = "loaded_at timestamp_ntz, primary_key_value string, reason string"


def merge_deliveries(
    warehouse: Warehouse,
    titles: DataFrame,
    now: datetime,
    label: str | None = None,
    rescored: DataFrame | None = None,
) -> None:
    """Merge new title rows, with their current scores, into the keyed movie table.

    A delivery with duplicate rows for a scored key is ambiguous, so it is rejected in full with one dead-letter entry.
    Every version of a title is retained, and each key that is new or in `rescored` is recomputed from its valid
    deliveries. Deliveries can therefore arrive out of order or in parts, and one that is rejected later is rolled back.
    If the merge fails, the table is left unchanged and the deliveries are also sent to the dead-letter queue.
    """
    incoming = silver.movies_with_year(titles)
    versions = warehouse.table(
        "streams", f"{JOB_NAME}/versions", incoming.schema.toDDL()
    )
    rejections = warehouse.table("streams", f"{JOB_NAME}/refusals", REJECTIONS_SCHEMA)
    has_history = versions.version(label) > 0
    affected_keys = versions.append(
        incoming.sortWithinPartitions("tconst"), label
    ).select("tconst")
    if has_history and rescored is not None:
        affected_keys = materialize(
            affected_keys.union(rescored.select("tconst")).distinct()
        )

    def get_scored_versions(keys: DataFrame) -> DataFrame:
        key_filter = build_key_filter(keys) if has_history else lambda rows: rows
        scores = keyed.get_latest_versions(
            key_filter(
                silver.scores_with_min_votes(warehouse.bronze()["title_ratings"])
            ),
            "tconst",
        )
        return materialize(
            join_skewed(versions.read(only=key_filter), scores, "tconst")
        )

    source = get_scored_versions(affected_keys)
    rejected = rejections.append(
        _find_deliveries_with_duplicate_keys(source).join(
            rejections.read(label), "loaded_at", "left_anti"
        ),
        label,
    )
    if needs_rollback := has_history and not rejected.isEmpty():
        rejected_versions = join_skewed(
            versions.read(), rejected.select("loaded_at"), "loaded_at", "left_semi"
        )
        affected_keys = materialize(
            affected_keys.union(rejected_versions.select("tconst")).distinct()
        )
        source = get_scored_versions(affected_keys)
    accepted = join_skewed(
        source, rejections.read().select("loaded_at"), "loaded_at", "left_anti"
    )

    def send_to_dlq(deliveries: DataFrame, error_code: str) -> None:
        dead_letters = with_constants(
            deliveries,
            source_name="title_basics",
            target_table=TARGET.qualified,
            cdc_action="MERGE",
            error_code=error_code,
        )
        Queues(warehouse).enqueue("CDC", dead_letters, now)

    def merge_accepted() -> None:
        start_time = time.monotonic()
        try:
            counts = TARGET.merge_few(
                warehouse,
                _deduplicate_across_deliveries(accepted),
                label,
                build_key_filter(affected_keys),
            )
        except Exception as error:
            log.exception("the merge into %s failed", TARGET.qualified)
            failed_deliveries = accepted.select("loaded_at").intersect(
                incoming.select("loaded_at")
            )
            send_to_dlq(
                failed_deliveries.withColumn("reason", F.lit(str(error))), "E_MERGE"
            )
        else:
            if needs_rollback:
                counts = _roll_back_rejected(
                    warehouse, rejected, counts, label and f"{label}-back"
                )
            entry = audit_entry(
                JOB_NAME,
                now,
                TARGET.name,
                "SUCCESS",
                counts,
                time.monotonic() - start_time,
            )
            log_merges(warehouse, [entry], label)

    run_in_parallel(
        warehouse.spark,
        [merge_accepted, lambda: send_to_dlq(rejected, "E_DUPLICATE_KEY")],
    )


def start_safe_merge(
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Run `merge_deliveries` on unconsumed titles and scores once, or on every `trigger_interval` until stopped."""
    scored_keys = silver.scores_with_min_votes(
        warehouse.bronze_changes("title_ratings")
    ).selectExpr("tconst", "true AS is_score")
    return start_foreach_batch(
        union_all([warehouse.bronze_changes("title_basics"), scored_keys]),
        warehouse.checkpoint(JOB_NAME),
        lambda batch, label: merge_deliveries(
            warehouse, batch, clock(), label, rescored=batch.where("is_score")
        ),
        trigger_interval,
    )


def _roll_back_rejected(
    warehouse: Warehouse, rejected: DataFrame, counts: RowCounts, label: str | None
) -> RowCounts:
    """Delete rows that still have a rejected delivery's timestamp, since no valid delivery contains their keys."""
    table = TARGET.stored(warehouse)
    rejected_timestamps = rejected.selectExpr("loaded_at AS last_updated")
    with table.exclusive():
        rows = table.read(label)
        version = table.version(label) + 1
        if not (
            num_deleted := join_skewed(
                rows, rejected_timestamps, "last_updated", "left_semi"
            ).count()
        ):
            return counts
        table.replace(
            join_skewed(rows, rejected_timestamps, "last_updated", "left_anti"), label
        )
    return replace(
        counts,
        rows_deleted=num_deleted,
        version=version if version == counts.version + 1 else None,
    )


def _find_deliveries_with_duplicate_keys(source: DataFrame) -> DataFrame:
    duplicate_keys = source.groupBy("loaded_at", "tconst").count().where("count > 1")
    return duplicate_keys.groupBy("loaded_at").agg(
        F.min("tconst").alias("primary_key_value"),
        F.format_string(
            "the delivery holds %d of its keys more than once", F.count("*")
        ).alias("reason"),
    )


def _deduplicate_across_deliveries(source: DataFrame) -> DataFrame:
    """Return one row per key with the latest delivery's values and timestamp and the earliest one's original title."""
    update_columns = [
        column
        for column in source.columns
        if column not in ("tconst", "originaltitle", "loaded_at")
    ]
    return (
        source.groupBy("tconst")
        .agg(
            F.max(
                F.struct(F.col("loaded_at").alias("last_updated"), *update_columns)
            ).alias("last"),
            F.min_by("originaltitle", "loaded_at").alias("originaltitle"),
        )
        .select("tconst", "originaltitle", "last.*")
    )
