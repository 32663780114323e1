"""Scheduled refresh of the keyed silver and gold tables from the full bronze layer, with quality checks and logging."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_dag, run_in_parallel, select_with_dependencies
from filmstrata.functions.times import at
from filmstrata.jobs.logs import Entry, audit_entry, log_merges, merge_audit
from filmstrata.jobs.quality import run_quality_suite
from filmstrata.jobs.runs import Outcome, Run, Step, logged_run
from filmstrata.jobs.targets import TARGETS, Target
from filmstrata.operators.mutations import RowCounts
from filmstrata.sources.filesystem import lease
from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.tables import run_label
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.capture import ExactRatingCapture, RatingCapture

JOB = "refresh"

Bronze = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Backlog:
    """Feed row counts per target, feed digests (`marks`, warehouse bronze only) and the targets due for a refresh.

    `sizes` holds the row counts of targets whose current version is in the merge audit. `label` is an idempotency
    key: it is the same for a restart that sees the same rows, and different for any other run.
    """

    feed_rows: Mapping[str, int]
    marks: Mapping[str, str]
    due: frozenset[str]
    sizes: Mapping[str, int]
    label: str


def refresh(
    warehouse: Warehouse,
    now: datetime,
    bronze: Bronze | None = None,
    targets: Iterable[str] = tuple(TARGETS),
    force: bool = False,
    check_quality: bool = True,
) -> dict[str, Outcome]:
    """Refresh `targets` and their upstream targets from `bronze` (the warehouse's bronze layer by default).

    A target whose feeds have no new rows since its last refresh is skipped unless `force` is set. If they have had
    no new loads, they are not recounted. The quality suite runs after any gold refresh if `check_quality` is set.
    A concurrent run raises `LeaseHeld`. Retrying an interrupted or failed run with the same `now` reruns only
    its unfinished merges; without a retry, the next run catches up.
    """
    dependencies = select_with_dependencies(
        targets, {name: target.upstream for name, target in TARGETS.items()}
    )
    # Compute digests before opening bronze, so that a load between the two makes the next run recount.
    digests = (
        _compute_feed_digests(warehouse, list(dependencies)) if bronze is None else {}
    )
    bronze = warehouse.bronze() if bronze is None else bronze
    with lease(warehouse.spark, f"{warehouse.root}/ops/_refresh_runs"), scratch_scope():
        with logged_run(warehouse, JOB, now) as run:
            backlog = _compute_backlog(
                warehouse, now, bronze, digests, list(dependencies), force
            )
            run_dag(
                warehouse.spark,
                dependencies,
                lambda name, _: _refresh_target(
                    warehouse, run, bronze, backlog, TARGETS[name]
                ),
            )
            gold_targets = sorted(
                name for name in backlog.due if TARGETS[name].layer == "gold"
            )
            if check_quality and gold_targets:
                quality_step = Step(
                    "checks",
                    "QUALITY_CHECK",
                    "bronze",
                    "quality.test_results",
                    after=gold_targets,
                )
                run.attempt(
                    quality_step,
                    lambda: RowCounts(
                        rows_inserted=run_quality_suite(warehouse, now, bronze).count()
                    ),
                )
        # The audit also serves as the feed checkpoint, so it is written last and only on success.
        log_merges(
            warehouse,
            [_audit_entry(run, backlog, name) for name in dependencies],
            backlog.label,
        )
    return run.outcomes


def _compute_feed_digests(warehouse: Warehouse, targets: list[str]) -> dict[str, str]:
    """Return a digest for each target that changes with every load into one of its feeds."""
    marks_by_feed = {feed: warehouse.bronze_mark(feed) for feed in _list_feeds(targets)}
    return {
        name: _digest([marks_by_feed[feed] for feed in _list_feeds([name])])
        for name in targets
    }


def _compute_backlog(
    warehouse: Warehouse,
    now: datetime,
    bronze: Bronze,
    digests: Mapping[str, str],
    targets: list[str],
    force: bool,
) -> Backlog:
    """Find the targets to refresh. Bronze is append-only, so row counts detect all new rows, even late-arriving ones."""
    audit_rows = (
        merge_audit(warehouse)
        .read()
        .where(F.col("target_table").isin(targets))
        .groupBy("target_table")
        .agg(
            F.max(F.when(F.col("job") == JOB, F.col("feed_rows")).otherwise(0)).alias(
                "consumed"
            ),
            F.max(
                F.when(
                    F.col("feed_mark").isin(list(digests.values())), F.col("feed_rows")
                )
            ).alias("counted"),
            F.max("version").alias("version"),
            F.max_by("rows_after", "version").alias("size"),
        )
        .collect()
    )
    consumed_counts = {row.target_table: row.consumed for row in audit_rows}
    cached_counts = {
        row.target_table: row.counted for row in audit_rows if row.counted is not None
    }
    current_audit_rows = [
        row
        for row in audit_rows
        if row.version == TARGETS[row.target_table].stored(warehouse).version()
    ]

    feeds = _list_feeds(name for name in targets if name not in cached_counts)
    counts = dict(
        zip(
            feeds,
            run_in_parallel(warehouse.spark, [bronze[feed].count for feed in feeds]),
        )
    )
    feed_rows = {
        name: (
            cached_counts[name]
            if name in cached_counts
            else sum(map(counts.get, _list_feeds([name])))
        )
        for name in targets
    }
    due_targets = frozenset(
        name
        for name in targets
        if force or feed_rows[name] != consumed_counts.get(name, 0)
    )
    target_row_counts = {row.target_table: row.size for row in current_audit_rows}
    return Backlog(
        feed_rows,
        digests,
        due_targets,
        target_row_counts,
        run_label(now, _digest((feed_rows, force))),
    )


def _list_feeds(targets: Iterable[str]) -> list[str]:
    return sorted(set().union(*(TARGETS[name].feeds for name in targets)))


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def _refresh_target(
    warehouse: Warehouse, run: Run, bronze: Bronze, backlog: Backlog, target: Target
) -> None:
    def read_target(name: str) -> DataFrame:
        return TARGETS[name].stored(warehouse).read()

    def update_target() -> RowCounts:
        source_df = target.source(
            *(
                read_target(name) if target.upstream else bronze[name]
                for name in target.reads
            )
        )
        if not target.keys:
            return target.rebuild(warehouse, source_df, backlog.label)
        if target is RatingCapture.target:
            for capture_cls in (RatingCapture, ExactRatingCapture):
                capture_cls(warehouse).rebase(bronze["ml_ratings"], backlog.label)
        return target.merge(
            warehouse,
            source_df.withColumn("last_updated", at(run.now)),
            backlog.label,
            target.insert_only,
        )

    def get_unchanged_counts() -> RowCounts:
        row_count = backlog.sizes.get(target.name)
        return RowCounts(
            rows_before=target.size(warehouse) if row_count is None else row_count
        )

    task_type, source_layer = (
        ("BATCH", TARGETS[target.upstream[0]].layer)
        if target.upstream
        else ("CDC", "bronze")
    )
    step = Step(
        target.name, task_type, source_layer, target.qualified, after=target.upstream
    )
    if target.name in backlog.due:
        run.attempt(step, update_target)
    else:
        run.attempt(step, get_unchanged_counts, status="SKIPPED")


def _audit_entry(run: Run, backlog: Backlog, name: str) -> Entry:
    outcome = run.outcomes[name]
    entry = audit_entry(
        JOB, run.now, name, outcome.status, outcome.counts, outcome.seconds
    )
    return {
        **entry,
        "feed_rows": backlog.feed_rows[name],
        "feed_mark": backlog.marks.get(name),
    }
