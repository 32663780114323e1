"""Idempotent end-to-end jobs that load staged files into keyed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.runs import Outcome, Step, logged_run
from filmstrata.operators.mutations import RowCounts
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.capture import ExactRatingCapture
from filmstrata.streaming.ingestion import FileLoader


def files_to_gold(
    warehouse: Warehouse, staged_files: DataFrame, now: datetime
) -> dict[str, Outcome]:
    """Load new feeds and uploads, refresh silver and gold, run quality checks and log each step."""

    def load_bronze() -> RowCounts:
        loader = FileLoader(warehouse, lambda: now)
        loader.load_staged(staged_files)
        return RowCounts(rows_inserted=loader.rows_loaded)

    with logged_run(warehouse, "load_files", now) as run:
        run.attempt(Step("bronze", "BATCH", "stage", "bronze"), load_bronze)
    return refresh(warehouse, now)


def files_to_rating_stats(
    warehouse: Warehouse, staged_files: DataFrame, now: datetime
) -> DataFrame:
    """Load new files, merge unprocessed ratings and return the keyed rating statistics."""
    FileLoader(warehouse, lambda: now).load_staged(staged_files)
    return ExactRatingCapture(warehouse, lambda: now).catch_up()
