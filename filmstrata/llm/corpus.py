"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.sources.filesystem import ManagedFolder
from filmstrata.sources.scratch import materialize, scratch_folder, scratch_scope

ROW_KEY = ["row_id", "row_version"]
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, used to join results back to a document even if its ID is null or duplicated."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("row_id"),
        F.hash("text", F.isnull("doc_id")).alias("row_version"),
    ]


def pack_with_row_key(documents_df: DataFrame) -> DataFrame:
    """Return each document's `ROW_KEY`, with its original columns nested in a `row` struct to avoid name collisions."""
    return documents_df.select(*row_key(), F.struct("*").alias("row"))


def store(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize `rows` in the shared scratch folder and clean up the shuffle files used to compute them."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, folder)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def materialize_step(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize `step(rows)` and clean up any intermediate tables that `step` wrote."""
    folder = scratch_folder(rows.sparkSession, "result")
    with scratch_scope():
        return store(step(rows), folder)


def sample_texts(rows: DataFrame, size: int) -> DataFrame:
    """Return the distinct rows for the `size` texts with the smallest hashes.

    The sample is deterministic and is not biased by duplicates.
    """
    text_hash = F.xxhash64("text")
    smallest_hashes_df = (
        rows.select(text_hash.alias("digest")).distinct().orderBy("digest").limit(size)
    )
    return rows.where(
        text_hash <= F.lit(smallest_hashes_df.agg(F.max("digest")).first()[0])
    ).distinct()
