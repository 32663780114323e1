"""Change data capture (CDC): compute and apply the net changes between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import join_skewed
from filmstrata.operators.rows import diff_row_counts, repeat_rows
from filmstrata.sources.scratch import materialize


def change_feed(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the INSERT and DELETE rows that turn `old_df` into `new_df`, one per added or removed copy of a row.

    An update appears as a DELETE and an INSERT, and `is_update` flags the rows whose key has both actions.
    """
    diff = materialize(diff_row_counts(new_df, old_df))
    update_flags = diff.groupBy(key).agg(
        ((F.min("surplus") < 0) & (F.max("surplus") > 0)).alias("is_update")
    )
    changes = join_skewed(diff, update_flags, key, "left").select(
        *new_df.columns,
        F.when(F.col("surplus") > 0, "INSERT").otherwise("DELETE").alias("action"),
        F.coalesce("is_update", F.lit(False)).alias("is_update"),
        F.abs("surplus").alias("copies"),
    )
    return repeat_rows(changes, "copies")


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a `change_feed` to `df` and return the resulting snapshot."""
    inserts, deletes = (
        changes.where(F.col("action") == action).select(*df.columns)
        for action in ("INSERT", "DELETE")
    )
    return repeat_rows(diff_row_counts(df.union(inserts), deletes), "surplus")
