"""MERGE, UPDATE and DELETE implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audit columns written by `upsert`. `merge_action` records the row's outcome in the last merge: INSERTED, CHANGED,
# CONFIRMED (matched, with the same values) or KEPT (not in the source).
MERGE_COLUMNS = (
    "inserted_at timestamp_ntz, last_updated timestamp_ntz, merge_action string"
)


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a single write, and the table `version` it produced."""

    rows_before: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    version: int | None = field(default=None, compare=False)

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_inserted - self.rows_deleted


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Insert new source rows and overwrite matched target rows, even with nulls. No rows are deleted.

    `source` must have one row per non-null key, with the target's value columns and the `last_updated` timestamp
    to record. Matched rows keep their existing `insert_only` values.
    """
    value_cols = [
        name for name in source.columns if name not in keys and name != "last_updated"
    ]
    in_target = "old.last_updated IS NOT NULL"
    in_source = "new.last_updated IS NOT NULL"
    unchanged = " AND ".join(
        f"old.`{name}` <=> new.`{name}`"
        for name in value_cols
        if name not in insert_only
    )

    def build_merge_expr(name: str) -> str:
        keep_target = in_target if name in insert_only else f"NOT ({in_source})"
        return f"IF({keep_target}, old.`{name}`, new.`{name}`) AS `{name}`"

    return (
        target.alias("old")
        .join(source.alias("new"), list(keys), "full_outer")
        .selectExpr(
            *keys,
            *map(build_merge_expr, value_cols),
            "coalesce(old.inserted_at, new.last_updated) AS inserted_at",
            "coalesce(new.last_updated, old.last_updated) AS last_updated",
            f"CASE WHEN NOT ({in_target}) THEN 'INSERTED' WHEN NOT ({in_source}) THEN 'KEPT'"
            f" WHEN {unchanged or 'true'} THEN 'CONFIRMED' ELSE 'CHANGED' END AS merge_action",
        )
    )


def count_merge_actions(merged: DataFrame) -> RowCounts:
    """Return row counts for an `upsert` result. A matched key counts as updated even if its values are unchanged."""
    action_counts = dict(merged.groupBy("merge_action").count().collect())
    rows_updated = action_counts.get("CHANGED", 0) + action_counts.get("CONFIRMED", 0)
    return RowCounts(
        rows_updated + action_counts.get("KEPT", 0),
        action_counts.get("INSERTED", 0),
        rows_updated,
    )


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Update columns where `condition` is true. Expressions use pre-update values; `flag` marks the updated rows."""
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    if flag:
        updates[flag] = F.coalesce(condition, F.lit(False))
    return df.withColumns(updates)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where `condition` is true, and keep those where it is false or null."""
    return df.where(~F.coalesce(condition, F.lit(False)))
