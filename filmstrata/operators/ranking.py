"""Top-k lists and global row numbering that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.joins import join_skewed
from filmstrata.sources.scratch import materialize

# `monotonically_increasing_id` stores the partition id in the upper bits and the row index in the lower 33 bits.
_PARTITION_ID_SQL = "INT(shiftright(_place, 33))"
_PARTITION_ROW_INDEX_SQL = f"(_place & {2**33 - 1})"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def ranking_order(measure: str, *ties: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then the tiebreakers `ties` ascending, all with nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*ties)]


def top_k_rows(
    df: DataFrame, order: Sequence[Column], k: int, output_col: str = "position"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task keeps only its local top `k`, avoiding a full sort."""
    top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.selectExpr(
        f"INT(monotonically_increasing_id() + 1) AS `{output_col}`", "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    numbered = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.where(F.col(output_col) <= k)


class TopKSpec(NamedTuple):
    """Defines a top-k list: the `k` rows with the highest non-null `measure` that satisfy a SQL `condition`."""

    measure: str
    k: int
    condition: str = "true"

    @property
    def admits(self) -> str:
        return f"({self.condition}) AND `{self.measure}` IS NOT NULL"

    def of(self, df: DataFrame, ties: Sequence[str]) -> DataFrame:
        return top_k_rows(
            df.where(self.admits), ranking_order(self.measure, *ties), self.k
        )


def build_top_k_lists(
    df: DataFrame, specs: Mapping[str, TopKSpec], ties: Sequence[str]
) -> DataFrame:
    """Build multiple top-k lists, identified by `list_name`, in a single pass over `df`."""
    list_names_sql = ", ".join(
        f"IF({spec.admits}, '{name}', NULL)" for name, spec in specs.items()
    )
    candidates = df.selectExpr(
        f"explode(array({list_names_sql})) AS list_name", "*"
    ).where("list_name IS NOT NULL")
    measures = [
        F.expr(f"IF(list_name = '{name}', `{spec.measure}`, NULL)").desc()
        for name, spec in specs.items()
    ]
    ranked = top_k_per_group(
        candidates,
        ["list_name"],
        [*measures, *ascending(*ties)],
        max(spec.k for spec in specs.values()),
    )
    within_limit = " OR ".join(
        f"list_name = '{name}' AND position <= {spec.k}" for name, spec in specs.items()
    )
    return ranked.where(within_limit).select("list_name", "position", *df.columns)


def add_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in `order`, regardless of the input partitioning.

    The rows are range-partitioned, sorted and materialized, which pins the partition boundaries. Each row's number
    is then its position within its partition plus the row count of all preceding partitions.
    """
    sorted_df = _range_partition_and_sort(df, order)
    offset_sql = (
        _compute_partition_offsets(sorted_df, F.count("*"))[0]
        if len(sorted_df.inputFiles()) > 1
        else "0"
    )
    return sorted_df.select(
        F.expr(f"{offset_sql} + {_PARTITION_ROW_INDEX_SQL} + {start}").alias(
            output_col
        ),
        *df.columns,
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a `row_number` within each group, for groups too large for a single window partition."""
    numbered = _with_group_min_row_number(
        add_row_number(df, [F.col(group_col), *order], "_number"), group_col
    )
    return numbered.select(
        *df.columns, (F.col("_number") - F.col("_first") + 1).alias(output_col)
    )


def rank_descending(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank rows by `measure` descending, nulls first. Ties share a rank and leave gaps, as in SQL `rank`."""
    numbered = _with_group_min_row_number(
        add_row_number(df, [F.desc_nulls_first(measure)], "_number"), measure
    )
    return numbered.select(*df.columns, F.col("_first").alias(output_col))


def cumulative_counts(counts: DataFrame, value: str, count: str) -> DataFrame:
    """Add a running total by ascending `value` (`count_so_far`) and a total (`count_in_all`) to a frequency table."""
    sorted_df = _range_partition_and_sort(counts, ascending(value))
    offset_sql, total = _compute_partition_offsets(sorted_df, F.sum(count))
    window = (
        Window.partitionBy(F.expr(_PARTITION_ID_SQL))
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumns(
        {
            "count_so_far": F.expr(offset_sql) + F.sum(count).over(window),
            "count_in_all": F.lit(total),
        }
    ).drop("_place")


def median_bounds(value: Column) -> tuple[Column, Column]:
    """Return aggregate expressions over `cumulative_counts` for the two values whose mean is the exact median."""
    twice_cumulative = F.col("count_so_far") * 2
    total = F.col("count_in_all")
    return F.min(F.when(twice_cumulative >= total, value)), F.min(
        F.when(twice_cumulative > total, value)
    )


def _range_partition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Tied rows are interchangeable; sorting by source partition id lets a long run of ties span several partitions.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    return materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, size_expr: Column
) -> tuple[str, int]:
    """Return SQL for the total size of preceding partitions, and the grand total. Collects one row per partition."""
    sizes = dict(sorted_df.groupBy(F.expr(_PARTITION_ID_SQL)).agg(size_expr).collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    return (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_SQL}]",
        offsets[-1],
    )


def _with_group_min_row_number(numbered: DataFrame, group_col: str) -> DataFrame:
    # Wrap the key in a struct to make the join null-safe.
    keyed = numbered.withColumn("_group", F.struct(group_col))
    return join_skewed(
        keyed, keyed.groupBy("_group").agg(F.min("_number").alias("_first")), "_group"
    )
