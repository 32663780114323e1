"""Bags of rows: stacking them, choosing among versions and comparing two of them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name. A column that one of them lacks is null in its rows."""
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), frames
    )


def with_constants(rows: DataFrame, **values: object) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def conform_to_schema(rows: DataFrame, ddl: str) -> DataFrame:
    """Give `rows` exactly the columns of a schema; those they lack are null."""
    present = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in present else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in StructType.fromDDL(ddl)
        )
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time: str = "loaded_at"
) -> DataFrame:
    """Each key's row with the latest `time`.

    Ties go to the greatest values of the other columns, from left to right with nulls lowest. This is an
    aggregation and not a window, so a key with very many versions is reduced before the shuffle.
    """
    values = [name for name in rows.columns if name != time and name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(time, *values)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def diff_row_counts(new: DataFrame, old: DataFrame, name: str = "surplus") -> DataFrame:
    """Each distinct row with how many more times `new` holds it than `old`, unless that is zero."""
    signed = new.withColumn(name, F.lit(1)).unionByName(old.withColumn(name, F.lit(-1)))
    return (
        signed.groupBy(*new.columns)
        .agg(F.sum(name).alias(name))
        .where(F.col(name) != 0)
    )


def repeat_rows(rows: DataFrame, times: str, number: str | None = None) -> DataFrame:
    """Each row as often as its `times` column says, with the copies numbered from 1 if `number` is given.

    Very many copies of a row are made in chunks that are spread over the cluster first.
    """
    whole = rows.where(F.col(times).between(1, COPIES_PER_CHUNK)).withColumn(
        "_first", F.lit(1)
    )
    chunks = rows.where(F.col(times) > COPIES_PER_CHUNK).withColumn(
        "_first", F.expr(f"explode(sequence(1L, `{times}`, {COPIES_PER_CHUNK}L))")
    )
    # Chunks are tiny until they are expanded, so without a stated number of partitions they would be merged again.
    spread = chunks.repartition(shuffle_partitions(rows.sparkSession), *chunks.columns)
    numbers = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, `{times}`)))"
    )
    return (
        whole.union(spread)
        .withColumn(number or "_copy", numbers)
        .drop(times, "_first", "_copy")
    )
