"""Fixed timestamps and helpers shared by the query entry points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.times import at
from filmstrata.jobs.publishing import publish
from filmstrata.plans.datasets import views
from filmstrata.sources.exports import LazyTables, read_table, read_tables
from filmstrata.sources.warehouse import Warehouse

# Exports are read as of a fixed timestamp so results are reproducible. The jobs themselves accept any timestamp.
AS_OF = datetime(2024, 1, 31, 12)
MONTH_START = datetime(2024, 1, 1)


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the export, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def tables_loaded_before(
    spark: SparkSession, folder: str, cutoff: datetime
) -> LazyTables:
    """Return the export's bronze tables, filtered to rows loaded before `cutoff`."""
    return read_tables(spark, folder).where(F.col("loaded_at") < at(cutoff))


def view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a silver or gold dataset as a lazy DataFrame over the export."""
    return views(spark, read_tables(spark, folder))[name]


def build(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Publish the named silver or gold dataset from the export and return the stored table."""
    return publish(Warehouse.in_scratch(spark, folder), [name])[name]


def with_side_outputs(result: DataFrame, **outputs: DataFrame) -> DataFrame:
    """Register each side output as a temporary view and return `result`."""
    for name, df in outputs.items():
        df.createOrReplaceTempView(name)
    return result
