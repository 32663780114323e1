"""Data quality profiles of the bronze sources: null counts, duplicate keys and unmerged changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import percent
from filmstrata.functions.parsing import try_number_sql
from filmstrata.functions.times import at
from filmstrata.operators.rows import union_all

# The two most critical fields of each source, monitored for nulls.
MONITORED_FIELDS = {
    "title_basics": ("primarytitle", "startyear"),
    "title_ratings": ("tconst", "averagerating"),
    "movies_metadata": ("title", try_number_sql("id", "bigint")),
    "ml_ratings": ("user_id", "rating"),
    "show_catalog": ("title", "type"),
    "credits": ("id", "cast_col"),
}
MAIN_SOURCES = (
    "title_basics",
    "title_ratings",
    "movies_metadata",
    "ml_ratings",
    "show_catalog",
)

# Key columns that are expected to be unique, by source.
UNIQUE_KEYS = {
    "title_ratings": "tconst",
    "movies_metadata": "id",
    "show_catalog": "show_id",
}


def source_health(
    bronze: Mapping[str, DataFrame], sources: Iterable[str] = MAIN_SOURCES
) -> DataFrame:
    """Count rows and nulls in monitored fields per source and for `ALL`. A health score of 100 means no nulls."""
    profiles = union_all(
        bronze[name].selectExpr(
            f"array('{name}', 'ALL') AS totals",
            "count(*) AS row_count",
            f"sum(INT({MONITORED_FIELDS[name][0]} IS NULL)) AS null_key_field",
            f"sum(INT({MONITORED_FIELDS[name][1]} IS NULL)) AS null_secondary_field",
        )
        for name in sources
    )
    totals = (
        profiles.withColumn("source_table", F.explode("totals"))
        .groupBy("source_table")
        .agg(
            *(
                F.expr(
                    f"coalesce(sum({metric}), IF(source_table = 'ALL', 0, NULL)) AS {metric}"
                )
                for metric in ("row_count", "null_key_field", "null_secondary_field")
            )
        )
    )
    score = percent(
        F.expr("row_count - null_key_field - null_secondary_field"), F.col("row_count")
    )
    return totals.withColumn("health_score", F.zeroifnull(score))


def null_breakdown(health_metrics: DataFrame) -> DataFrame:
    """Unpivot the null counts of `source_health` to one row per source and field kind."""
    return health_metrics.where("source_table != 'ALL'").selectExpr(
        "source_table",
        "stack(2, 'key', null_key_field, 'secondary', null_secondary_field) AS (field_kind, null_count)",
    )


def source_duplicates(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicates per source as rows minus distinct keys. Every row with a null key counts as a duplicate."""
    return union_all(
        bronze[name].selectExpr(
            f"'{name}' AS source",
            f"count(*) - count(DISTINCT {key}) AS duplicate_count",
        )
        for name, key in UNIQUE_KEYS.items()
    )


def pending_changes(
    bronze: Mapping[str, DataFrame], watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Summarize the rows loaded after each source's watermark, without advancing it."""
    return union_all(
        bronze[name]
        .where(F.col("loaded_at") > at(watermark))
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS pending_rows",
            "count(DISTINCT loaded_at) AS pending_deliveries",
            "min(loaded_at) AS oldest_pending",
            "count(*) > 0 AS has_changes",
        )
        for name, watermark in watermarks.items()
    )
