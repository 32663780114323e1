"""Data quality checks on bronze, and reports on their results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.arithmetic import rounded_ratio
from filmstrata.functions.parsing import try_number_sql
from filmstrata.functions.times import since
from filmstrata.sources.schemas import CORE_BRONZE_TABLES

FIRST_FILM_YEAR = 1880
YEARS_ANNOUNCED_AHEAD = 5
FRESH_DAYS, STALE_DAYS = 7, 30


@dataclass(frozen=True)
class QualityCheck:
    """A single data quality assertion on a table.

    `actual` and `status` are SQL aggregates over the table. If `parent` is set, they are instead evaluated over
    the keys missing from the parent table, with each key's row count in `orphans`.
    """

    test_name: str
    test_category: str
    table_name: str
    column_name: str | None
    expected_value: str
    actual: str
    status: str
    parent: str | None = None


def _status_sql(pass_condition: str, warn_condition: str = "false") -> str:
    return f"CASE WHEN {pass_condition} THEN 'PASS' WHEN {warn_condition} THEN 'WARN' ELSE 'FAIL' END"


def not_empty_check(table: str) -> QualityCheck:
    status = _status_sql("count(*) > 0")
    return QualityCheck(
        "row_count_not_empty",
        "COMPLETENESS",
        table,
        None,
        "at least 1 row",
        "count(*)",
        status,
    )


def fresh(
    table: str, now: datetime, timestamp_column: str = "loaded_at"
) -> QualityCheck:
    age = _age_in_days(f"max(`{timestamp_column}`)", now)
    return QualityCheck(
        "freshness_check",
        "FRESHNESS",
        table,
        None,
        f"at most {FRESH_DAYS} days old",
        age,
        _freshness_status_sql(age),
    )


def with_health_status(table_stats: DataFrame, now: datetime) -> DataFrame:
    """Add age, completeness and freshness from `row_count` and `last_changed`. A null timestamp counts as stale."""
    age = _age_in_days("last_changed", now)
    return table_stats.selectExpr(
        "*",
        f"BIGINT({age}) AS age_days",
        f"{_status_sql('row_count > 0')} AS completeness_status",
        f"{_freshness_status_sql(age)} AS freshness_status",
    )


def _age_in_days(timestamp_sql: str, now: datetime) -> str:
    return f"datediff(DATE '{now.date()}', DATE({timestamp_sql}))"


def _freshness_status_sql(age: str) -> str:
    return _status_sql(f"{age} <= {FRESH_DAYS}", f"{age} <= {STALE_DAYS}")


def not_null_check(table: str, column: str) -> QualityCheck:
    null_count = f"count_if(`{column}` IS NULL)"
    status = _status_sql(f"{null_count} = 0")
    return QualityCheck(
        "null_check_primary_key",
        "COMPLETENESS",
        table,
        column,
        "no null keys",
        null_count,
        status,
    )


def unique_check(table: str, column: str) -> QualityCheck:
    """Build a uniqueness check. Rows with a null key count as duplicates."""
    duplicate_count = f"count(*) - count(DISTINCT `{column}`)"
    return QualityCheck(
        "uniqueness_check",
        "UNIQUENESS",
        table,
        column,
        "no surplus rows",
        duplicate_count,
        _status_sql(f"{duplicate_count} = 0"),
    )


def numeric_check(table: str, column: str, warn_from: int = 10) -> QualityCheck:
    non_numeric_count = f"count(`{column}`) - count({try_number_sql(column, 'bigint')})"
    status = _status_sql(f"{non_numeric_count} < {warn_from}", "true")
    return QualityCheck(
        "type_cast_check",
        "SCHEMA",
        table,
        column,
        f"under {warn_from} non-numbers",
        non_numeric_count,
        status,
    )


def foreign_key_check(
    table: str, column: str, parent: str, fail_from: int
) -> QualityCheck:
    """Build a referential integrity check. Rows with a null key count as orphans."""
    orphan_count = "coalesce(sum(orphans), 0)"
    status = _status_sql(f"{orphan_count} = 0", f"{orphan_count} < {fail_from}")
    return QualityCheck(
        "referential_integrity",
        "REFERENTIAL",
        table,
        column,
        "no orphans",
        orphan_count,
        status,
        parent,
    )


def range_check(
    table: str, column: str, low: float, high: float, only_warn: bool = False
) -> QualityCheck:
    """Build an inclusive range check. An empty or all-null column counts as out of range."""
    min_value = f"min(`{column}`)"
    max_value = f"max(`{column}`)"
    status = _status_sql(
        f"{min_value} >= {low} AND {max_value} <= {high}", str(only_warn)
    )
    actual_range = f"STRING({min_value}) || ' - ' || STRING({max_value})"
    return QualityCheck(
        "range_check",
        "RANGE",
        table,
        column,
        f"within {low} - {high}",
        actual_range,
        status,
    )


def bronze_checks(now: datetime) -> list[QualityCheck]:
    """Return the standard suite of checks for the bronze tables."""
    keys = (("title_basics", "tconst"), ("ml_movies", "movie_id"))
    return [
        *(not_empty_check(table) for table in CORE_BRONZE_TABLES),
        *(fresh(table, now) for table in CORE_BRONZE_TABLES),
        *(not_null_check(table, key) for table, key in keys),
        *(unique_check(table, key) for table, key in keys),
        numeric_check("movies_metadata", "id"),
        foreign_key_check("ml_ratings", "movie_id", "ml_movies", fail_from=100),
        foreign_key_check("title_principals", "tconst", "title_basics", fail_from=1000),
        range_check("title_ratings", "averagerating", 1, 10),
        range_check("ml_ratings", "rating", 0.5, 5),
        range_check(
            "title_basics",
            "startyear",
            FIRST_FILM_YEAR,
            now.year + YEARS_ANNOUNCED_AHEAD,
            only_warn=True,
        ),
    ]


def group_checks_by_scan(checks: Iterable[QualityCheck]) -> list[list[QualityCheck]]:
    """Group checks by table so each group runs as one aggregation. Each check with a `parent` gets its own group."""
    groups = defaultdict(list)
    for check in checks:
        groups[check if check.parent else check.table_name].append(check)
    return list(groups.values())


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[QualityCheck]
) -> DataFrame:
    """Return `actual_value` and `status` for each check in one `group_checks_by_scan` group, in input order."""
    first_check = checks[0]
    df = tables[first_check.table_name]
    if first_check.parent:
        # Pre-aggregate by key so that a hot key is a single row and can't skew the join.
        key_counts = df.groupBy(first_check.column_name).agg(
            F.count("*").alias("orphans")
        )
        df = key_counts.join(
            tables[first_check.parent].select(first_check.column_name).distinct(),
            first_check.column_name,
            "left_anti",
        )
    results_sql = ", ".join(
        f"struct(STRING({check.actual}) AS actual_value, {check.status} AS status)"
        for check in checks
    )
    return df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )


def quality_summary(results: DataFrame, now: datetime) -> DataFrame:
    """Summarize the last 24 hours of results by category, flagging categories with a failure in the last hour."""
    pass_count = F.expr("count_if(status = 'PASS')")
    is_recent_failure = F.expr("status = 'FAIL'") & since("executed_at", now, hours=1)
    return (
        results.where(since("executed_at", now, hours=24))
        .groupBy("test_category")
        .agg(
            F.count("*").alias("total_tests"),
            pass_count.alias("passed"),
            F.expr("count_if(status = 'FAIL') AS failed"),
            F.expr("count_if(status = 'WARN') AS warnings"),
            rounded_ratio(pass_count * 100, F.count("*"), 1).alias("pass_rate"),
            F.bool_or(is_recent_failure).alias("alert_fired"),
        )
    )


def recent_failures(results: DataFrame, now: datetime) -> DataFrame:
    """Return the checks that failed in the last 24 hours, newest first."""
    failed = results.where("status = 'FAIL'").where(since("executed_at", now, hours=24))
    return failed.orderBy(F.desc("executed_at"), "test_name", "table_name")


def latest_results(results: DataFrame, k: int = 50) -> DataFrame:
    return results.orderBy(F.desc("executed_at"), "test_name", "table_name").limit(k)
