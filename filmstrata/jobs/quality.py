"""Run data quality checks, and maintain their result history and the column registry."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.times import at, since
from filmstrata.jobs.logs import Entry, next_id, assign_entry_ids
from filmstrata.jobs.publishing import read_current_rows
from filmstrata.jobs.targets import TARGETS
from filmstrata.operators.mutations import delete_where
from filmstrata.plans.column_rules import (
    REGISTRY_SCHEMA,
    STANDARD_RULES,
    ColumnRule,
    rule_violations,
)
from filmstrata.plans.datasets import STAR
from filmstrata.plans.quality import (
    QualityCheck,
    bronze_checks,
    group_checks_by_scan,
    evaluate_checks,
    fresh,
    with_health_status,
    not_empty_check,
)
from filmstrata.session import create_small_df
from filmstrata.sources.exports import LazyTables
from filmstrata.sources.routing import ROUTES
from filmstrata.sources.schemas import BRONZE_FIELDS, CORE_BRONZE_TABLES
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 7
TEST_RESULTS_SCHEMA = (
    "test_id bigint, test_name string, test_category string, table_name string, column_name string, "
    "expected_value string, actual_value string, status string, error_detail string, executed_at timestamp_ntz"
)
_TABLE_SIZES_SCHEMA = "table_name string, row_count bigint, last_changed timestamp_ntz"

# Dimension tables and gold refresh targets. Marts and fact tables can be checked by passing their names.
GOLD_TABLES = sorted(
    {name for name in STAR if name.startswith("dim_")}
    | {name for name in TARGETS if TARGETS[name].layer == "gold"}
)


def results_history(warehouse: Warehouse) -> Table:
    return warehouse.table("quality", "test_results", TEST_RESULTS_SCHEMA)


def checked_tables(warehouse: Warehouse) -> LazyTables:
    """Return the bronze and keyed tables that checks and rules can reference. Bronze names take precedence."""
    bronze = warehouse.bronze()
    return LazyTables(
        lambda name: (
            bronze[name]
            if name in BRONZE_FIELDS
            else TARGETS[name].stored(warehouse).read()
        )
    )


def all_checks(now: datetime) -> list[QualityCheck]:
    """Return the standard suite, extended to all file-loaded bronze tables and the freshness of keyed gold tables."""
    other_bronze = sorted({route.table for route in ROUTES} - set(CORE_BRONZE_TABLES))
    keyed_gold = [
        name
        for name, target in TARGETS.items()
        if target.layer == "gold" and target.keys
    ]
    return [
        *bronze_checks(now),
        *(
            check
            for table in other_bronze
            for check in (not_empty_check(table), fresh(table, now))
        ),
        *(fresh(table, now, "last_updated") for table in keyed_gold),
    ]


def run_quality_suite(
    warehouse: Warehouse,
    now: datetime,
    tables: Mapping[str, DataFrame] | None = None,
    checks: Iterable[QualityCheck] | None = None,
) -> DataFrame:
    """Run the checks, record the results and return them sorted by status (descending) and name.

    A check that cannot be evaluated fails without stopping the others. Results are retained for a week, and
    rerunning with the same `now` replaces that run's results.
    """
    tables = checked_tables(warehouse) if tables is None else tables
    groups = group_checks_by_scan(bronze_checks(now) if checks is None else checks)
    group_results = run_in_parallel(
        warehouse.spark, (partial(_evaluate_checks, tables, group) for group in groups)
    )
    results_df = _record(
        warehouse, now, [result for group in group_results for result in group]
    )
    return results_df.orderBy(F.desc("status"), "test_name", "table_name")


def check_bronze_tables(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Check that every bronze table, even if never loaded, is non-empty and fresh. Record both results."""

    def get_table_stats(name: str) -> tuple[int, datetime | None]:
        return warehouse.bronze()[name].agg(F.count("*"), F.max("loaded_at")).first()

    health_df = _grade_tables(warehouse, now, BRONZE_FIELDS, get_table_stats)
    rows = health_df.collect()
    completeness_results = [
        _result_entry(
            not_empty_check(row.table_name), str(row.row_count), row.completeness_status
        )
        for row in rows
    ]
    _record(
        warehouse,
        now,
        [*completeness_results, *(_freshness_entry(row, now) for row in rows)],
    )
    return health_df


def check_gold_freshness(
    warehouse: Warehouse, now: datetime, tables: Iterable[str] = GOLD_TABLES
) -> DataFrame:
    """Check and record gold table freshness in days since the last write. A table that was never written fails.

    The star schema and the refresh each write a `dim_movies` table; the more recently written one is checked.
    """

    def get_table_stats(name: str) -> tuple[int, datetime | None]:
        candidates = {name, TARGETS[name].table} if name in TARGETS else {name}
        write_times = {
            table: written_at
            for table in candidates
            if (written_at := warehouse.table("gold", table).written_at())
        }
        if not write_times:
            return 0, None
        latest_table = max(sorted(write_times, reverse=True), key=write_times.get)
        return (
            read_current_rows(warehouse, "gold", latest_table).count(),
            write_times[latest_table],
        )

    health_df = _grade_tables(warehouse, now, tables, get_table_stats)
    _record(warehouse, now, [_freshness_entry(row, now) for row in health_df.collect()])
    return health_df.drop("completeness_status")


def _grade_tables(
    warehouse: Warehouse,
    now: datetime,
    names: Iterable[str],
    get_table_stats: Callable[[str], tuple[int, datetime | None]],
) -> DataFrame:
    def build_stats_entry(name: str) -> Entry:
        try:
            row_count, last_changed = get_table_stats(name)
        except Exception:
            log.exception("could not read %s", name)
            row_count = last_changed = None
        return {
            "table_name": name,
            "row_count": row_count,
            "last_changed": last_changed,
        }

    stats = run_in_parallel(
        warehouse.spark, (partial(build_stats_entry, name) for name in names)
    )
    return with_health_status(
        create_small_df(warehouse.spark, stats, _TABLE_SIZES_SCHEMA), now
    )


def _freshness_entry(health_row: Row, now: datetime) -> Entry:
    age_days = None if health_row.age_days is None else str(health_row.age_days)
    return _result_entry(
        fresh(health_row.table_name, now), age_days, health_row.freshness_status
    )


def _record(warehouse: Warehouse, now: datetime, results: Sequence[Entry]) -> DataFrame:
    """Upsert results into the history by check and execution time, and delete rows past the retention period."""
    key_columns = ("test_name", "table_name", "column_name")
    check_keys = [
        "/".join(filter(None, map(result.get, key_columns))) for result in results
    ]
    is_current_run = (F.col("executed_at") == at(now)) & F.concat_ws(
        "/", *key_columns
    ).isin(check_keys)

    def upsert_results(history_df: DataFrame) -> DataFrame:
        retained_df = delete_where(
            history_df, is_current_run | ~since("executed_at", now, days=RETENTION_DAYS)
        )
        new_entries = assign_entry_ids(
            [{**result, "executed_at": now} for result in results],
            "test_id",
            next_id(history_df, "test_id"),
        )
        return retained_df.unionByName(
            create_small_df(warehouse.spark, new_entries, TEST_RESULTS_SCHEMA)
        ).hint("rebalance")

    return results_history(warehouse).rewrite(upsert_results).where(is_current_run)


def _evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[QualityCheck]
) -> list[Entry]:
    try:
        rows = evaluate_checks(tables, checks).collect()
    except Exception as error:
        if len(checks) > 1:
            return [
                result
                for check in checks
                for result in _evaluate_checks(tables, [check])
            ]
        log.exception(
            "could not evaluate %s on %s", checks[0].test_name, checks[0].table_name
        )
        return [
            {
                **asdict(checks[0]),
                "status": "FAIL",
                "error_detail": f"not evaluated: {error}",
            }
        ]
    return [
        _result_entry(check, row.actual_value, row.status)
        for check, row in zip(checks, rows, strict=True)
    ]


def _result_entry(check: QualityCheck, actual: str | None, status: str) -> Entry:
    detail = (
        None
        if status == "PASS"
        else f"wanted {check.expected_value}, found {actual or 'no value'}"
    )
    return {
        **asdict(check),
        "actual_value": actual,
        "status": status,
        "error_detail": detail,
    }


def column_registry(warehouse: Warehouse) -> Table:
    """Return the column registry table, seeded with the standard rules. Append to it to register more rules."""
    registry = warehouse.table("metadata", "column_registry", REGISTRY_SCHEMA)
    registry.append(
        create_small_df(
            warehouse.spark, map(asdict, STANDARD_RULES), REGISTRY_SCHEMA
        ).coalesce(1),
        "standard",
    )
    return registry


def count_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Count the violations of every rule in the stored registry."""
    rules = [
        ColumnRule(**row.asDict())
        for row in column_registry(warehouse).read().collect()
    ]
    return rule_violations(checked_tables(warehouse), rules)
