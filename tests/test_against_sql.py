"""Parity tests: every entry point with a reference SQL query must return the same rows as that query."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from filmstrata.queries import (
    ingestion,
    ingestion_sql,
    operations,
    operations_sql,
    quality,
    quality_sql,
)
from tests.odd_rows import generate_edge_case_tables
from tests.plan_checks import assert_scalable_plan, checking_every_write
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    data_folder,
    write_export,
)

QUERY_MODULES = (
    "ingestion",
    "silver",
    "incremental",
    "star",
    "movies",
    "catalog",
    "audience",
    "people",
    "quality",
    "operations",
)

# Entry points with columns that the reference SQL cannot compute. Other tests cover those columns.
PARTIAL_PARITY_CASES = [
    (
        ingestion.capture_load_errors,
        ingestion_sql.FIRST_LOAD_ERRORS,
        ("error_code", "error_message"),
    ),
    (
        quality.quality_suite,
        quality_sql.CHECK_RESULTS,
        ("expected_value", "error_detail"),
    ),
    (
        quality.quarantine_transform_rejects,
        quality_sql.TRANSFORM_REJECTS,
        ("rejected_record",),
    ),
    (
        quality.quarantine_quality_rejects,
        quality_sql.QUALITY_REJECTS,
        ("rejected_record",),
    ),
    (
        operations.lineage_metrics,
        operations_sql.LINEAGE_ROW_COUNTS,
        ("table_size_bytes", "last_modified"),
    ),
    (
        operations.source_lineage,
        operations_sql.SOURCE_ROW_COUNTS,
        ("table_size_bytes", "last_modified"),
    ),
    (
        operations.table_stats,
        operations_sql.TABLE_ROW_COUNTS,
        ("table_size_bytes", "last_modified"),
    ),
]


def discover_full_parity_cases():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"filmstrata.queries.{module_name}")
        sql_module = importlib.import_module(f"filmstrata.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if (
                query.__module__ == query_module.__name__
                and name[0] != "_"
                and hasattr(sql_module, name.upper())
            ):
                yield query, getattr(sql_module, name.upper()), ()


CASES = {
    query.__name__: (query, sql, ignored_columns)
    for query, sql, ignored_columns in (
        *discover_full_parity_cases(),
        *PARTIAL_PARITY_CASES,
    )
}

# The edge-case dataset also runs with large-data query plans and a session time zone far from UTC.
SESSION_SETTINGS = {
    "sample": {},
    "odd": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Pacific/Chatham"},
    "empty": {},
}


def compare(session, folder, query, sql, ignored_columns):
    result_df = query(session, folder).drop(*ignored_columns)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, folder, sql)


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield futures for the selected parity checks, which run concurrently because each leaves most cores idle."""
    folders = {
        "sample": data_folder("sf0.01"),
        "odd": write_export(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }
    sessions = {dataset: spark.newSession() for dataset in SESSION_SETTINGS}
    for dataset, overrides in SESSION_SETTINGS.items():
        for key, value in overrides.items():
            sessions[dataset].conf.set(key, value)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with checking_every_write(), ThreadPoolExecutor(5) as pool:
        yield {
            (dataset, name): pool.submit(
                compare, sessions[dataset], folders[dataset], *CASES[name]
            )
            for dataset, name in (
                (params["data"], params["name"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_SETTINGS)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_and_has_scalable_plan(comparisons, data, name):
    comparisons[data, name].result()
