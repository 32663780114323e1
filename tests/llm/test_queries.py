"""The corpus reports against their SQL, and what their plans may hold."""

import re
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from filmstrata.llm import queries, queries_sql
from tests.plan_checks import get_physical_plan
from tests.support import data_folder, sort_rows, collect_sorted
from tests.test_lost_executors import lose_executor_state

SQL_PARITY_CASES = [
    (queries.url_verdicts, queries_sql.URL_VERDICTS),
    (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
]
JVM_ONLY_QUERIES = [queries.secret_findings, queries.source_mix]
MATERIALIZING_QUERIES = [
    queries.repeated_bytes,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.source_mix,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_PARITY_CASES,
    ids=[query.__name__ for query, _ in SQL_PARITY_CASES],
)
def test_rows_match_the_statement(spark, query, sql):
    folder = data_folder("sf0.01")
    result = query(spark, folder)
    with duckdb.connect() as database:
        for name in ("documents", "pages", "benchmark"):
            database.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = database.sql(sql)
        assert result.columns == expected.columns
        assert collect_sorted(result) == sort_rows(expected.fetchall())


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_no_step_runs_python_or_a_cross_join(spark, query):
    write, plans = DataFrameWriter.parquet, []

    def recorded_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", recorded_write):
        plans.append(get_physical_plan(query(spark, data_folder("sf0.001"))))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query", MATERIALIZING_QUERIES, ids=lambda query: query.__name__
)
def test_results_survive_losing_the_executors_around_every_write(spark, query):
    write = DataFrameWriter.parquet

    def write_between_losses(writer, path):
        lose_executor_state(spark)
        write(writer, path)
        lose_executor_state(spark)

    undisturbed = collect_sorted(query(spark, data_folder("sf0.001")))
    with mock.patch.object(DataFrameWriter, "parquet", write_between_losses):
        assert collect_sorted(query(spark, data_folder("sf0.001"))) == undisturbed
