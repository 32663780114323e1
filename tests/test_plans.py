"""Tests for predicate pushdown, column pruning and the plan scalability check."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmstrata.queries import audience, catalog, incremental, movies, operations
from tests.plan_checks import assert_scalable_plan, get_physical_plan
from tests.support import data_folder, settings


@pytest.fixture
def plan(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: get_physical_plan(query(spark, data_folder("sf0.001")))


def columns_read(plan_text):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


def test_reports_prune_unused_columns(plan):
    assert columns_read(plan(movies.revenue_trend)) == [
        ["budget", "id", "release_date", "revenue", "title"]
    ]
    assert columns_read(plan(catalog.catalog_summary)) == [["type", "title"]]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (movies.top_movies, "EqualTo(titletype,movie)"),
        (movies.top_movies, "GreaterThanOrEqual(numvotes,100)"),
        (audience.user_activity, "GreaterThan(rating_timestamp,0)"),
        (incremental.pending_changes, "GreaterThan(loaded_at,2024-01-25"),
        (operations.usage_today, "GreaterThanOrEqual(execution_start,2024-01-31"),
    ],
)
def test_filters_are_pushed_down(plan, query, pushed):
    assert pushed in plan(query)


def test_unused_distinct_user_count_is_pruned(plan):
    assert not any(
        "user_id" in columns for columns in columns_read(plan(audience.top_rated))
    )


@pytest.mark.parametrize(
    "query", [movies.most_popular_by_year, movies.top_movies, movies.financial_leaders]
)
def test_top_k_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query))


def test_broadcast_joins_respect_threshold(plan, as_if_large):
    broadcast_joins = [
        line
        for line in plan(audience.user_activity).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all("_key" in line for line in broadcast_joins)


def test_plan_check_rejects_global_window_and_cross_join(spark):
    df = spark.read.parquet(f"{data_folder('sf0.001')}/ml_movies.parquet")
    for bad_df in (
        df.withColumn("n", F.row_number().over(Window.orderBy("title"))),
        df.crossJoin(spark.range(2)),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(bad_df)
