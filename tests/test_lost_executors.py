"""Jobs tolerate executor loss because they do not depend on executor-local state."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from filmstrata.queries import (
    ingestion,
    ingestion_sql,
    operations,
    operations_sql,
    people,
    people_sql,
    star,
    star_sql,
)
from tests.support import assert_matches_sql, data_folder


def lose_executor_state(spark):
    """Simulate the loss of every executor by dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            ingestion.ingest_rating_files,
            ingestion_sql.INGEST_RATING_FILES,
            id="parsed_records",
        ),
        pytest.param(star.dim_movies, star_sql.DIM_MOVIES, id="numbered_ranges"),
        pytest.param(
            people.collaboration_groups,
            people_sql.COLLABORATION_GROUPS,
            id="components",
        ),
        pytest.param(
            operations.task_dependents, operations_sql.TASK_DEPENDENTS, id="search"
        ),
    ],
)
def test_recovers_from_executor_loss_before_and_after_each_write(
    spark, monkeypatch, query, sql
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        lose_executor_state(spark)
        original_write(writer, path)
        lose_executor_state(spark)

    monkeypatch.setattr("filmstrata.concurrency.THREADS", 1)
    folder = data_folder("sf0.01")
    with mock.patch.object(DataFrameWriter, "parquet", write_with_executor_loss):
        assert_matches_sql(query(spark, folder), folder, sql)
