"""Test helpers for checking that physical plans scale to large tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile
from types import SimpleNamespace
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "collect_list",
    "collect_set",
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Fail on cross or nested loop joins, row-at-a-time Python UDFs, collect aggregates or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan], plan
    first_window_keys = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    assert not [
        key
        for key in first_window_keys
        if " ASC" in key or " DESC" in key or "specifiedwindowframe" in key
    ], plan


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def checking_every_write() -> Iterator[None]:
    """Apply `assert_scalable_plan` to every DataFrame written to Parquet within the block."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's write metrics, set on exit: `shuffled` and `stored` row counts and their combined `bytes`."""
    spark_context = spark._jsc.sc()
    metrics = SimpleNamespace()

    def iter_stages() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    new_stages = list(
        takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    )
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in new_stages)
    metrics.stored = sum(stage.outputRecords() for stage in new_stages)
    metrics.bytes = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in new_stages
    )
    assert metrics.shuffled and metrics.stored
