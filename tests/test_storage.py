"""Tests for table storage, leases and scratch space."""

import os
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from filmstrata.concurrency import run_in_parallel
from filmstrata.sources.filesystem import (
    LEASE_SECONDS,
    LeaseHeld,
    LeaseLostError,
    lease,
)
from filmstrata.sources.scratch import materialize, scratch_scope
from filmstrata.sources.tables import MAX_LIVE_BATCHES
from filmstrata.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "numbers", "n int")


def numbers(spark, *values):
    return make_df(spark, "n int", zip(values))


def test_appends_accumulate_until_table_is_replaced(spark, table):
    assert collect_sorted(table.read()) == []
    table.append(numbers(spark, 1))
    table.append(numbers(spark, 1, 2))
    assert collect_sorted(table.read()) == [(1,), (1,), (2,)]
    table.replace(numbers(spark, 3), "fresh")
    table.append(numbers(spark, 4))
    assert collect_sorted(table.read()) == [(3,), (4,)]
    assert collect_sorted(table.read(before="fresh")) == [(1,), (1,), (2,)]


def test_initial_rows_are_treated_as_first_batch(spark, warehouse):
    table = warehouse.table("ops", "numbers", "n int", initial=numbers(spark, 1))
    table.append(numbers(spark, 2))
    table.rewrite(lambda df: df.selectExpr("n * 10 AS n"))
    assert collect_sorted(table.read()) == [(10,), (20,)]


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, warehouse):
    table = warehouse.table("silver", "keyed", "k int, v int", keys=["k"])
    table.replace(make_df(spark, "k int, v int", [(1, 0), (2, 0)]))
    for value in (*range(MAX_LIVE_BATCHES, 0, -1), None):
        table.append(make_df(spark, "k int, v int", [(2, value), (3, value)]))
    assert collect_sorted(table.read()) == [(1, 0), (2, None), (3, None)]
    pre_compaction_folders = table.live_folders()
    table.compact()
    assert collect_sorted(table.read()) == [(1, 0), (2, None), (3, None)]
    assert (len(table.live_folders()), table.superseded_folders()) == (
        1,
        pre_compaction_folders,
    )


def test_append_is_idempotent_per_label(spark, table):
    table.append(numbers(spark, 1), "first")
    assert collect_sorted(table.append(numbers(spark, 2), "first")) == [(1,)]
    assert collect_sorted(table.read()) == [(1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(numbers(spark, 1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "INT(IF(id = 99, raise_error('no'), id)) AS n"
            ),
            "next",
        )
    assert collect_sorted(table.read()) == [(1,)]
    assert collect_sorted(table.replace(numbers(spark, 2), "next")) == [(2,)]


def test_concurrent_rewrites_do_not_lose_updates(spark, warehouse, table):
    table.replace(numbers(spark, 0))
    writers = [warehouse.table("silver", "numbers", "n int") for _ in range(4)]
    run_in_parallel(
        spark,
        [
            partial(writer.rewrite, lambda df: df.selectExpr("n + 1 AS n"))
            for writer in writers
        ],
    )
    assert collect_sorted(table.read()) == [(4,)]


def test_missing_seed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "no such export"))


def test_lease_is_exclusive_until_released(spark, tmp_path):
    with lease(spark, str(tmp_path)), pytest.raises(LeaseHeld), lease(
        spark, str(tmp_path)
    ):
        pass
    with lease(spark, str(tmp_path)):
        pass


def test_stale_lease_expires_and_its_marker_is_preserved(spark, tmp_path):
    stale_marker = tmp_path / "holder-crashed"
    stale_marker.mkdir()
    expired_mtime = time.time() - LEASE_SECONDS - 5
    os.utime(stale_marker, (expired_mtime, expired_mtime))
    with lease(spark, str(tmp_path)):
        pass
    assert list(tmp_path.iterdir()) == [stale_marker]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_in_parallel(spark, [lambda: materialize(spark.range(3))])
    assert not any(
        os.path.exists(urlparse(file).path) for file in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 3


def test_writer_with_expired_lease_cannot_overwrite_newer_write(spark, warehouse):
    stale_writer, new_writer = (
        warehouse.table("ops", "counter", "n int") for _ in range(2)
    )
    with stale_writer.exclusive():
        (marker,) = Path(stale_writer.path, "_writers").iterdir()
        os.utime(marker, (time.time() - LEASE_SECONDS - 5,) * 2)
        new_writer.replace(make_df(spark, "n int", [(2,)]))
        with pytest.raises(LeaseLostError):
            stale_writer.replace(make_df(spark, "n int", [(1,)]))
    assert collect_sorted(stale_writer.read()) == [(2,)]
