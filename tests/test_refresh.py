"""Tests for the scheduled refresh: skipping unchanged targets, run logging and failure recovery."""

from datetime import timedelta
from unittest import mock

import pytest

from filmstrata.jobs.end_to_end import files_to_gold
from filmstrata.jobs.logs import RunLog, error_log, load_history, merge_audit
from filmstrata.jobs.quality import results_history
from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.runs import StepsFailedError
from filmstrata.jobs.targets import TARGETS
from filmstrata.plans.monitoring import task_dependents
from filmstrata.sources.exports import LazyTables
from filmstrata.sources.filesystem import LeaseHeld
from filmstrata.sources.warehouse import Warehouse
from tests.support import (
    JANUARY,
    NOW,
    append_to_bronze,
    failing_write,
    make_table_df,
    movie,
    rating,
    score,
    staged,
    collect_sorted,
)

LATER = NOW + timedelta(minutes=5)
METADATA = {
    "id": "7",
    "title": "Alpha",
    "imdb_id": "tt1",
    "budget": "100",
    "revenue": "300",
    "release_date": "2000-01-05",
    "genres": "[{'id': 1, 'name': 'Drama'}]",
}


@pytest.fixture
def stocked(warehouse):
    append_to_bronze(warehouse, "title_basics", movie("tt1", primarytitle="Alpha"))
    append_to_bronze(warehouse, "title_ratings", score("tt1"))
    append_to_bronze(warehouse, "movies_metadata", METADATA)
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 1, "title": "Alpha"})
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 4.0, loaded_at=JANUARY))
    return warehouse


def names_with_status(outcomes, status):
    return {name for name, outcome in outcomes.items() if outcome.status == status}


def stored(warehouse, target, *columns):
    return collect_sorted(TARGETS[target].stored(warehouse).read(), *columns)


def test_refreshes_only_targets_downstream_of_new_rows(stocked):
    assert names_with_status(refresh(stocked, NOW), "SUCCESS") == {*TARGETS, "checks"}
    assert names_with_status(refresh(stocked, LATER), "SUCCESS") == set()
    assert results_history(stocked).read().count() == 28
    append_to_bronze(stocked, "ml_ratings", rating(2, 1, 3.0))
    assert names_with_status(refresh(stocked, LATER), "SUCCESS") == {
        "rating_stats",
        "movie_popularity",
        "checks",
    }
    assert stored(
        stocked, "movie_popularity", "movielens_avg_rating", "last_updated"
    ) == [(3.5, LATER)]
    assert stored(stocked, "genre_financials", "genre", "avg_roi", "last_updated") == [
        ("Drama", 200.0, NOW)
    ]


def test_noop_refresh_triggers_no_count_actions(spark, stocked):
    refresh(stocked, NOW, check_quality=False)
    with mock.patch.object(
        type(spark.range(1)), "count", side_effect=AssertionError("rows were counted")
    ):
        outcomes = refresh(stocked, LATER)
    actual = {
        name: (outcome.status, outcome.counts.rows_after)
        for name, outcome in outcomes.items()
    }
    assert actual == dict.fromkeys(TARGETS, ("SKIPPED", 1))


def test_detects_rows_appended_to_seed(spark, tmp_path):
    for movie_id in (7, 8):
        batch_df = make_table_df(
            spark, "movies_metadata", [{**METADATA, "id": str(movie_id)}]
        )
        batch_df.write.mode("append").parquet(
            f"{tmp_path}/seed/movies_metadata.parquet"
        )
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse", f"{tmp_path}/seed")
        refresh(warehouse, NOW, targets=["movies_metadata"])
    assert stored(warehouse, "movies_metadata", "movie_id") == [(7,), (8,)]


def test_run_logs_steps_and_closes_only_its_own_log_entry(stocked):
    run_log = RunLog(stocked)
    other_execution_id = run_log.open("refresh", NOW - timedelta(minutes=5))
    refresh(stocked, NOW, targets=["genre_financials"], check_quality=False)
    log_df = run_log.read()
    assert collect_sorted(log_df.where("status = 'RUNNING'"), "execution_id") == [
        (other_execution_id,)
    ]
    assert log_df.select("execution_id").distinct().count() == 5
    assert collect_sorted(
        log_df.where("status = 'SUCCESS' AND duration_seconds >= 0"),
        "task_name",
        "rows_inserted",
    ) == [
        ("refresh", None),
        ("refresh.financial_performance", 1),
        ("refresh.genre_financials", 1),
        ("refresh.movies_metadata", 1),
    ]
    assert collect_sorted(task_dependents(log_df), "depth", "task_name") == list(
        enumerate(
            [
                "refresh",
                "refresh.movies_metadata",
                "refresh.financial_performance",
                "refresh.genre_financials",
            ]
        )
    )


def test_concurrent_run_is_rejected(stocked):
    loaded_tables = []

    def load_table_and_attempt_concurrent_run(name):
        with pytest.raises(LeaseHeld):
            refresh(stocked, LATER)
        loaded_tables.append(name)
        return stocked.bronze()[name]

    refresh(
        stocked,
        NOW,
        LazyTables(load_table_and_attempt_concurrent_run),
        targets=["movies_metadata"],
    )
    assert loaded_tables == ["movies_metadata"]


def test_failed_step_blocks_only_dependents_and_next_run_recovers(stocked):
    with failing_write("gold/financial_performance"), pytest.raises(StepsFailedError):
        refresh(stocked, NOW, check_quality=False)
    statuses = dict(collect_sorted(RunLog(stocked).read(), "task_name", "status"))
    assert statuses["refresh"] == statuses["refresh.financial_performance"] == "FAILED"
    assert (
        statuses["refresh.genre_financials"],
        statuses["refresh.movie_popularity"],
    ) == ("SKIPPED", "SUCCESS")
    assert collect_sorted(
        error_log(stocked).read(), "error_id", "task_name", "error_code", "resolved"
    ) == [(1, "refresh.financial_performance", "OSError", False)]
    refresh(stocked, LATER, check_quality=False)
    assert stored(stocked, "genre_financials", "genre", "total_revenue") == [
        ("Drama", 300)
    ]


def test_error_outside_steps_is_logged(stocked):
    with pytest.raises(KeyError):
        refresh(stocked, NOW, bronze={})
    assert collect_sorted(RunLog(stocked).read(), "task_name", "status") == [
        ("refresh", "FAILED")
    ]
    assert collect_sorted(error_log(stocked).read(), "task_name", "error_code") == [
        ("refresh", "KeyError")
    ]


@pytest.mark.parametrize("broken", ["gold/genre_financials", "ops/merge_audit"])
def test_restarted_run_reports_original_merge_counts(stocked, broken):
    with failing_write(broken), pytest.raises((StepsFailedError, OSError)):
        refresh(stocked, NOW)
    refresh(stocked, NOW)
    audit_rows = collect_sorted(
        merge_audit(stocked).read(),
        "status",
        "rows_before",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
    )
    assert audit_rows == [("SUCCESS", 0, 1, 0, 0)] * len(TARGETS)
    assert results_history(stocked).read().count() == 28


def test_restarted_run_reuses_its_open_log_entry(stocked):
    execution_id = RunLog(stocked).open("refresh", NOW)
    refresh(stocked, NOW, targets=["imdb_movies"])
    orchestrator_runs_df = RunLog(stocked).read().where("task_type = 'ORCHESTRATOR'")
    assert collect_sorted(orchestrator_runs_df, "execution_id", "status") == [
        (execution_id, "SUCCESS")
    ]


def test_forced_refresh_is_idempotent(stocked):
    refresh(stocked, NOW, force=True, check_quality=False)
    before = {target: stored(stocked, target) for target in TARGETS}
    refresh(stocked, NOW, force=True, check_quality=False)
    assert {target: stored(stocked, target) for target in TARGETS} == before


def test_files_to_gold_loads_each_file_once(spark, stocked):
    files = staged(
        spark,
        {
            "ml_upload/ratings/1.csv": "h\n2,1,2.0,9\nx\n",
            "titles/1/title.ratings.tsv.gz": "h\ntt1\t\\N\t500",
        },
    )
    for now in (NOW, LATER):
        files_to_gold(stocked, files, now)
        assert stored(
            stocked,
            "movie_popularity",
            "imdb_rating",
            "numvotes",
            "movielens_rating_count",
        ) == [(None, 500, 2)]
    assert load_history(stocked).read().count() == 2
    assert collect_sorted(
        RunLog(stocked).read().where("task_name = 'load_files.bronze'"), "rows_inserted"
    ) == [(0,), (2,)]
