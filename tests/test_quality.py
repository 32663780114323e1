"""Tests for data quality checks, column rules and dead-letter queues (DLQs). Invalid rows are synthetic."""

import json
from dataclasses import asdict
from datetime import timedelta

import pytest

from filmstrata.jobs.alerts import check_alerts, fired_alerts
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.publishing import publish
from filmstrata.jobs.quality import (
    check_bronze_tables,
    check_gold_freshness,
    column_registry,
    count_rule_violations,
    results_history,
    run_quality_suite,
)
from filmstrata.plans import dead_letters, monitoring, quality, silver
from filmstrata.plans.column_rules import REGISTRY_SCHEMA, ColumnRule
from filmstrata.queries.operations import data_dictionary
from filmstrata.session import create_small_df
from filmstrata.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    JANUARY,
    NOW,
    data_folder,
    append_to_bronze,
    failing_write,
    make_table_df,
    rating,
    score,
    collect_sorted,
    write_export,
)


def evaluate_check(tables, check):
    return tuple(quality.evaluate_checks(tables, [check]).first())


def make_dead_letter(category, dlq_id, **overrides):
    return {
        "category": category,
        "dlq_id": dlq_id,
        "failure_timestamp": NOW - timedelta(days=2),
        "reprocessed": False,
        **overrides,
    }


@pytest.mark.parametrize(
    ("days", "status"), [(7, "PASS"), (8, "WARN"), (30, "WARN"), (31, "FAIL")]
)
def test_freshness_counts_calendar_days(spark, days, status):
    tags_df = make_table_df(
        spark, "ml_tags", [{"loaded_at": (NOW - timedelta(days=days)).replace(hour=23)}]
    )
    assert evaluate_check({"ml_tags": tags_df}, quality.fresh("ml_tags", NOW)) == (
        str(days),
        status,
    )


@pytest.mark.parametrize(("bad", "status"), [(9, "PASS"), (10, "WARN")])
def test_non_numeric_ids_only_warn(spark, bad, status):
    df = make_table_df(
        spark,
        "movies_metadata",
        [{"id": None}, {"id": " 7.0 "}, *[{"id": "1997-08-20"}] * bad],
    )
    assert evaluate_check(
        {"movies_metadata": df}, quality.numeric_check("movies_metadata", "id")
    ) == (str(bad), status)


@pytest.mark.parametrize(
    ("orphans", "status"), [(0, "PASS"), (99, "WARN"), (100, "FAIL")]
)
def test_foreign_key_check_thresholds(spark, orphans, status):
    tables = {
        "ml_movies": make_table_df(
            spark, "ml_movies", [{"movie_id": 1}, {"movie_id": None}]
        ),
        "ml_ratings": make_table_df(
            spark,
            "ml_ratings",
            [
                {"movie_id": 1},
                *({"movie_id": [None, 2][n % 2]} for n in range(orphans)),
            ],
        ),
    }
    assert evaluate_check(
        tables, quality.foreign_key_check("ml_ratings", "movie_id", "ml_movies", 100)
    ) == (str(orphans), status)


def test_check_error_does_not_affect_other_checks(warehouse):
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 1})
    checks = [
        quality.not_empty_check("ml_movies"),
        quality.not_null_check("ml_movies", "no_such_column"),
    ]
    passed, failed = run_quality_suite(warehouse, NOW, checks=checks).collect()
    assert (passed.status, passed.error_detail, failed.status) == ("PASS", None, "FAIL")
    assert "no_such_column" in failed.error_detail


def test_results_are_retained_for_7_days_with_increasing_ids(warehouse):
    run_times = [NOW - timedelta(days=7, seconds=1), NOW - timedelta(days=7), NOW]
    for now in run_times:
        run_quality_suite(
            warehouse,
            now,
            checks=[quality.fresh("movie_popularity", now, "last_updated")],
        )
    history_df = results_history(warehouse).read()
    assert collect_sorted(history_df, "test_id", "executed_at") == [
        (2, run_times[1]),
        (3, run_times[2]),
    ]
    assert [row.test_id for row in quality.latest_results(history_df).collect()] == [
        3,
        2,
    ]


def test_rules_added_to_the_registry_are_checked(spark, warehouse):
    append_to_bronze(
        warehouse,
        "ml_tags",
        {"tag": "fun", "movie_id": 1},
        {"tag": " ", "movie_id": 2},
        {"tag": None},
    )
    append_to_bronze(warehouse, "ml_movies", {"movie_id": 1}, {"movie_id": 1})
    rules = [
        ColumnRule("ml_tags", "tag", "A tag", "Not blank", "trim(tag) != ''"),
        ColumnRule(
            "ml_tags", "movie_id", "The movie", "Listed", parent_table="ml_movies"
        ),
    ]
    column_registry(warehouse).append(
        create_small_df(spark, map(asdict, rules), REGISTRY_SCHEMA)
    )
    violations_df = count_rule_violations(warehouse)
    assert violations_df.count() == 10
    assert collect_sorted(violations_df.where("table_name = 'ml_tags'")) == [
        ("ml_tags", name, 3, 1, None, 1) for name in ("movie_id", "tag")
    ]


def test_data_dictionary(spark):
    dictionary_df = data_dictionary(spark, data_folder("sf0.001"))
    assert dictionary_df.count() == 78
    ratings_columns_df = dictionary_df.where("table_name = 'ml_ratings'")
    assert collect_sorted(
        ratings_columns_df,
        "ordinal_position",
        "column_name",
        "data_type",
        "is_primary_key",
    ) == [
        (1, "user_id", "bigint", False),
        (2, "movie_id", "bigint", None),
        (3, "rating", "decimal(2,1)", False),
        (4, "rating_timestamp", "bigint", None),
        (5, "loaded_at", "timestamp_ntz", None),
    ]
    assert collect_sorted(
        dictionary_df.where("is_primary_key"), "table_name", "column_name"
    ) == [("movies_metadata", "id"), ("title_basics", "tconst")]
    assert (
        dictionary_df.where(
            "description IS NOT NULL AND business_rule IS NOT NULL"
        ).count()
        == 6
    )
    assert dictionary_df.where("NOT is_nullable").isEmpty()


def test_metadata_splits_into_silver_and_rejects_that_round_trip_through_json(spark):
    rows = generate_edge_case_tables(seed=4)["movies_metadata"]
    raw_df = make_table_df(spark, "movies_metadata", rows)
    rejects = dead_letters.transform_rejects(
        raw_df, make_table_df(spark, "title_basics", [])
    ).collect()
    assert rejects and len(rejects) + silver.movies_metadata(raw_df).count() == len(
        rows
    )
    originals = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert all(
        {**json.loads(reject.rejected_record), "loaded_at": reject.loaded_at}
        in originals
        for reject in rejects
    )


def test_quality_rejects_include_source_record(spark):
    rejects_df = dead_letters.quality_rejects(
        make_table_df(spark, "ml_ratings", [rating(None, 5, 4.0)]),
        make_table_df(spark, "ml_movies", []),
        make_table_df(
            spark,
            "title_ratings",
            [score("tt1", averagerating=0.9), score("tt2", averagerating=None)],
        ),
    )
    assert [
        json.loads(record)
        for _, record in collect_sorted(rejects_df, "source_name", "rejected_record")
    ] == [
        {"movie_id": 5, "rating": 4.0, "rating_timestamp": 1},
        {"tconst": "tt1", "averagerating": 0.9, "numvotes": 1000},
    ]


@pytest.fixture
def queues(spark, tmp_path):
    entries = [
        make_dead_letter("DATA_QUALITY", 40),
        *(make_dead_letter("CDC", n, attempts=n, max_retries=3) for n in (0, 2, 3)),
    ]
    seed = write_export(
        tmp_path / "seed",
        dead_letters=entries,
        ml_ratings=[rating(1, 5, 4.0)] * 2,
        movies_metadata=[{"id": "x"}],
    )
    return Queues(Warehouse(spark, str(tmp_path / "warehouse"), seed))


def test_sweeps_quarantine_each_row_once_with_ids_above_current_max(queues):
    queues.sweep(NOW)
    queues.sweep(NOW + timedelta(hours=1))
    append_to_bronze(queues.warehouse, "ml_ratings", rating(1, 5, 4.0))
    queues.sweep(NOW + timedelta(hours=2))
    new_entries_df = queues.table("DATA_QUALITY").read().where("dlq_id > 40")
    assert collect_sorted(
        new_entries_df, "dlq_id", "failure_timestamp", "reprocessed"
    ) == [
        (41, NOW, False),
        (42, NOW, False),
        (43, NOW + timedelta(hours=2), False),
    ]
    assert collect_sorted(
        queues.table("TRANSFORMATION").read(), "dlq_id", "reason"
    ) == [(1, "non_numeric_id")]
    assert queues.warehouse.bronze()["ml_ratings"].count() == 3


def test_incremental_sweep_skips_older_rows_until_full_sweep(queues):
    append_to_bronze(queues.warehouse, "ml_movies", {"movie_id": 6})
    append_to_bronze(
        queues.warehouse,
        "ml_ratings",
        rating(1, 5, 4.0, loaded_at=NOW),
        rating(1, 6, 4.0, loaded_at=NOW),
    )
    for loaded_since, expected_count in (
        (NOW, 2),
        (NOW - timedelta(days=1), 2),
        (None, 4),
    ):
        queues.sweep(NOW, loaded_since)
        assert queues.table("DATA_QUALITY").read().count() == expected_count


def test_restarted_sweep_is_idempotent(queues):
    with failing_write("dlq/transformation"), pytest.raises(OSError):
        queues.sweep(NOW)
    assert collect_sorted(queues.sweep(NOW), "dlq_category", "total_failures") == [
        ("CDC", 3),
        ("DATA_QUALITY", 3),
        ("INGESTION", 0),
        ("TRANSFORMATION", 1),
    ]
    assert collect_sorted(
        queues.table("CDC").read(), "dlq_id", "attempts", "reprocessed"
    ) == [(0, 1, False), (2, 3, True), (3, 3, False)]


def test_dlq_updates_report_affected_row_count(queues):
    assert (
        queues.retry_merges(NOW).touched,
        queues.mark_reprocessed("ml_ratings", NOW).touched,
    ) == (2, 0)


@pytest.mark.parametrize(("extra", "fired"), [(0, False), (1, True)])
def test_backlog_alert_threshold_applies_per_queue(spark, extra, fired):
    entries = [
        make_dead_letter(category, n)
        for category in dead_letters.CATEGORIES
        for n in range(10)
    ]
    entries += [make_dead_letter("CDC", 10)] * extra
    assert (
        monitoring.dlq_backlog(make_table_df(spark, "dead_letters", entries), NOW)
        .first()
        .fired
        is fired
    )


def test_check_alerts_records_only_fired_alerts(warehouse):
    run_quality_suite(warehouse, NOW, checks=[quality.not_empty_check("ml_movies")])
    assert check_alerts(warehouse, NOW).count() == 6
    assert collect_sorted(fired_alerts(warehouse).read(), "alert") == [
        ("quality_failure",)
    ]


def test_credit_totals_are_exact_and_tolerate_extreme_values(spark):
    credits_by_pool = {
        "pool_main": [0.1] * 20,
        "absurd": [1e30, 1.0],
        "overflowing": [9e19] * 2,
        "unmetered": [None],
    }
    runs_df = make_table_df(
        spark,
        "execution_log",
        (
            {"warehouse_name": pool, "credits_used": credits, "execution_start": NOW}
            for pool in credits_by_pool
            for credits in credits_by_pool[pool]
        ),
    )
    totals = dict(collect_sorted(monitoring.usage_today(runs_df, NOW)))
    assert totals == {
        "pool_main": 2.0,
        "absurd": 1e30,
        "overflowing": 1.8e20,
        "unmetered": None,
    }
    assert not monitoring.usage_spike(runs_df, NOW).first().fired


def test_gold_freshness_applies_thresholds_and_expires_old_results(warehouse):
    append_to_bronze(warehouse, "show_catalog", {"title": "Alpha", "country": "Peru"})
    publish(warehouse, ["dim_countries"], NOW)
    for days, status in [(7, "PASS"), (8, "WARN"), (30, "WARN"), (31, "FAIL")]:
        assert collect_sorted(
            check_gold_freshness(
                warehouse, NOW + timedelta(days), ["dim_countries", "dim_date"]
            )
        ) == [
            ("dim_countries", 1, NOW, days, status),
            ("dim_date", 0, None, None, "FAIL"),
        ]
    history_df = results_history(warehouse).read().where("table_name = 'dim_countries'")
    assert collect_sorted(history_df, "test_category", "actual_value", "status") == [
        ("FRESHNESS", "30", "WARN"),
        ("FRESHNESS", "31", "FAIL"),
    ]
    assert warehouse.table("gold", "dim_countries").version() == 1


def test_table_checks_replace_only_their_own_results(warehouse):
    append_to_bronze(warehouse, "keywords", {"id": 1, "loaded_at": JANUARY})
    check_gold_freshness(warehouse, NOW)
    for _ in range(2):
        results_df = check_bronze_tables(warehouse, NOW)
    assert collect_sorted(results_df.where("row_count > 0")) == [
        ("keywords", 1, JANUARY, 21, "PASS", "WARN")
    ]
    assert collect_sorted(
        results_history(warehouse).read().groupBy("test_category").count()
    ) == [
        ("COMPLETENESS", 21),
        ("FRESHNESS", 21 + 9),
    ]


def test_orphan_rating_is_resolved_once_when_movie_arrives_and_keeps_dlq_id(warehouse):
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(1, 7, 4.0),
        rating(1, 7, 4.0),
        rating(1, 8, 4.0),
        rating(1, None, 4.0),
    )
    append_to_bronze(warehouse, "title_ratings", score("7", averagerating=0.0))
    assert Queues(warehouse).resolve_quality_rejects(JANUARY).touched == 0
    append_to_bronze(
        warehouse,
        "ml_movies",
        {"movie_id": 7},
        {"movie_id": 7},
        {"movie_id": 0},
        {"movie_id": None},
    )
    assert Queues(warehouse).resolve_quality_rejects(NOW).touched == 2
    entries_df, resolved_count = Queues(warehouse).resolve_quality_rejects(
        NOW + timedelta(hours=1)
    )
    assert resolved_count == 0
    assert collect_sorted(
        entries_df, "dlq_id", "bad_value", "failure_timestamp", "reprocessed_at"
    ) == [
        (1, "7", JANUARY, NOW),
        (2, "7", JANUARY, NOW),
        (3, "8", JANUARY, None),
        (4, None, JANUARY, None),
        (5, "0.0", JANUARY, None),
    ]
