"""Queries return rows in their documented sort order and register their side outputs as named views."""

import pytest

from filmstrata.queries import (
    audience,
    audience_sql,
    catalog,
    catalog_sql,
    ingestion,
    ingestion_sql,
    movies,
    movies_sql,
    operations,
    operations_sql,
    people,
    people_sql,
    quality,
    quality_sql,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    data_folder,
    run_sql,
    settings,
    collect_sorted,
)

# Each entry point's sort columns, with "-" for descending, and its side outputs.
CASES = [
    (audience.rating_distribution, ["rating"], {}),
    (audience.engagement_by_genre, ["-rating_count", "genre"], {}),
    (audience.rated_genres, ["genre"], {}),
    (audience.user_activity, [], {"top_users": (audience_sql.TOP_USERS, ["position"])}),
    (
        audience.ratings_by_year,
        [],
        {"activity_trend": (audience_sql.ACTIVITY_TREND, ["year"])},
    ),
    (
        catalog.catalog_summary,
        [],
        {"catalog_type_counts": (catalog_sql.CATALOG_TYPE_COUNTS, [])},
    ),
    (
        catalog.catalog_added_by_year,
        [],
        {"catalog_growth": (catalog_sql.CATALOG_GROWTH, ["added_year"])},
    ),
    (ingestion.recent_loads, ["-arrived_at", "file_path"], {}),
    (
        ingestion.auto_ingest_feeds,
        [],
        {"load_failure_alert": (ingestion_sql.FEED_FAILURE_ALERT, [])},
    ),
    (movies.genre_options, ["genre"], {}),
    (
        movies.most_popular_by_year,
        [],
        {"year_winners": (movies_sql.YEAR_WINNERS, ["-release_year"])},
    ),
    (movies.genre_leaders, [], {"genre_headlines": (movies_sql.GENRE_HEADLINES, [])}),
    (people.people_performance, [], {"people_counts": (people_sql.PEOPLE_COUNTS, [])}),
    (
        people.actor_director_combos,
        [],
        {"top_pairs": (people_sql.TOP_PAIRS, ["position"])},
    ),
    (operations.data_dictionary, ["table_name", "ordinal_position"], {}),
    (
        operations.sla_status,
        ["-execution_start"],
        {"latest_runs": (operations_sql.LATEST_RUNS, ["-execution_start"])},
    ),
    (
        operations.lineage_metrics,
        ["layer", "target_table"],
        {"layer_totals": (operations_sql.LAYER_TOTALS, [])},
    ),
    (quality.dlq_recent_failures, ["-failure_timestamp"], {}),
    (quality.quality_suite, ["-status", "test_name"], {}),
    (quality.source_health, [], {"null_breakdown": (quality_sql.NULL_BREAKDOWN, [])}),
    (
        quality.quality_summary,
        [],
        {
            "quality_recent_failures": (
                quality_sql.QUALITY_RECENT_FAILURES,
                ["-executed_at"],
            ),
            "quality_latest_results": (
                quality_sql.QUALITY_LATEST_RESULTS,
                ["-executed_at"],
            ),
        },
    ),
]


def assert_sorted(df, sort_columns):
    """Assert that df is ordered by sort_columns, with nulls last in either direction."""
    expected = actual = df.collect()
    for column in reversed(sort_columns):
        name, descending = column.lstrip("-"), column.startswith("-")
        expected = sorted(
            expected,
            key=lambda row: ((row[name] is None) != descending, row[name]),
            reverse=descending,
        )
    assert actual == expected
    assert len(actual) > bool(sort_columns)


@pytest.mark.parametrize(
    ("query", "order", "views"), CASES, ids=[query.__name__ for query, *_ in CASES]
)
def test_sort_order_and_side_outputs(spark, query, order, views):
    session = spark.newSession()
    folder = data_folder("sf0.01")
    with settings(session, LARGE_DATA_SETTINGS):
        assert_sorted(query(session, folder), order)
        for name, (sql, view_order) in views.items():
            expected_columns, _ = run_sql(folder, sql)
            assert_matches_sql(
                session.table(name).select(*expected_columns), folder, sql
            )
            assert_sorted(session.table(name), view_order)


def test_source_lineage_is_sorted_by_layer_and_counts_source_systems(spark):
    assert_sorted(
        operations.source_lineage(spark, data_folder("sf0.001")),
        ["layer", "target_table"],
    )
    assert dict(collect_sorted(spark.table("warehouse_overview")))["data_sources"] == 2


def test_prediction_errors_view_reports_pair_count_and_rmse(spark):
    predictions = audience.predict_ratings(spark, data_folder("sf0.001")).collect()
    squared_errors = [
        (row.predicted_rating - row.actual_rating) ** 2 for row in predictions
    ]
    overall = spark.table("prediction_errors").where("users = 'all'").first()
    assert (overall.pairs, overall.model_rmse) == (
        len(squared_errors),
        pytest.approx((sum(squared_errors) / len(squared_errors)) ** 0.5),
    )
