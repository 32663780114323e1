"""Tests for change data capture (CDC) into keyed tables under varying batching, arrival order and failures."""

import random
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.end_to_end import files_to_rating_stats
from filmstrata.jobs.logs import merge_audit
from filmstrata.jobs.polling import pending_rows, poll_captures, poll_log
from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.targets import TARGETS, drop_merge_metadata
from filmstrata.queries import incremental_sql
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming.capture import (
    ExactRatingCapture,
    MetadataCapture,
    MovieCapture,
    RatingCapture,
)
from filmstrata.streaming.safe_merge import merge_deliveries, start_safe_merge
from tests.odd_rows import generate_edge_case_tables
from tests.plan_checks import counting_rows
from tests.support import (
    DECEMBER,
    JANUARY,
    LATE_JANUARY,
    NOW,
    assert_matches_sql,
    append_to_bronze,
    failing_write,
    movie,
    rating,
    score,
    staged,
    collect_sorted,
    write_export,
)

STATS_COLUMNS = ("movie_id", "avg_rating", "rating_count", "unique_users")
LISTING = {"movie_id": 1, "title": "Alpha"}


@pytest.mark.parametrize(
    ("capture", "sql"),
    [
        pytest.param(MovieCapture, incremental_sql.CDC_IMDB_MOVIES, id="movies"),
        pytest.param(
            MetadataCapture, incremental_sql.CDC_MOVIES_METADATA, id="metadata"
        ),
        pytest.param(RatingCapture, incremental_sql.CDC_RATING_STATS, id="ratings"),
        pytest.param(
            ExactRatingCapture,
            incremental_sql.FILES_TO_RATING_STATS,
            id="exact_ratings",
        ),
    ],
)
def test_cdc_is_independent_of_batching_and_order(
    spark, warehouse, tmp_path, capture, sql
):
    feeds = {feed: generate_edge_case_tables(seed=2)[feed] for feed in capture.feeds}
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    for batch_index in range(3):
        for feed, rows in feeds.items():
            append_to_bronze(warehouse, feed, *rows[batch_index::3])
        target_df = capture(warehouse).catch_up()
    assert_matches_sql(
        drop_merge_metadata(target_df), write_export(tmp_path / "export", **feeds), sql
    )


def test_rating_cdc_handles_complete_deliveries_out_of_order(
    spark, warehouse, tmp_path
):
    ratings, movies = (
        generate_edge_case_tables(seed=3)[feed] for feed in RatingCapture.feeds
    )
    append_to_bronze(
        warehouse,
        "ml_ratings",
        *(row for row in ratings if row["loaded_at"] >= JANUARY),
    )
    assert RatingCapture(warehouse).catch_up().isEmpty()
    append_to_bronze(warehouse, "ml_movies", *movies)
    RatingCapture(warehouse).catch_up()
    append_to_bronze(
        warehouse, "ml_ratings", *(row for row in ratings if row["loaded_at"] < JANUARY)
    )
    export_dir = write_export(tmp_path / "export", ml_ratings=ratings, ml_movies=movies)
    assert_matches_sql(
        drop_merge_metadata(RatingCapture(warehouse).catch_up()),
        export_dir,
        incremental_sql.CDC_RATING_STATS,
    )


def test_join_sides_arrive_in_any_order_and_only_upserted_rows_get_new_timestamp(
    warehouse,
):
    append_to_bronze(warehouse, "title_basics", movie("tt1"), movie("tt2"))
    append_to_bronze(warehouse, "title_ratings", score("tt2"), score("tt3"))
    assert collect_sorted(
        MovieCapture(warehouse, lambda: JANUARY).catch_up(), "tconst"
    ) == [("tt2",)]
    append_to_bronze(warehouse, "title_ratings", score("tt1"))
    append_to_bronze(
        warehouse,
        "title_basics",
        movie("tt3"),
        movie("tt2", titletype="short", loaded_at=JANUARY),
    )
    MovieCapture(warehouse, lambda: LATE_JANUARY).catch_up()
    append_to_bronze(
        warehouse, "title_ratings", score("tt1", numvotes=100, loaded_at=JANUARY)
    )
    assert collect_sorted(
        MovieCapture(warehouse, lambda: NOW).catch_up(),
        "tconst",
        "numvotes",
        "last_updated",
    ) == [
        ("tt1", 100, NOW),
        ("tt2", 1000, JANUARY),
        ("tt3", 1000, LATE_JANUARY),
    ]
    assert collect_sorted(
        merge_audit(warehouse).read(),
        "run_time",
        "rows_inserted",
        "rows_updated",
        "rows_after",
    ) == [
        (JANUARY, 1, 0, 1),
        (LATE_JANUARY, 2, 0, 3),
        (NOW, 0, 1, 3),
    ]


def test_small_batch_writes_only_changed_keys_and_compaction_preserves_totals(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("filmstrata.sources.tables.MAX_LIVE_BATCHES", 2)
    append_to_bronze(
        warehouse, "ml_movies", *({"movie_id": movie_id} for movie_id in range(50))
    )
    append_to_bronze(
        warehouse, "ml_ratings", *(rating(0, movie_id, 5.0) for movie_id in range(50))
    )
    RatingCapture(warehouse).catch_up()
    for user_id in range(1, 4):
        append_to_bronze(
            warehouse,
            "ml_ratings",
            rating(user_id, 1, 1.0, loaded_at=datetime(2024, 1, user_id)),
        )
        target_df = RatingCapture(warehouse).catch_up()
    assert collect_sorted(target_df, *STATS_COLUMNS)[:3] == [
        (0, 5.0, 1, 1),
        (1, 2.0, 4, 4),
        (2, 5.0, 1, 1),
    ]
    folders = RatingCapture.target.stored(warehouse).live_folders()
    assert [spark.read.parquet(folder).count() for folder in folders] == [50, 1]


def test_cdc_writes_nothing_without_new_data(warehouse):
    append_to_bronze(warehouse, "movies_metadata", {"id": "7", "title": "Alpha"})
    files = MetadataCapture(warehouse).catch_up().inputFiles()
    assert MetadataCapture(warehouse).catch_up().inputFiles() == files
    assert merge_audit(warehouse).read().count() == 1


@pytest.mark.parametrize(
    ("capture", "users"), [(RatingCapture, 3), (ExactRatingCapture, 2)]
)
def test_unique_users_when_user_appears_in_multiple_deliveries(
    warehouse, capture, users
):
    append_to_bronze(warehouse, "ml_movies", LISTING, LISTING)
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 4.0), rating(2, 1, 3.0))
    capture(warehouse).catch_up()
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 5.0, loaded_at=JANUARY))
    assert collect_sorted(capture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 4.0, 3, users)
    ]


@pytest.mark.parametrize(
    "broken",
    ["raters", "state", "movielens_ratings_incremental", "merge_audit", "position"],
)
def test_batch_is_applied_exactly_once_after_write_failure(warehouse, broken):
    append_to_bronze(warehouse, "ml_movies", LISTING)
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 4.0))
    ExactRatingCapture(warehouse).catch_up()
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 1.0), rating(2, 1, 1.0))
    with failing_write(broken), pytest.raises(StreamingQueryException):
        ExactRatingCapture(warehouse).catch_up()
    assert collect_sorted(ExactRatingCapture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 2.0, 3, 2)
    ]
    assert collect_sorted(
        merge_audit(warehouse).read(), "rows_inserted", "rows_updated"
    ) == [(0, 1), (1, 0)]


def test_cdc_and_refresh_can_share_target_table(warehouse):
    append_to_bronze(warehouse, "ml_movies", LISTING)
    append_to_bronze(warehouse, "ml_ratings", rating(1, 1, 4.0))
    RatingCapture(warehouse).catch_up()
    append_to_bronze(warehouse, "ml_ratings", rating(2, 1, 2.0, loaded_at=JANUARY))
    refresh(warehouse, NOW, targets=["rating_stats"])
    assert collect_sorted(RatingCapture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 3.0, 2, 2)
    ]


def test_delivery_split_across_batches_counts_each_user_once(warehouse):
    append_to_bronze(warehouse, "ml_movies", LISTING)
    for row in (rating(2, 1, None), rating(1, 1, 4.0), rating(1, 1, 2.0)):
        append_to_bronze(warehouse, "ml_ratings", row)
        target_df = RatingCapture(warehouse).catch_up()
    assert collect_sorted(target_df, *STATS_COLUMNS) == [(1, 3.0, 2, 2)]


def test_cdc_resumes_from_refreshed_aggregates(warehouse):
    append_to_bronze(warehouse, "ml_movies", LISTING)
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(1, 1, 4.0),
        rating(1, 1, None),
        rating(1, 1, 2.0, loaded_at=JANUARY),
    )
    assert collect_sorted(RatingCapture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 3.0, 2, 2)
    ]
    refresh(warehouse, NOW, targets=["rating_stats"])
    append_to_bronze(warehouse, "ml_movies", LISTING)
    assert collect_sorted(RatingCapture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 3.0, 3, 1)
    ]
    append_to_bronze(warehouse, "ml_ratings", rating(2, 1, 3.0, loaded_at=LATE_JANUARY))
    assert collect_sorted(RatingCapture(warehouse).catch_up(), *STATS_COLUMNS) == [
        (1, 3.0, 4, 2)
    ]


@pytest.mark.parametrize("capture", [RatingCapture, ExactRatingCapture])
def test_small_batch_does_not_shuffle_or_count_existing_rows(
    spark, warehouse, as_if_large, capture
):
    num_rows = 200_000
    history_df = spark.range(num_rows).selectExpr(
        "id AS movie_id", f"TIMESTAMP_NTZ '{DECEMBER}' AS loaded_at"
    )
    warehouse.loaded("ml_movies").append(history_df)
    warehouse.loaded("ml_ratings").append(
        history_df.selectExpr("*", "1L AS user_id", "4.0 AS rating")
    )
    capture(warehouse).catch_up()
    for user_id, num_movies in [(2, 3), (3, 300)]:
        append_to_bronze(
            warehouse,
            "ml_ratings",
            *(rating(user_id, 601 * n, 2.0) for n in range(num_movies)),
        )
        with counting_rows(spark) as metrics, mock.patch.object(
            type(history_df), "count", side_effect=AssertionError
        ):
            capture(warehouse).start().awaitTermination()
        assert metrics.shuffled < num_rows / 20
    assert collect_sorted(
        merge_audit(warehouse).read(), "rows_updated", "rows_after"
    ) == [(0, num_rows), (3, num_rows), (300, num_rows)]


def test_polling_reports_and_resumes_from_per_capture_offsets(warehouse):
    columns = (
        "capture",
        "status",
        "pending_rows",
        "oldest_pending",
        "rows_inserted",
        "rows_updated",
        "rows_after",
    )
    append_to_bronze(warehouse, "ml_movies", {**LISTING, "loaded_at": JANUARY})
    append_to_bronze(
        warehouse,
        "ml_ratings",
        rating(1, 1, 4.0, loaded_at=JANUARY),
        rating(1, None, None, loaded_at=JANUARY),
    )
    append_to_bronze(warehouse, "title_basics", movie("tt1"))
    assert collect_sorted(
        poll_captures(warehouse, LATE_JANUARY, ["rating_stats", "movies_metadata"]),
        *columns,
    ) == [
        ("imdb_movies", "SUSPENDED", 1, DECEMBER, 0, 0, 0),
        ("movies_metadata", "SKIPPED", 0, None, 0, 0, 0),
        ("rating_stats", "SUCCESS", 3, JANUARY, 1, 0, 1),
    ]
    append_to_bronze(warehouse, "ml_ratings", rating(2, 1, 2.0, loaded_at=DECEMBER))
    with failing_write("capture_polls"), pytest.raises(OSError):
        poll_captures(warehouse, NOW)
    assert collect_sorted(poll_captures(warehouse, NOW), *columns) == [
        ("imdb_movies", "SUCCESS", 1, DECEMBER, 0, 0, 0),
        ("movies_metadata", "SKIPPED", 0, None, 0, 0, 0),
        ("rating_stats", "SUCCESS", 1, DECEMBER, 0, 1, 1),
    ]
    assert collect_sorted(pending_rows(warehouse), "pending_rows") == [(0,)] * 3
    assert (
        poll_log(warehouse).read().count(),
        merge_audit(warehouse).read().count(),
    ) == (6, 3)


def test_staged_files_are_added_to_seed_ratings_idempotently(spark, tmp_path):
    seed_dir = write_export(
        tmp_path / "seed", ml_movies=[LISTING], ml_ratings=[rating(1, 1, 5.0)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    files = {"ml/1/ratings.csv": "h\n1,1,3.0,9\n"}
    files_to_rating_stats(warehouse, staged(spark, files), NOW)
    files |= {
        "ml/2/ratings.csv": "h\n2,1,1.0,9\n",
        "ml/3/ratings.csv": "h\n3,1,1.0,9\n3,1,many,9\n",
    }
    for _ in range(2):
        assert collect_sorted(
            files_to_rating_stats(warehouse, staged(spark, files), NOW), *STATS_COLUMNS
        ) == [(1, 3.0, 3, 2)]


def test_delivery_with_duplicate_key_is_dead_lettered_and_others_are_merged(warehouse):
    append_to_bronze(warehouse, "title_ratings", score("tt1"), score("tt2"))
    append_to_bronze(
        warehouse,
        "title_basics",
        movie("tt1", primarytitle="First", originaltitle="Original"),
    )
    start_safe_merge(warehouse, clock=lambda: NOW).awaitTermination()
    duplicate_key_rows = [
        movie(key, loaded_at=JANUARY) for key in ("tt1", "tt2", "tt2")
    ]
    unrated_rows = [movie("tt9", loaded_at=LATE_JANUARY)] * 2
    append_to_bronze(
        warehouse,
        "title_basics",
        *duplicate_key_rows,
        *unrated_rows,
        movie("tt1", primarytitle=None, loaded_at=LATE_JANUARY),
    )
    for _ in range(2):
        start_safe_merge(warehouse, clock=lambda: NOW).awaitTermination()
    target_df = TARGETS["imdb_movies"].stored(warehouse).read()
    assert collect_sorted(
        target_df, "tconst", "title", "originaltitle", "last_updated"
    ) == [("tt1", None, "Original", LATE_JANUARY)]
    dlq_df = Queues(warehouse).read()
    assert collect_sorted(
        dlq_df,
        "category",
        "loaded_at",
        "cdc_action",
        "error_code",
        "primary_key_value",
        "max_retries",
    ) == [("CDC", JANUARY, "MERGE", "E_DUPLICATE_KEY", "tt2", 3)]


def test_late_delivery_does_not_supersede_newer_and_invalidated_delivery_is_rolled_back(
    warehouse,
):
    def merge_and_collect(*titles):
        append_to_bronze(warehouse, "title_basics", *titles)
        start_safe_merge(warehouse, clock=lambda: NOW).awaitTermination()
        target_df = TARGETS["imdb_movies"].stored(warehouse).read()
        return collect_sorted(
            target_df, "tconst", "title", "originaltitle", "last_updated"
        )

    append_to_bronze(warehouse, "title_ratings", score("tt1"), score("tt2"))
    merge_and_collect(
        movie("tt1", primarytitle="New", originaltitle="New", loaded_at=JANUARY),
        movie("tt2", loaded_at=JANUARY),
    )
    assert merge_and_collect(movie("tt1", primarytitle="Old", originaltitle="Old")) == [
        ("tt1", "New", "Old", JANUARY),
        ("tt2", "tt2", None, JANUARY),
    ]
    assert merge_and_collect(movie("tt2", loaded_at=JANUARY)) == [
        ("tt1", "Old", "Old", DECEMBER)
    ]
    assert collect_sorted(
        Queues(warehouse).read(), "loaded_at", "primary_key_value"
    ) == [(JANUARY, "tt2")]
    assert collect_sorted(
        merge_audit(warehouse).read(), "rows_deleted", "rows_after"
    ) == [(0, 2), (0, 2), (1, 1)]


def test_safe_merge_is_independent_of_batching_and_order(warehouse, tmp_path):
    feeds = {
        feed: generate_edge_case_tables(seed=2)[feed] for feed in MovieCapture.feeds
    }
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    for batch_index in range(3):
        for feed, rows in feeds.items():
            append_to_bronze(warehouse, feed, *rows[batch_index::3])
        start_safe_merge(warehouse).awaitTermination()
    export_dir = write_export(tmp_path / "export", **feeds)
    target_df = TARGETS["imdb_movies"].stored(warehouse).read()
    assert_matches_sql(
        target_df.drop("inserted_at", "merge_action"),
        export_dir,
        incremental_sql.SAFE_MERGE_IMDB_MOVIES,
    )
    dlq_df = (
        Queues(warehouse)
        .read()
        .select("loaded_at", "cdc_action", "error_code", "primary_key_value")
    )
    assert_matches_sql(dlq_df, export_dir, incremental_sql.REFUSED_TITLE_DELIVERIES)


def test_merge_write_failure_is_dead_lettered(warehouse):
    append_to_bronze(warehouse, "title_ratings", score("tt1"))
    append_to_bronze(warehouse, "title_basics", movie("tt1"))
    with failing_write("imdb_movies_incremental"):
        merge_deliveries(
            warehouse, warehouse.bronze()["title_basics"], datetime(2024, 2, 1)
        )
    assert TARGETS["imdb_movies"].stored(warehouse).read().isEmpty()
    assert collect_sorted(Queues(warehouse).read(), "loaded_at", "error_code") == [
        (DECEMBER, "E_MERGE")
    ]
