"""Dead-letter queue (DLQ) entries, status updates and monitoring reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.parsing import try_integer
from filmstrata.functions.text import row_json
from filmstrata.functions.times import at, boundaries_between, since
from filmstrata.operators.joins import join_skewed
from filmstrata.operators.mutations import update_where
from filmstrata.operators.rows import union_all
from filmstrata.session import create_small_df
from filmstrata.sources.schemas import BRONZE_FIELDS

CATEGORIES = ("INGESTION", "TRANSFORMATION", "CDC", "DATA_QUALITY")
MAX_ATTEMPTS = 3


def load_errors(load_history: DataFrame) -> DataFrame:
    """Build one DLQ entry per failed or partially loaded file, reporting its first error."""
    return load_history.where("status IN ('FAILED', 'PARTIAL')").selectExpr(
        "file_path",
        "stage AS source_name",
        "target_table",
        "status AS load_status",
        "error_record_number",
        "error_column_name",
        "rejected_value",
        "rejected_record",
        "IF(error_count > 0, 'E_CONVERT', 'E_UNREADABLE') AS error_code",
        "coalesce(error_column_name || ' cannot hold [' || rejected_value || ']', 'the file cannot be read') AS reason",
    )


def transform_rejects(movies_metadata: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Build DLQ entries for metadata rows dropped by silver and titles of any type with a null key, title or year."""
    metadata_reason = (
        F.when(F.col("id").isNotNull() & try_integer("id").isNull(), "non_numeric_id")
        .when(F.col("title").isNull(), "null_title")
        .when(F.col("id").isNull(), "unknown")
    )
    title_reason = (
        F.when(F.col("tconst").isNull(), "null_tconst")
        .when(F.col("primarytitle").isNull(), "null_title")
        .when(F.col("startyear").isNull(), "null_startyear")
    )

    def build_rejects(
        df: DataFrame, source_table: str, key: str, reason: Column, target_table: str
    ) -> DataFrame:
        return _entries(
            df.where(reason.isNotNull()),
            source_table,
            target_table=F.lit(target_table),
            reason=reason,
            primary_key_value=F.coalesce(key, F.lit("NULL")),
        )

    return union_all(
        [
            build_rejects(
                movies_metadata,
                "movies_metadata",
                "id",
                metadata_reason,
                "silver.movies_metadata",
            ),
            build_rejects(
                title_basics,
                "title_basics",
                "tconst",
                title_reason,
                "silver.imdb_movies",
            ),
        ]
    )


def orphan_ratings(ml_ratings: DataFrame, ml_movies: DataFrame) -> DataFrame:
    """Build DLQ entries for ratings whose `movie_id` is null or missing from `ml_movies`."""
    return _entries(
        join_skewed(
            ml_ratings, ml_movies.select("movie_id").distinct(), "movie_id", "left_anti"
        ),
        "ml_ratings",
        test_name=F.lit("referential_integrity"),
        test_category=F.lit("REFERENTIAL"),
        reason=F.lit("the movie is not listed"),
        primary_key_value=F.expr("STRING(user_id) || ':' || STRING(movie_id)"),
        bad_value=F.expr("STRING(movie_id)"),
    )


def out_of_range_scores(
    title_ratings: DataFrame, min_score: float = 1, max_score: float = 10
) -> DataFrame:
    """Build DLQ entries for IMDb scores outside the valid range. Null scores pass the check."""
    return _entries(
        title_ratings.where(~F.col("averagerating").between(min_score, max_score)),
        "title_ratings",
        test_name=F.lit("range_check"),
        test_category=F.lit("RANGE"),
        reason=F.lit(f"the score is not from {min_score} to {max_score}"),
        primary_key_value=F.col("tconst"),
        bad_value=F.expr("STRING(averagerating)"),
    )


def quality_rejects(
    ml_ratings: DataFrame, ml_movies: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    return orphan_ratings(ml_ratings, ml_movies).unionByName(
        out_of_range_scores(title_ratings)
    )


def _entries(df: DataFrame, source_table: str, **columns: Column) -> DataFrame:
    return df.select(
        "loaded_at",
        F.lit(source_table).alias("source_name"),
        *(column.alias(name) for name, column in columns.items()),
        row_json(BRONZE_FIELDS[source_table]).alias("rejected_record"),
    )


def mark_reprocessed(
    queue: DataFrame, table: str, now: datetime, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Mark a table's pending ingestion DLQ entries as reprocessed. Updates status only; no data is reloaded."""
    is_eligible = (F.col("target_table") == table) & F.expr(
        f"NOT reprocessed AND attempts < {max_attempts}"
    )
    updates = {
        "reprocessed": F.lit(True),
        "attempts": F.expr("attempts + 1"),
        "reprocessed_at": at(now),
    }
    return update_where(queue, is_eligible, updates, flag="touched")


def retry_merges(queue: DataFrame, now: datetime) -> DataFrame:
    """Increment attempts on pending CDC DLQ entries, marking those that reach `max_retries` as reprocessed."""
    updates = {
        "attempts": F.expr("attempts + 1"),
        "reprocessed": F.expr("attempts + 1 >= max_retries"),
        "reprocessed_at": at(now),
    }
    return update_where(
        queue,
        F.expr("NOT reprocessed AND attempts < max_retries"),
        updates,
        flag="touched",
    )


def resolve_orphan_ratings(
    queue: DataFrame, ml_movies: DataFrame, now: datetime
) -> DataFrame:
    """Resolve pending orphan ratings in the data quality DLQ whose movie now exists in `ml_movies`."""
    is_orphan = "source_name = 'ml_ratings' AND test_name = 'referential_integrity' AND NOT reprocessed"
    entries = queue.selectExpr(
        "*", f"IF({is_orphan}, try_cast(bad_value AS BIGINT), NULL) AS _movie"
    )
    movie_ids = ml_movies.selectExpr("movie_id AS _movie", "true AS _listed").distinct()
    updates = {"reprocessed": F.lit(True), "reprocessed_at": at(now)}
    updated = update_where(
        join_skewed(entries, movie_ids, "_movie", "left"),
        F.col("_listed"),
        updates,
        flag="touched",
    )
    return updated.drop("_movie", "_listed")


def summarize_queues(entries: DataFrame) -> DataFrame:
    """Return total, pending and resolved counts and the last failure time per queue, including empty queues."""
    categories = create_small_df(
        entries.sparkSession,
        ({"category": name} for name in CATEGORIES),
        "category string",
    )
    padded_entries = union_all(
        [entries.where(F.col("category").isin(*CATEGORIES)), categories]
    )
    return padded_entries.groupBy(F.col("category").alias("dlq_category")).agg(
        F.expr("count(dlq_id) AS total_failures"),
        F.expr("count_if(NOT reprocessed) AS pending"),
        F.expr("count_if(reprocessed) AS resolved"),
        F.expr("max(failure_timestamp) AS last_failure"),
    )


def recent_failures(entries: DataFrame, now: datetime) -> DataFrame:
    """Return the last 24 hours of entries from all queues in a common schema, newest first."""
    recent = entries.where(
        F.col("category").isin(*CATEGORIES) & since("failure_timestamp", now, hours=24)
    )
    return recent.selectExpr(
        "category",
        "dlq_id",
        "IF(category = 'DATA_QUALITY', source_name, target_table) AS affected_table",
        "reason",
        "failure_timestamp",
        "reprocessed",
    ).orderBy(F.desc("failure_timestamp"), "category", "dlq_id")


def aging_failures(entries: DataFrame, now: datetime) -> DataFrame:
    """Return ingestion and CDC failures still pending after 24 hours, with their age in hour boundaries crossed."""
    pending = entries.where("category IN ('INGESTION', 'CDC') AND NOT reprocessed")
    return pending.where(~since("failure_timestamp", now, hours=24)).select(
        "category",
        "dlq_id",
        "target_table",
        "failure_timestamp",
        "attempts",
        boundaries_between("hour", F.col("failure_timestamp"), at(now)).alias(
            "hours_old"
        ),
    )
