"""Data quality checks, source profiling and dead-letter queue (DLQ) queries in DuckDB SQL."""

from filmstrata.queries import star_sql
from filmstrata.queries.common_sql import (
    BRONZE_TABLES,
    MONTH_START,
    NOW,
    integer,
    rounded_ratio,
    union_all,
)
from filmstrata.queries.incremental_sql import (
    GOLD_SINCE_LAST_NIGHT,
    LAST_NIGHT,
    REFRESH_DIM_MOVIES,
    REFRESH_FINANCIAL_PERFORMANCE,
    REFRESH_MOVIE_POPULARITY,
)
from filmstrata.queries.ingestion_sql import LOADED_PER_ROUTE, loaded_rows
from filmstrata.sources.schemas import BRONZE_FIELDS


def _check_suite_sql(now: str, row_filter: str = "true") -> str:
    """Build the SQL for one run of the quality suite over the rows matching `row_filter`."""

    def check_sql(
        name: str,
        category: str,
        target: str,
        metrics: str,
        status: str,
        actual: str = "n",
    ) -> str:
        table, _, column = target.partition(".")
        return f"""
        SELECT {now} AS executed_at, '{name}' AS test_name, '{category}' AS test_category, '{table}' AS table_name,
            nullif('{column}', '') AS column_name, ({actual})::VARCHAR AS actual_value, {status} AS status
        FROM (SELECT {metrics} FROM {table} WHERE {row_filter})"""

    fail_if_any = "if(n > 0, 'FAIL', 'PASS')"
    checks = [
        check_sql(
            "type_cast_check",
            "SCHEMA",
            "movies_metadata.id",
            f"count(id) FILTER ({integer('id')} IS NULL) AS n",
            "if(n >= 10, 'WARN', 'PASS')",
        )
    ]
    for table in BRONZE_TABLES:
        age_days = f"{now}::DATE - max(loaded_at)::DATE AS n"
        checks.append(
            check_sql(
                "row_count_not_empty",
                "COMPLETENESS",
                table,
                "count(*) AS n",
                "if(n = 0, 'FAIL', 'PASS')",
            )
        )
        checks.append(
            check_sql(
                "freshness_check",
                "FRESHNESS",
                table,
                age_days,
                "if(n <= 7, 'PASS', if(n <= 30, 'WARN', 'FAIL'))",
            )
        )
    for table, key, child_table, fail_threshold in (
        ("title_basics", "tconst", "title_principals", 1000),
        ("ml_movies", "movie_id", "ml_ratings", 100),
    ):
        nulls = f"count(*) - count({key}) AS n"
        duplicates = f"count(*) - count(DISTINCT {key}) AS n"
        orphans = f"count(*) - count(*) FILTER ({key} IN (SELECT {key} FROM {table} WHERE {row_filter})) AS n"
        status_expr = f"if(n >= {fail_threshold}, 'FAIL', if(n >= 1, 'WARN', 'PASS'))"
        checks.append(
            check_sql(
                "null_check_primary_key",
                "COMPLETENESS",
                f"{table}.{key}",
                nulls,
                fail_if_any,
            )
        )
        checks.append(
            check_sql(
                "uniqueness_check",
                "UNIQUENESS",
                f"{table}.{key}",
                duplicates,
                fail_if_any,
            )
        )
        checks.append(
            check_sql(
                "referential_integrity",
                "REFERENTIAL",
                f"{child_table}.{key}",
                orphans,
                status_expr,
            )
        )
    for target, lower_bound, upper_bound, severity in (
        ("title_ratings.averagerating", 1, 10, "FAIL"),
        ("ml_ratings.rating", 0.5, 5, "FAIL"),
        ("title_basics.startyear", 1880, 2029, "WARN"),
    ):
        min_max = f"min({target}) AS lo, max({target}) AS hi"
        status_expr = (
            f"if(lo >= {lower_bound} AND hi <= {upper_bound}, 'PASS', '{severity}')"
        )
        checks.append(
            check_sql(
                "range_check",
                "RANGE",
                target,
                min_max,
                status_expr,
                actual="lo || ' - ' || hi",
            )
        )
    return union_all(checks)


# Matches `quality_suite`, excluding the free-text expectation and detail columns.
CHECK_RESULTS = f"SELECT * EXCLUDE (executed_at) FROM ({_check_suite_sql(NOW)})"

_PREVIOUS_RUN_TIME = "TIMESTAMP '2024-01-30 18:00:00'"
_LAST_DAY_RESULTS = union_all(
    [
        _check_suite_sql(_PREVIOUS_RUN_TIME, f"loaded_at <= {_PREVIOUS_RUN_TIME}"),
        _check_suite_sql(NOW),
    ]
)

QUALITY_SUMMARY = f"""
SELECT test_category, count(*) AS total_tests, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warnings,
    {rounded_ratio("100 * passed", "total_tests", 1)} AS pass_rate,
    bool_or(status = 'FAIL' AND executed_at = {NOW}) AS alert_fired
FROM ({_LAST_DAY_RESULTS}) GROUP BY test_category"""

QUALITY_FAILURE_ALERT = f"""
SELECT 'quality_failure' AS alert, count(*) > 0 AS fired, count(*)::DOUBLE AS observed, {NOW} AS evaluated_at
FROM ({_check_suite_sql(NOW)}) WHERE status = 'FAIL'"""

QUALITY_RECENT_FAILURES = (
    f"SELECT * EXCLUDE (status) FROM ({_LAST_DAY_RESULTS}) WHERE status = 'FAIL'"
)

QUALITY_LATEST_RESULTS = f"FROM ({_LAST_DAY_RESULTS}) ORDER BY executed_at DESC, test_name, table_name LIMIT 50"

COLUMN_RULE_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) - count(v) AS null_count, if({is_key}, count(v) - count(DISTINCT v), NULL) AS duplicate_count,
        count(v) FILTER ({violation_condition}) AS rule_violations
    FROM (SELECT *, {column} AS v FROM {f"({query})" if query else table})"""
    for table, column, is_key, violation_condition, query in (
        ("title_basics", "tconst", True, "NOT regexp_full_match(v, 'tt[0-9]+')", None),
        ("title_ratings", "averagerating", False, "v < 1 OR v > 10", None),
        ("title_ratings", "numvotes", False, "v <= 0", None),
        (
            "ml_ratings",
            "rating",
            False,
            "v NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)",
            None,
        ),
        ("ml_ratings", "user_id", False, "v <= 0", None),
        ("movies_metadata", "id", True, f"{integer('v')} IS NULL", None),
        (
            "movie_popularity",
            "tconst",
            True,
            f"v NOT IN (SELECT tconst FROM ({REFRESH_DIM_MOVIES}) WHERE tconst IS NOT NULL)",
            REFRESH_MOVIE_POPULARITY,
        ),
        (
            "financial_performance",
            "roi",
            False,
            "budget = 0",
            REFRESH_FINANCIAL_PERFORMANCE,
        ),
    )
)


def _profile_sql(
    table: str, key_field: str, secondary_field: str, source_sql: str | None = None
) -> str:
    return f"""
    SELECT '{table}' AS source_table, count(*) AS row_count, nullif(count(*), 0) - count({key_field}) AS null_key_field,
        nullif(count(*), 0) - count({secondary_field}) AS null_secondary_field
    FROM {source_sql or table}"""


def _source_health_sql(profiles_sql: str) -> str:
    return f"""
    WITH profiles AS ({profiles_sql})
    SELECT *,
        if(row_count = 0, 0, 100 * (row_count - null_key_field - null_secondary_field) / row_count) AS health_score
    FROM (
        FROM profiles
        UNION ALL SELECT 'ALL', sum(row_count)::BIGINT, coalesce(sum(null_key_field), 0)::BIGINT,
            coalesce(sum(null_secondary_field), 0)::BIGINT FROM profiles
    )"""


_PROFILES = union_all(
    [
        _profile_sql("title_basics", "primarytitle", "startyear"),
        _profile_sql("title_ratings", "tconst", "averagerating"),
        _profile_sql("movies_metadata", "title", integer("id")),
        _profile_sql("ml_ratings", "user_id", "rating"),
        _profile_sql("show_catalog", "title", "type"),
    ]
)

SOURCE_HEALTH = _source_health_sql(_PROFILES)

SOURCE_HEALTH_WITH_CREDITS = _source_health_sql(
    union_all(
        [
            _PROFILES,
            _profile_sql("credits", "id", "cast_col", f"({loaded_rows('credits')})"),
        ]
    )
)

NULL_BREAKDOWN = f"""
SELECT source_table, unnest(['key', 'secondary']) AS field_kind,
    unnest([null_key_field, null_secondary_field]) AS null_count
FROM ({_PROFILES})"""

SOURCE_DUPLICATES = union_all(
    f"SELECT '{table}' AS source, count(*) - count(DISTINCT {key}) AS duplicate_count FROM {table}"
    for table, key in (
        ("title_ratings", "tconst"),
        ("movies_metadata", "id"),
        ("show_catalog", "show_id"),
    )
)

# Both quarantine queries omit the rejected record because its JSON serialization can vary.
TRANSFORM_REJECTS = f"""
SELECT 'movies_metadata' AS source_table, coalesce(id, 'NULL') AS primary_key_value,
    if(id IS NOT NULL AND {integer("id")} IS NULL, 'non_numeric_id', if(title IS NULL, 'null_title', 'unknown'))
        AS failure_reason, loaded_at
FROM movies_metadata WHERE {integer("id")} IS NULL OR title IS NULL
UNION ALL
SELECT 'title_basics', coalesce(tconst, 'NULL'),
    if(tconst IS NULL, 'null_tconst', if(primarytitle IS NULL, 'null_title', 'null_startyear')), loaded_at
FROM title_basics WHERE tconst || primarytitle || startyear IS NULL"""

QUALITY_REJECTS = """
SELECT 'ml_ratings' AS source_table, 'referential_integrity' AS test_name, 'REFERENTIAL' AS test_category,
    user_id || ':' || movie_id AS primary_key_value, movie_id::VARCHAR AS bad_value, loaded_at
FROM ml_ratings ANTI JOIN ml_movies USING (movie_id)
UNION ALL
SELECT 'title_ratings', 'range_check', 'RANGE', tconst, averagerating::VARCHAR, loaded_at
FROM title_ratings WHERE averagerating NOT BETWEEN 1 AND 10"""


def _queue_summary_sql(entries_sql: str) -> str:
    return f"""
    SELECT dlq_category, count(category) AS total_failures, count(*) FILTER (NOT reprocessed) AS pending,
        total_failures - pending AS resolved, max(failure_timestamp) AS last_failure
    FROM unnest(['INGESTION', 'TRANSFORMATION', 'CDC', 'DATA_QUALITY']) queues(dlq_category)
        LEFT JOIN ({entries_sql}) ON category = dlq_category
    GROUP BY dlq_category"""


_IS_RETRYABLE = (
    "coalesce(category = 'CDC' AND NOT reprocessed AND attempts < max_retries, false)"
)

DLQ_SUMMARY = _queue_summary_sql("FROM dead_letters")

DLQ_SWEEP = _queue_summary_sql(f"""
SELECT category, if({_IS_RETRYABLE}, attempts + 1 = max_retries, reprocessed) AS reprocessed, failure_timestamp
FROM dead_letters
UNION ALL SELECT 'TRANSFORMATION', false, {NOW} FROM ({TRANSFORM_REJECTS})
UNION ALL SELECT 'DATA_QUALITY', false, {NOW} FROM ({QUALITY_REJECTS})""")

DLQ_REPROCESS = f"""
SELECT category, dlq_id, target_table, attempts + (retried OR marked)::INTEGER AS attempts, max_retries,
    reprocessed OR marked OR (retried AND attempts + 1 = max_retries) AS reprocessed,
    if(retried OR marked, {NOW}, reprocessed_at) AS reprocessed_at, retried OR marked AS touched
FROM (
    SELECT *, {_IS_RETRYABLE} AS retried,
        coalesce(category = 'INGESTION' AND target_table = 'ml_ratings' AND NOT reprocessed AND attempts < 3, false)
            AS marked
    FROM dead_letters
)"""

DLQ_RECENT_FAILURES = f"""
SELECT category, dlq_id, if(category = 'DATA_QUALITY', source_name, target_table) AS affected_table, reason,
    failure_timestamp, reprocessed
FROM dead_letters
WHERE category IN ('INGESTION', 'TRANSFORMATION', 'CDC', 'DATA_QUALITY')
    AND failure_timestamp >= {NOW} - INTERVAL 24 HOUR"""

DLQ_AGING_FAILURES = f"""
SELECT category, dlq_id, target_table, failure_timestamp, attempts,
    date_diff('hour', failure_timestamp, {NOW}) AS hours_old
FROM dead_letters
WHERE category IN ('INGESTION', 'CDC') AND NOT reprocessed AND failure_timestamp < {NOW} - INTERVAL 24 HOUR"""

RESOLVE_QUALITY_REJECTS = f"""
SELECT * EXCLUDE (test_category), if(loaded_at < {MONTH_START}, {MONTH_START}, {NOW}) AS failure_timestamp,
    false AS resolved, NULL::TIMESTAMP AS resolved_at
FROM ({QUALITY_REJECTS})
UNION ALL
SELECT 'ml_ratings', 'referential_integrity', user_id || ':' || movie_id, movie_id::VARCHAR, loaded_at, {MONTH_START},
    true, {NOW}
FROM ml_ratings
SEMI JOIN (SELECT movie_id FROM ml_movies GROUP BY ALL HAVING min(loaded_at) >= {MONTH_START}) USING (movie_id)
WHERE loaded_at < {MONTH_START}"""

_FRESHNESS_STATUS = "CASE WHEN age_days <= 7 THEN 'PASS' WHEN age_days <= 30 THEN 'WARN' ELSE 'FAIL' END"

BRONZE_STATS_AFTER_LOAD = f"""
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, max(latest) AS last_loaded
FROM unnest({list(BRONZE_FIELDS)}) _(table_name) LEFT JOIN (
    SELECT target_table AS table_name, row_count AS n, last_loaded AS latest FROM ({LOADED_PER_ROUTE})
    UNION ALL {union_all(f"SELECT '{table}', count(*), max(loaded_at) FROM {table}" for table in BRONZE_TABLES)}
) USING (table_name) GROUP BY table_name"""

BRONZE_TABLE_CHECKS = f"""
SELECT table_name, row_count, if(row_count > 0, 'PASS', 'FAIL') AS completeness_status, last_loaded,
    {NOW}::DATE - last_loaded::DATE AS age_days, {_FRESHNESS_STATUS} AS freshness_status
FROM ({BRONZE_STATS_AFTER_LOAD})"""


def _refreshed_gold_sql(table: str, query: str, source_tables: str) -> str:
    """Build the SQL for a refreshed gold table's row count and last-modified time.

    A refresh writes a table only if its sources have new rows. Otherwise only `dim_movies` exists, having been
    created by the star schema build.
    """
    load_times_sql = union_all(
        f"SELECT loaded_at FROM {source_table}"
        for source_table in source_tables.split()
    )
    return f"""
    SELECT '{table}', (SELECT count(*) FROM ({query})),
        coalesce(max(if(loaded_at < {LAST_NIGHT}, {LAST_NIGHT}, {NOW})),
            if({table == "dim_movies"}, {MONTH_START}, NULL))
    FROM ({load_times_sql})"""


_MONTH_START_CTES = "WITH " + ", ".join(
    f"{table} AS (FROM main.{table} WHERE loaded_at < {MONTH_START})"
    for table in BRONZE_TABLES
)

_STORED_GOLD = union_all(
    [
        *(
            _refreshed_gold_sql(table, *source)
            for table, source in GOLD_SINCE_LAST_NIGHT.items()
        ),
        *(
            f"{_MONTH_START_CTES} SELECT '{table}', count(*), {MONTH_START} FROM ({getattr(star_sql, table.upper())})"
            for table in (
                "dim_genres",
                "dim_actors",
                "dim_directors",
                "dim_date",
                "dim_countries",
            )
        ),
    ]
)

GOLD_FRESHNESS = f"""
SELECT *, checked_at::DATE - last_altered::DATE AS age_days, {_FRESHNESS_STATUS} AS status
FROM unnest(['2024-01-31 13:00:00', '2024-02-01 13:00:00', '2024-02-07 13:00:00']::TIMESTAMP[]) checks(checked_at),
    ({_STORED_GOLD}) tables(table_name, row_count, last_altered)"""
