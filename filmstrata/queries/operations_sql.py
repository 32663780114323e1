"""DuckDB SQL for the mart build, alerts, run log reports and lineage."""

from filmstrata.queries import (
    audience_sql,
    catalog_sql,
    movies_sql,
    people_sql,
    silver_sql,
    star_sql,
)
from filmstrata.queries.common_sql import BRONZE_TABLES, NOW, union_all
from filmstrata.queries.incremental_sql import KEYED_AFTER_FILES
from filmstrata.queries.ingestion_sql import LOADED_PER_ROUTE
from filmstrata.queries.quality_sql import BRONZE_STATS_AFTER_LOAD
from filmstrata.sources.routing import ROUTES

MARTS = {
    "top_movies": movies_sql.TOP_MOVIES,
    "most_popular_by_year": movies_sql.MOST_POPULAR_BY_YEAR,
    "rating_comparison": movies_sql.RATING_COMPARISON,
    "genre_performance": movies_sql.GENRE_PERFORMANCE,
    "genre_by_year": movies_sql.GENRE_BY_YEAR,
    "movie_financials": movies_sql.MOVIE_FINANCIALS,
    "catalog_summary": catalog_sql.CATALOG_SUMMARY,
    "catalog_added_by_year": catalog_sql.CATALOG_ADDED_BY_YEAR,
    "catalog_breakdown": catalog_sql.CATALOG_BREAKDOWN,
    "rating_distribution": audience_sql.RATING_DISTRIBUTION,
    "user_activity": audience_sql.USER_ACTIVITY,
    "ratings_by_year": audience_sql.RATINGS_BY_YEAR,
    "engagement_by_genre": audience_sql.ENGAGEMENT_BY_GENRE,
    "movies_by_tag": audience_sql.MOVIES_BY_TAG,
    "people_performance": people_sql.PEOPLE_PERFORMANCE,
    "actor_director_combos": people_sql.ACTOR_DIRECTOR_COMBOS,
}

BUILD_GOLD_MARTS = union_all(
    f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM ({query})"
    for name, query in MARTS.items()
)

ALERT_CONDITIONS = f"""
SELECT alert, coalesce(observed > threshold, false) AS fired, observed::DOUBLE AS observed, {NOW} AS evaluated_at
FROM (
    SELECT 'task_failure' AS alert, count(*)::DOUBLE AS observed, 0 AS threshold
    FROM execution_log WHERE status = 'FAILED' AND execution_end >= {NOW} - INTERVAL 15 MINUTE
    UNION ALL SELECT 'staleness', date_diff('microsecond', max(execution_end), {NOW}) / 1e6, 1800
    FROM execution_log WHERE status = 'SUCCESS' AND target_table = 'gold.movie_popularity'
    UNION ALL SELECT 'usage_spike', coalesce(sum(credits_used::DECIMAL(28,10)), 0), 2
    FROM execution_log WHERE warehouse_name = 'pool_main' AND execution_start >= {NOW} - INTERVAL 1 HOUR
    UNION ALL SELECT 'dlq_backlog', coalesce(max(pending), 0), 10
    FROM (SELECT count(*) FILTER (NOT reprocessed) AS pending FROM dead_letters GROUP BY category)
)"""

CLOSE_RUNS = f"""
SELECT execution_id, task_name, if(closed, 'SUCCESS', status) AS status, execution_start,
    if(closed, {NOW}, execution_end) AS execution_end,
    if(closed, date_diff('second', execution_start, {NOW}), duration_seconds) AS duration_seconds, closed
FROM (
    SELECT *, coalesce(task_type = 'ORCHESTRATOR' AND status = 'RUNNING'
        AND execution_start >= {NOW} - INTERVAL 30 MINUTE, false) AS closed
    FROM execution_log
)"""

_RUN_COLUMNS = (
    "execution_id, task_name, status, execution_start, execution_end, duration_seconds"
)

SLA_STATUS = f"""
SELECT {_RUN_COLUMNS}, CASE WHEN duration_seconds > 600 THEN 'BREACH' WHEN duration_seconds > 300 THEN 'WARNING'
    WHEN duration_seconds <= 300 THEN 'WITHIN' ELSE 'RUNNING' END AS sla_status
FROM execution_log WHERE execution_start >= {NOW} - INTERVAL 7 DAY"""

LATEST_RUNS = f"""
SELECT {_RUN_COLUMNS} FROM execution_log WHERE execution_start IS NOT NULL
ORDER BY execution_start DESC, execution_id LIMIT 20"""

USAGE_TODAY = f"""
SELECT warehouse_name, sum(credits_used::DECIMAL(28,10))::DOUBLE AS total_credits
FROM execution_log WHERE execution_start >= {NOW}::DATE GROUP BY warehouse_name"""

TASK_DEPENDENTS = """
WITH RECURSIVE edges AS (SELECT DISTINCT unnest(predecessors) AS source, task_name AS target FROM execution_log),
levels(root_task, frontier, seen, depth) AS (
    SELECT DISTINCT task_name, [task_name], [task_name], 0 FROM execution_log WHERE task_type = 'ORCHESTRATOR'
    UNION ALL
    SELECT root_task, list(DISTINCT target), seen || list(DISTINCT target), depth + 1
    FROM (SELECT *, unnest(frontier) AS source FROM levels) JOIN edges USING (source)
    WHERE NOT list_contains(seen, target) GROUP BY root_task, seen, depth
)
SELECT root_task, unnest(frontier) AS task_name, depth FROM levels"""

# Maps each tracked dataset to its layer, query and space-separated input tables.
_TRACKED_DATASETS = {
    "silver_movies_metadata": (
        "SILVER",
        silver_sql.SILVER_MOVIES_METADATA,
        "movies_metadata",
    ),
    "silver_imdb_movies": (
        "SILVER",
        silver_sql.SILVER_IMDB_MOVIES,
        "title_basics title_ratings",
    ),
    "silver_movie_ratings": (
        "SILVER",
        silver_sql.SILVER_MOVIE_RATINGS,
        "ml_ratings ml_movies",
    ),
    "silver_catalog": ("SILVER", silver_sql.SILVER_CATALOG, "show_catalog"),
    "silver_user_ratings": (
        "SILVER",
        silver_sql.SILVER_USER_RATINGS,
        "ml_ratings ml_movies",
    ),
    "silver_tags": ("SILVER", silver_sql.SILVER_TAGS, "ml_tags ml_movies"),
    "silver_cast_crew": (
        "SILVER",
        silver_sql.SILVER_CAST_CREW,
        "title_principals name_basics title_basics title_ratings",
    ),
    "dim_movies": (
        "GOLD",
        star_sql.DIM_MOVIES,
        "silver_movies_metadata silver_imdb_movies",
    ),
    "movie_financials": ("GOLD", movies_sql.MOVIE_FINANCIALS, "silver_movies_metadata"),
    "genre_performance": (
        "GOLD",
        movies_sql.GENRE_PERFORMANCE,
        "silver_movies_metadata",
    ),
}

_ROW_COUNTS = union_all(
    [
        *(
            f"SELECT '{name}' AS name, 'BRONZE' AS layer, count(*) AS size FROM {name}"
            for name in BRONZE_TABLES
        ),
        *(
            f"SELECT '{name}', '{layer}', count(*) FROM ({query})"
            for name, (layer, query, _) in _TRACKED_DATASETS.items()
        ),
    ]
)

_LINEAGE_EDGES = ", ".join(
    f"('{source}', '{name}')"
    for name, (*_, inputs) in _TRACKED_DATASETS.items()
    for source in inputs.split()
)

# Equivalent to `lineage_metrics` without file sizes and modification times.
LINEAGE_ROW_COUNTS = f"""
WITH sizes AS ({_ROW_COUNTS})
SELECT source_table, target_table, target.layer, source.size AS source_row_count, target.size AS current_row_count
FROM (VALUES {_LINEAGE_EDGES}) edges(source_table, target_table)
    JOIN sizes source ON source.name = source_table JOIN sizes target ON target.name = target_table"""

# Equivalent to `table_stats` without file sizes and modification times.
TABLE_ROW_COUNTS = (
    f"SELECT layer, name AS table_name, size AS row_count FROM ({_ROW_COUNTS})"
)

LAYER_TOTALS = f"SELECT layer, count(*) AS table_count, sum(size)::BIGINT AS total_rows FROM ({_ROW_COUNTS}) GROUP BY layer"

_MERGE_SOURCES = {
    "silver.imdb_movies": ["bronze.title_basics", "bronze.title_ratings"],
    "silver.movies_metadata": ["bronze.movies_metadata"],
    "silver.rating_stats": ["bronze.ml_ratings", "bronze.ml_movies"],
    "gold.dim_movies": ["silver.imdb_movies", "silver.movies_metadata"],
    "gold.movie_popularity": [
        "silver.imdb_movies",
        "silver.movies_metadata",
        "silver.rating_stats",
    ],
    "gold.financial_performance": ["silver.movies_metadata"],
    "gold.genre_financials": ["gold.financial_performance"],
}
_SOURCE_TARGET_PAIRS = [
    *((route.stage, f"bronze.{route.table}") for route in ROUTES),
    *(
        (source, target)
        for target, sources in _MERGE_SOURCES.items()
        for source in sources
    ),
]

SOURCE_ROW_COUNTS = f"""
WITH keyed(name, n) AS MATERIALIZED (
    {union_all(f"SELECT '{name}', count(*) FROM ({query})" for name, query in KEYED_AFTER_FILES.items())}
), sizes AS MATERIALIZED (
    FROM keyed
    UNION ALL SELECT 'gold.dim_movies', n FROM keyed WHERE name = 'silver.movies_metadata'
    UNION ALL SELECT 'gold.movie_popularity', n FROM keyed WHERE name = 'silver.imdb_movies'
    UNION ALL SELECT 'bronze.' || table_name, row_count FROM ({BRONZE_STATS_AFTER_LOAD})
)
SELECT CASE WHEN origin LIKE '%.%' THEN 'WAREHOUSE' WHEN origin LIKE '%upload' THEN 'INTERNAL_UPLOAD' ELSE 'S3' END
        AS source_system,
    origin AS source_location, goal AS target_table, upper(split_part(goal, '.', 1)) AS layer,
    CASE WHEN layer = 'BRONZE' THEN 'COPY' WHEN goal = 'gold.dim_movies' THEN 'CTAS' ELSE 'MERGE' END
        AS transformation_type,
    if(source_system = 'S3', 'REALTIME', '5_MIN') AS refresh_frequency,
    coalesce(loads.row_count, sources.n, 0)::BIGINT AS source_row_count, targets.n AS current_row_count
FROM (VALUES {", ".join(map(str, _SOURCE_TARGET_PAIRS))}) edges(origin, goal)
    LEFT JOIN ({LOADED_PER_ROUTE}) loads ON stage = origin AND 'bronze.' || loads.target_table = goal
    LEFT JOIN sizes sources ON sources.name = origin
    JOIN sizes targets ON targets.name = goal"""
