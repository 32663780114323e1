"""DuckDB reference queries for the final state after change data capture (CDC) and scheduled refreshes."""

from collections.abc import Callable

from filmstrata.queries.common_sql import (
    BRONZE_TABLES,
    MONTH_START,
    NOW,
    pieces,
    union_all,
)
from filmstrata.queries.ingestion_sql import feed_rows, loaded_rows
from filmstrata.queries.silver_sql import typed_metadata
from filmstrata.queries.star_sql import movie_dimension

# Maps a bronze table name to SQL for the rows visible to a run.
TableResolver = Callable[[str], str]


def _full_table(table: str) -> str:
    return table


def _before(cutoff: str) -> TableResolver:
    return lambda table: f"(SELECT * FROM {table} WHERE loaded_at < {cutoff})"


_at_month_start = _before(MONTH_START)


def _with_staged_files(table: str) -> str:
    return f"(SELECT * FROM {table} UNION ALL SELECT * EXCLUDE (file_path) FROM ({loaded_rows(table)}))"


def _deduplicate_sql(query: str, key: str, order_cols: str) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols.split())
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _latest(query: str, key: str, tiebreakers: str) -> str:
    return f"SELECT * EXCLUDE (loaded_at) FROM ({_deduplicate_sql(query, key, f'loaded_at {tiebreakers}')})"


def _title_rows_sql(resolve: TableResolver) -> str:
    return f"""
    SELECT tconst, primarytitle AS title, originaltitle, genres, startyear AS release_year,
        runtimeminutes AS runtime, loaded_at
    FROM {resolve("title_basics")} WHERE titletype = 'movie' AND startyear IS NOT NULL"""


def _scores_sql(resolve: TableResolver) -> str:
    query = f"SELECT * RENAME (averagerating AS imdb_rating) FROM {resolve('title_ratings')} WHERE numvotes >= 100"
    return _latest(query, "tconst", "imdb_rating numvotes")


def _movies_sql(resolve: TableResolver) -> str:
    titles = _latest(
        _title_rows_sql(resolve),
        "tconst",
        "title originaltitle genres release_year runtime",
    )
    return f"SELECT * FROM ({titles}) JOIN ({_scores_sql(resolve)}) USING (tconst)"


def _metadata(resolve: TableResolver) -> str:
    tiebreakers = """title budget revenue popularity vote_average vote_count genres production_companies runtime
        release_date release_year original_language status imdb_id"""
    return _latest(typed_metadata(resolve("movies_metadata")), "movie_id", tiebreakers)


def _listings_sql(resolve: TableResolver) -> str:
    return _latest(f"SELECT * FROM {resolve('ml_movies')}", "movie_id", "title genres")


def _rating_stats_sql(
    resolve: TableResolver, ratings: str | None = None, counted: str = "*"
) -> str:
    return f"""
    SELECT movie_id, title, genres, sum(rating * 10)::DOUBLE / (10 * count(rating)) AS avg_rating,
        count({counted}) AS rating_count, count(DISTINCT user_id) AS unique_users
    FROM {ratings or resolve("ml_ratings")} JOIN ({_listings_sql(resolve)}) USING (movie_id)
    GROUP BY ALL HAVING rating_count > 0"""


def _second_run_sql(
    table: Callable[[TableResolver], str], key: str, *insert_only_cols: str
) -> str:
    """Build SQL for a table after two runs, preserving `insert_only_cols`. Assumes no key is dropped between runs."""
    old_values = ", ".join(
        f"if(old.{key} IS NULL, new.{column}, old.{column}) AS {column}"
        for column in (key, *insert_only_cols)
    )
    return f"""
    SELECT new.* REPLACE ({old_values}), if(old.{key} IS NULL, 2, 1) AS first_run,
        old.{key} IS NOT NULL AND old IS DISTINCT FROM new AS changed
    FROM ({table(_full_table)}) new LEFT JOIN ({table(_at_month_start)}) old ON old.{key} = new.{key}"""


def _upsert_sql(target_sql: str, source_sql: str, keys: str) -> str:
    return f"""
    SELECT *, {NOW} AS last_updated FROM ({source_sql})
    UNION ALL SELECT *, {MONTH_START} FROM ({target_sql}) ANTI JOIN ({source_sql}) USING ({keys})"""


def _popularity_sql(movies: str, stats: str, metadata: str) -> str:
    return f"""
    SELECT tconst, movie.title, movie.genres, movie.release_year, imdb_rating, numvotes,
        avg_rating AS movielens_avg_rating, rating_count AS movielens_rating_count,
        popularity AS tmdb_popularity, vote_average AS tmdb_vote_average
    FROM ({movies}) movie
        LEFT JOIN ({_deduplicate_sql(stats, "title", "rating_count avg_rating")}) rated ON rated.title = movie.title
        LEFT JOIN ({_deduplicate_sql(metadata, "imdb_id", "popularity vote_average")}) billed ON imdb_id = tconst"""


def _financials_sql(resolve: TableResolver) -> str:
    return f"""
    SELECT movie_id, title, budget, revenue, revenue - budget AS profit, profit::DOUBLE * 100 / budget AS roi,
        profit::DOUBLE * 100 / revenue AS profit_margin, release_year, genres, production_companies
    FROM ({_metadata(resolve)}) WHERE budget > 0 AND revenue > 0"""


def _genre_financials_sql(financials: str) -> str:
    genre_names = """regexp_replace(translate(genres, '[]{}''"', ''), 'id: [0-9]+, name: ', '', 'g')"""
    return f"""
    SELECT genre, release_year, count(*) AS total_movies, avg(roi) AS avg_roi,
        sum(revenue)::DOUBLE / count(*) AS avg_revenue, sum(budget)::DOUBLE / count(*) AS avg_budget,
        sum(profit)::DOUBLE / count(*) AS avg_profit, TRY_CAST(sum(revenue) AS BIGINT) AS total_revenue
    FROM (SELECT *, unnest({pieces(genre_names, ",")}) AS genre FROM ({financials}))
    WHERE genre != '' AND release_year IS NOT NULL GROUP BY genre, release_year"""


CDC_IMDB_MOVIES = _movies_sql(_full_table)

CDC_MOVIES_METADATA = _metadata(_full_table)

CDC_RATING_STATS = f"""
SELECT movie_id, title, genres, sum(tenths)::DOUBLE / (10 * sum(ratings)) AS avg_rating,
    sum(ratings)::BIGINT AS rating_count, sum(users)::BIGINT AS unique_users
FROM (
    SELECT movie_id, sum(rating * 10) AS tenths, count(rating) AS ratings, count(DISTINCT user_id) AS users
    FROM ml_ratings GROUP BY movie_id, loaded_at HAVING ratings > 0
) JOIN ({_listings_sql(_full_table)}) USING (movie_id)
GROUP BY ALL"""

FILES_TO_RATING_STATS = _rating_stats_sql(
    _full_table,
    f"(FROM ml_ratings UNION ALL BY NAME {feed_rows('ml_ratings')})",
    "rating",
)

SAFE_MERGE_IMDB_MOVIES = f"""
WITH accepted AS (
    SELECT * FROM ({_title_rows_sql(_full_table)}) JOIN ({_scores_sql(_full_table)}) USING (tconst)
    QUALIFY count(*) OVER (PARTITION BY loaded_at) = count(DISTINCT tconst) OVER (PARTITION BY loaded_at)
)
SELECT tconst, title, first_value(originaltitle) OVER (PARTITION BY tconst ORDER BY loaded_at) AS originaltitle,
    genres, release_year, runtime, imdb_rating, numvotes, loaded_at AS last_updated
FROM accepted QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY tconst)"""

REFUSED_TITLE_DELIVERIES = f"""
SELECT loaded_at, 'MERGE' AS cdc_action, 'E_DUPLICATE_KEY' AS error_code, min(tconst) AS primary_key_value
FROM (
    SELECT loaded_at, tconst FROM ({_title_rows_sql(_full_table)}) JOIN ({_scores_sql(_full_table)}) USING (tconst)
    GROUP BY ALL HAVING count(*) > 1
) GROUP BY loaded_at"""


def _movie_snapshot_sql(resolve: TableResolver) -> str:
    return f"""
    SELECT * EXCLUDE (loaded_at) FROM {resolve("title_basics")} WHERE tconst IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY tconst) AND titletype = 'movie'"""


TITLE_CHANGE_FEED = f"""
WITH earlier AS ({_movie_snapshot_sql(_at_month_start)}), later AS ({_movie_snapshot_sql(_full_table)})
SELECT *, count(DISTINCT action) OVER (PARTITION BY tconst) = 2 AS is_update
FROM (
    SELECT *, 'INSERT' AS action FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'DELETE' FROM (FROM earlier EXCEPT ALL FROM later)
)"""

PENDING_CHANGES = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS pending_rows, count(DISTINCT loaded_at) AS pending_deliveries,
        min(loaded_at) AS oldest_pending, pending_rows > 0 AS has_changes
    FROM {table} WHERE loaded_at > TIMESTAMP '2024-01-25 00:00:00'"""
    for table in BRONZE_TABLES
)

REFRESH_IMDB_MOVIES = f"SELECT * EXCLUDE (changed) FROM ({_second_run_sql(_movies_sql, 'tconst', 'originaltitle')})"

REFRESH_MOVIES_METADATA = _second_run_sql(_metadata, "movie_id")

REFRESH_RATING_STATS = f"SELECT * EXCLUDE (changed) FROM ({_second_run_sql(_rating_stats_sql, 'movie_id', 'title', 'genres')})"

REFRESH_DIM_MOVIES = movie_dimension(CDC_MOVIES_METADATA, CDC_IMDB_MOVIES)

REFRESH_MOVIE_POPULARITY = _popularity_sql(
    CDC_IMDB_MOVIES, REFRESH_RATING_STATS, CDC_MOVIES_METADATA
)

REFRESH_FINANCIAL_PERFORMANCE = _upsert_sql(
    _financials_sql(_at_month_start), _financials_sql(_full_table), "movie_id"
)

REFRESH_GENRE_FINANCIALS = _upsert_sql(
    _genre_financials_sql(_financials_sql(_at_month_start)),
    _genre_financials_sql(REFRESH_FINANCIAL_PERFORMANCE),
    "genre, release_year",
)

FILES_TO_GOLD = _popularity_sql(
    _movies_sql(_with_staged_files),
    _rating_stats_sql(_with_staged_files),
    _metadata(_with_staged_files),
)


def _refresh_audit_sql(
    target: str, feeds: str, first_run_sql: str, second_run_sql: str, keys: str | None
) -> str:
    """Build SQL for three runs' audit counts from the first two runs' sources. Without `keys`, the target is rebuilt."""
    load_times = union_all(f"SELECT loaded_at FROM {feed}" for feed in feeds.split())
    matched_count = (
        f"(SELECT count(*) FROM run_two SEMI JOIN run_one USING ({keys}))"
        if keys
        else "0"
    )
    return f"""
    WITH run_one AS ({first_run_sql}), run_two AS ({second_run_sql}),
    sizes AS (
        SELECT (SELECT count(*) FROM run_one) AS earlier, (SELECT count(*) FROM run_two) AS later,
            {matched_count} AS matching, {"0" if keys else "(SELECT count(*) FROM run_one)"} AS dropped,
            count(*) FILTER (loaded_at < {MONTH_START}) > 0 AS first_due,
            count(*) FILTER (loaded_at >= {MONTH_START}) > 0 AS due
        FROM ({load_times})
    ),
    runs(run_number, ran, rows_before, rows_inserted, rows_updated, rows_deleted) AS (
        SELECT 1, first_due, 0, earlier, 0, 0 FROM sizes
        UNION ALL SELECT 2, due, earlier, if(due, later - matching, 0), if(due, matching, 0)::BIGINT,
            if(due, dropped, 0)::BIGINT FROM sizes
        UNION ALL SELECT 3, false, earlier + if(due, later - matching - dropped, 0), 0, 0, 0 FROM sizes
    )
    SELECT run_number, '{target}' AS target_table, if(ran, 'SUCCESS', 'SKIPPED') AS status, rows_before,
        rows_inserted, rows_updated, rows_deleted, rows_before + rows_inserted - rows_deleted AS rows_after
    FROM runs"""


SCHEDULED_REFRESH = union_all(
    [
        *(
            _refresh_audit_sql(
                target, feeds, source(_at_month_start), source(_full_table), keys
            )
            for target, feeds, source, keys in (
                ("imdb_movies", "title_basics title_ratings", _movies_sql, "tconst"),
                ("movies_metadata", "movies_metadata", _metadata, "movie_id"),
                ("rating_stats", "ml_ratings", _rating_stats_sql, "movie_id"),
                (
                    "dim_movies",
                    "title_basics title_ratings movies_metadata",
                    _metadata,
                    None,
                ),
                (
                    "movie_popularity",
                    "title_basics title_ratings movies_metadata ml_ratings",
                    _movies_sql,
                    "tconst",
                ),
                (
                    "financial_performance",
                    "movies_metadata",
                    _financials_sql,
                    "movie_id",
                ),
            )
        ),
        _refresh_audit_sql(
            "genre_financials",
            "movies_metadata",
            _genre_financials_sql(_financials_sql(_at_month_start)),
            _genre_financials_sql(REFRESH_FINANCIAL_PERFORMANCE),
            "genre, release_year",
        ),
    ]
)

# Expected contents of each keyed table after `FILES_TO_GOLD`.
KEYED_AFTER_FILES = {
    "silver.imdb_movies": _movies_sql(_with_staged_files),
    "silver.movies_metadata": _metadata(_with_staged_files),
    "silver.rating_stats": _rating_stats_sql(_with_staged_files),
    "gold.financial_performance": _financials_sql(_with_staged_files),
    "gold.genre_financials": _genre_financials_sql(_financials_sql(_with_staged_files)),
}

LAST_NIGHT = "TIMESTAMP '2024-01-30 23:00:00'"
_FINANCIALS_SINCE = _upsert_sql(
    _financials_sql(_before(LAST_NIGHT)), _financials_sql(_full_table), "movie_id"
)

# Expected rows and source feeds of each gold table after refreshes at `LAST_NIGHT` and `NOW`.
GOLD_SINCE_LAST_NIGHT = {
    "dim_movies": (CDC_MOVIES_METADATA, "title_basics title_ratings movies_metadata"),
    "movie_popularity": (
        CDC_IMDB_MOVIES,
        "title_basics title_ratings movies_metadata ml_ratings",
    ),
    "financial_performance": (_FINANCIALS_SINCE, "movies_metadata"),
    "genre_financials": (
        _upsert_sql(
            _genre_financials_sql(_financials_sql(_before(LAST_NIGHT))),
            _genre_financials_sql(_FINANCIALS_SINCE),
            "genre, release_year",
        ),
        "movies_metadata",
    ),
}


def _capture_audit_sql(
    capture: str, feed_queries: dict[str, str], suspended_in: int | None = None
) -> str:
    """Build audit SQL for three polls of a CDC job whose target contains the keys present in all `feed_queries`."""
    load_times = union_all(f"SELECT loaded_at FROM {feed}" for feed in feed_queries)
    keys = union_all(
        f"SELECT '{feed}' AS feed, * FROM ({query}) _(key, loaded_at)"
        for feed, query in feed_queries.items()
    )
    poll_queries = []
    watermark = "TIMESTAMP '-infinity'"
    for poll_number, cutoff in enumerate(
        (MONTH_START, "TIMESTAMP '2024-01-31'", "TIMESTAMP 'infinity'"), 1
    ):
        next_watermark = watermark if poll_number == suspended_in else cutoff
        poll_queries.append(f"""
        SELECT {poll_number} AS poll_number, '{capture}' AS capture,
            if({poll_number == suspended_in}, 'SUSPENDED', if(pending_rows = 0, 'SKIPPED', 'SUCCESS')) AS status, *
        FROM (
            SELECT count(*) AS pending_rows, min(loaded_at) AS oldest_pending
            FROM ({load_times}) WHERE loaded_at >= {watermark} AND loaded_at < {cutoff}
        ), (
            SELECT count(*) FILTER (held AND NOT was_held) AS rows_inserted,
                count(*) FILTER (was_held AND touched) AS rows_updated, count(*) FILTER (held) AS rows_after
            FROM (
                SELECT count(DISTINCT feed) = {len(feed_queries)} AS held, max(loaded_at) >= {watermark} AS touched,
                    count(DISTINCT feed) FILTER (loaded_at < {watermark}) = {len(feed_queries)} AS was_held
                FROM ({keys}) WHERE key IS NOT NULL AND loaded_at < {next_watermark} GROUP BY key
            )
        )""")
        watermark = next_watermark
    return union_all(poll_queries)


CAPTURE_AUDIT = union_all(
    [
        _capture_audit_sql(
            "cdc_imdb_movies",
            {
                "title_basics": f"SELECT tconst, loaded_at FROM ({_title_rows_sql(_full_table)})",
                "title_ratings": "SELECT tconst, loaded_at FROM title_ratings WHERE numvotes >= 100",
            },
        ),
        _capture_audit_sql(
            "cdc_movies_metadata",
            {
                "movies_metadata": f"SELECT movie_id, loaded_at FROM ({typed_metadata('movies_metadata')})",
            },
        ),
        _capture_audit_sql(
            "cdc_rating_stats",
            {
                "ml_ratings": "SELECT movie_id, loaded_at FROM ml_ratings WHERE rating IS NOT NULL",
                "ml_movies": "SELECT movie_id, loaded_at FROM ml_movies",
            },
            suspended_in=2,
        ),
    ]
)
