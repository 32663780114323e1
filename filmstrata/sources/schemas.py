"""Explicit table schemas. Schema inference is not used."""

from __future__ import annotations


def _text(*column_names: str) -> dict[str, str]:
    return dict.fromkeys(column_names, "string")


_KAGGLE_LINKS = {"movieid": "bigint", "imdbid": "bigint", "tmdbid": "bigint"}
_KAGGLE_RATINGS = {
    "userid": "bigint",
    "movieid": "bigint",
    "rating": "decimal(2,1)",
    "timestamp": "bigint",
}

# Column names and types for each bronze table, in source file order.
BRONZE_FIELDS: dict[str, dict[str, str]] = {
    "show_catalog": _text(
        "show_id",
        "type",
        "title",
        "director",
        "cast_list",
        "country",
        "date_added",
        "release_year",
        "rating",
        "duration",
        "listed_in",
        "description",
    ),
    "title_basics": {
        **_text("tconst", "titletype", "primarytitle", "originaltitle"),
        "isadult": "bigint",
        "startyear": "bigint",
        "endyear": "string",
        "runtimeminutes": "bigint",
        "genres": "string",
    },
    "title_ratings": {
        "tconst": "string",
        "averagerating": "decimal(38,1)",
        "numvotes": "bigint",
    },
    "title_crew": _text("tconst", "directors", "writers"),
    "title_episode": {
        **_text("tconst", "parenttconst"),
        "seasonnumber": "bigint",
        "episodenumber": "bigint",
    },
    "title_principals": {
        "tconst": "string",
        "ordering": "bigint",
        **_text("nconst", "category", "job", "characters"),
    },
    "title_akas": {
        "titleid": "string",
        "ordering": "bigint",
        **_text("title", "region", "language", "types", "attributes"),
        "isoriginaltitle": "bigint",
    },
    "name_basics": _text(
        "nconst", "primaryname", "primaryprofession", "knownfortitles"
    ),
    "movies_metadata": _text(
        "adult",
        "belongs_to_collection",
        "budget",
        "genres",
        "homepage",
        "id",
        "imdb_id",
        "original_language",
        "original_title",
        "overview",
        "popularity",
        "poster_path",
        "production_companies",
        "production_countries",
        "release_date",
        "revenue",
        "runtime",
        "spoken_languages",
        "status",
        "tagline",
        "title",
        "video",
        "vote_average",
        "vote_count",
    ),
    "credits": {**_text("cast_col", "crew"), "id": "bigint"},
    "keywords": {"id": "bigint", "keywords": "string"},
    "kaggle_links": _KAGGLE_LINKS,
    "kaggle_links_small": _KAGGLE_LINKS,
    "kaggle_ratings": _KAGGLE_RATINGS,
    "kaggle_ratings_small": _KAGGLE_RATINGS,
    "ml_movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "ml_ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "decimal(2,1)",
        "rating_timestamp": "bigint",
    },
    "ml_tags": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "tag_timestamp": "bigint",
    },
    "ml_genome_scores": {
        "movie_id": "bigint",
        "tag_id": "bigint",
        "relevance": "double",
    },
    "ml_genome_tags": {"tag_id": "bigint", "tag": "string"},
    "ml_links": {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "bigint"},
}

# Bronze tables that feed the silver layer.
CORE_BRONZE_TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "name_basics",
    "movies_metadata",
    "show_catalog",
    "ml_movies",
    "ml_ratings",
    "ml_tags",
)

STAGED_FILES_SCHEMA = (
    "file_path string, stage string, arrived_at timestamp_ntz, file_text string"
)

EXECUTION_LOG_SCHEMA = (
    "execution_id bigint, task_name string, task_type string, source_schema string, target_table string, "
    "status string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
    "execution_start timestamp_ntz, execution_end timestamp_ntz, duration_seconds bigint, "
    "error_message string, warehouse_name string, credits_used double, predecessors array<string>"
)

DEAD_LETTERS_SCHEMA = (
    "dlq_id bigint, category string, source_name string, target_table string, error_code string, "
    "reason string, rejected_record string, primary_key_value string, failure_timestamp timestamp_ntz, "
    "attempts bigint, max_retries bigint, reprocessed boolean, reprocessed_at timestamp_ntz"
)


def bronze_schema(table: str) -> str:
    """Return a bronze table's DDL schema: its source columns plus the `loaded_at` ingestion timestamp."""
    columns_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in BRONZE_FIELDS[table].items()
    )
    return f"{columns_ddl}, loaded_at timestamp_ntz"


SCHEMAS = {
    **{table: bronze_schema(table) for table in BRONZE_FIELDS},
    "staged_files": STAGED_FILES_SCHEMA,
    "execution_log": EXECUTION_LOG_SCHEMA,
    "dead_letters": DEAD_LETTERS_SCHEMA,
}
