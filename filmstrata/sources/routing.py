"""Routing rules that map each file to a bronze table and an error handling policy."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

# Invalid feed files are redelivered, so the whole file is rejected. Uploads keep their valid records.
SKIP_FILE = "SKIP_FILE"
CONTINUE = "CONTINUE"

# SQL predicates for matching a route's `text` against a file path.
_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_MATCH_CONDITIONS = {
    "in_name": f"contains({_FILE_NAME_EXPR}, route.text)",
    "name": f"{_FILE_NAME_EXPR} = route.text",
    "folder": "split_part(file_path, '/', 2) = route.text",
}


class Route(NamedTuple):
    stage: str
    match: str
    text: str
    table: str
    on_error: str


def _name_contains(stage: str, substring: str, table: str) -> Route:
    return Route(stage, "in_name", substring, table, SKIP_FILE)


def _name_is(stage: str, file_name: str, table: str) -> Route:
    return Route(stage, "name", file_name, table, SKIP_FILE)


def _upload_route(stage: str, folder: str, table: str) -> Route:
    return Route(stage, "folder", folder, table, CONTINUE)


# Feeds are routed by file name and uploads by folder. The first match wins.
ROUTES = (
    _name_contains("titles", "title.basics", "title_basics"),
    _name_contains("titles", "title.ratings", "title_ratings"),
    _name_contains("titles", "title.crew", "title_crew"),
    _name_contains("titles", "title.episode", "title_episode"),
    _name_contains("titles", "title.principals", "title_principals"),
    _name_contains("titles", "title.akas", "title_akas"),
    _name_contains("titles", "name.basics", "name_basics"),
    _name_contains("metadata", "movies_metadata", "movies_metadata"),
    _name_contains("metadata", "credits", "credits"),
    _name_contains("metadata", "keywords", "keywords"),
    _name_is("metadata", "ratings.csv", "kaggle_ratings"),
    _name_is("metadata", "links.csv", "kaggle_links"),
    _name_is("ml", "movies.csv", "ml_movies"),
    _name_is("ml", "ratings.csv", "ml_ratings"),
    _name_is("ml", "tags.csv", "ml_tags"),
    _name_is("ml", "genome-scores.csv", "ml_genome_scores"),
    _name_is("ml", "genome-tags.csv", "ml_genome_tags"),
    _name_is("ml", "links.csv", "ml_links"),
    _upload_route("catalog_upload", "shows", "show_catalog"),
    _upload_route("titles_upload", "title_basics", "title_basics"),
    _upload_route("titles_upload", "title_ratings", "title_ratings"),
    _upload_route("titles_upload", "title_principals", "title_principals"),
    _upload_route("titles_upload", "name_basics", "name_basics"),
    _upload_route("metadata_upload", "movies_metadata", "movies_metadata"),
    _upload_route("metadata_upload", "credits", "credits"),
    _upload_route("metadata_upload", "ratings", "kaggle_ratings"),
    _upload_route("ml_upload", "movies", "ml_movies"),
    _upload_route("ml_upload", "ratings", "ml_ratings"),
    _upload_route("ml_upload", "tags", "ml_tags"),
)

TAB_SEPARATED_TABLES = frozenset(
    route.table for route in ROUTES if route.stage == "titles"
)


def route_files(files_df: DataFrame) -> DataFrame:
    """Add `target_table` and `on_error` based on `stage` and `file_path`. Both are null if no route matches."""
    route_structs = ", ".join(f"struct{tuple(route)!r}" for route in ROUTES)
    routes_sql = f"CAST(array({route_structs}) AS ARRAY<STRUCT<{', '.join(f'`{field}`: STRING' for field in Route._fields)}>>)"
    when_clauses = " ".join(
        f"WHEN '{match_type}' THEN {condition}"
        for match_type, condition in _MATCH_CONDITIONS.items()
    )
    first_match_sql = f"get(filter({routes_sql}, route -> route.stage = stage AND CASE route.match {when_clauses} END), 0)"
    routed_df = files_df.drop("target_table", "on_error").selectExpr(
        "*", f"{first_match_sql} AS _route"
    )
    return routed_df.selectExpr(
        "* EXCEPT (_route)",
        "_route.table AS target_table",
        "_route.on_error AS on_error",
    )
