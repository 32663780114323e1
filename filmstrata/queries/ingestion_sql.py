"""DuckDB SQL for file ingestion, parsing staged file contents with regular expressions."""

from filmstrata.queries.common_sql import NOW, integer, number
from filmstrata.queries.silver_sql import clean_catalog
from filmstrata.sources.schemas import BRONZE_FIELDS

_ROUTED_FILES = """
SELECT *, CASE WHEN target_table IS NOT NULL THEN if(stage LIKE '%upload', 'CONTINUE', 'SKIP_FILE') END AS on_error
FROM (
    SELECT *, CASE
        WHEN stage = 'titles' THEN replace([feed FOR feed IN ['title.basics', 'title.ratings', 'title.crew',
            'title.episode', 'title.principals', 'title.akas', 'name.basics'] IF contains(name, feed)][1], '.', '_')
        WHEN stage = 'metadata' AND name IN ('ratings.csv', 'links.csv') THEN 'kaggle_' || name[:-5]
        WHEN stage = 'metadata'
            THEN [feed FOR feed IN ['movies_metadata', 'credits', 'keywords'] IF contains(name, feed)][1]
        WHEN stage = 'ml' AND regexp_full_match(name, '(movies|ratings|tags|genome-scores|genome-tags|links)[.]csv')
            THEN 'ml_' || replace(name[:-5], '-', '_')
        WHEN stage = 'catalog_upload' AND folder = 'shows' THEN 'show_catalog'
        WHEN stage = 'titles_upload'
            AND folder IN ('title_basics', 'title_ratings', 'title_principals', 'name_basics') THEN folder
        WHEN stage = 'metadata_upload' AND folder IN ('movies_metadata', 'credits') THEN folder
        WHEN stage = 'metadata_upload' AND folder = 'ratings' THEN 'kaggle_ratings'
        WHEN stage = 'ml_upload' AND folder IN ('movies', 'ratings', 'tags') THEN 'ml_' || folder
    END AS target_table
    FROM (SELECT *, string_split(file_path, '/') AS parts, parts[-1] AS name, parts[2] AS folder FROM staged_files)
)"""

_RECORDS = rf"""
SELECT file_path, target_table, on_error, arrived_at, record_number,
    [CASE WHEN field NOT IN ('', 'NULL', '\N') THEN field END FOR field IN if(tabs, string_split(record, chr(9)),
        [if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)
            FOR part IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)])] AS fields
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM (
        SELECT file_path, target_table, on_error, arrived_at, stage LIKE 'titles%' AS tabs,
            [regexp_replace(line, '\r$', '') FOR line IN if(tabs, string_split(file_text, chr(10)),
                regexp_extract_all(file_text || chr(10), '((?:"[^"]*"|[^"\n])*)\n', 1))[2:]
                IF line NOT IN ('', chr(13))] AS records
        FROM ({_ROUTED_FILES}) WHERE target_table IS NOT NULL
    )
)"""


def _cast_field_sql(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    return {"string": field, "bigint": integer(field)}.get(
        data_type, number(field, data_type)
    )


_ERROR_CASES = " ".join(
    f"WHEN target_table = '{table}' AND fields[{position}] IS NOT NULL AND ({_cast_field_sql(position, data_type)}) IS NULL"
    f" THEN ['{name}', fields[{position}]]"
    for table, fields in BRONZE_FIELDS.items()
    for position, (name, data_type) in enumerate(fields.items(), 1)
    if data_type != "string"
)

_VALIDATED_RECORDS = f"SELECT *, CASE {_ERROR_CASES} END AS fault FROM ({_RECORDS})"

_LOAD_HISTORY = f"""
SELECT file_path, stage, files.target_table, files.on_error, files.arrived_at, file_size,
    count(record_number) AS rows_parsed, count(fault) AS error_count,
    if(files.on_error = 'SKIP_FILE' AND error_count > 0, 0, rows_parsed - error_count) AS rows_loaded,
    CASE WHEN error_count = 0 THEN 'SUCCESS' WHEN rows_loaded = 0 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
    min(record_number) FILTER (fault IS NOT NULL) AS error_record_number,
    arg_min(fault, record_number) FILTER (fault IS NOT NULL) AS first_fault
FROM (SELECT *, strlen(file_text) AS file_size FROM ({_ROUTED_FILES})) files LEFT JOIN ({_VALIDATED_RECORDS}) USING (file_path)
WHERE files.target_table IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6"""

_OUTCOME_COLUMNS = (
    "file_path, target_table, file_size, rows_parsed, rows_loaded, error_count, status"
)


def loaded_rows(table: str, file_filter: str = "true") -> str:
    """Build SQL for the bronze rows loaded from files matching `file_filter`, with `file_path` and `loaded_at`."""
    fields = enumerate(BRONZE_FIELDS[table].items(), 1)
    select_list = ", ".join(
        f'{_cast_field_sql(position, data_type)} AS "{name}"'
        for position, (name, data_type) in fields
    )
    return f"""
    SELECT file_path, {select_list}, arrived_at AS loaded_at FROM ({_VALIDATED_RECORDS}) WHERE target_table = '{table}' AND {file_filter}
    QUALIFY fault IS NULL AND (on_error = 'CONTINUE' OR count(fault) OVER (PARTITION BY file_path) = 0)"""


def feed_rows(table: str) -> str:
    return f"""SELECT * EXCLUDE (loaded_at) FROM ({loaded_rows(table, "on_error = 'SKIP_FILE'")})"""


ROUTE_STAGED_FILES = (
    f"SELECT file_path, stage, target_table, on_error FROM ({_ROUTED_FILES})"
)

AUTO_INGEST_FEEDS = (
    f"SELECT {_OUTCOME_COLUMNS} FROM ({_LOAD_HISTORY}) WHERE on_error = 'SKIP_FILE'"
)

LOAD_UPLOADS = (
    f"SELECT {_OUTCOME_COLUMNS} FROM ({_LOAD_HISTORY}) WHERE on_error = 'CONTINUE'"
)

INGEST_TITLE_FILES = feed_rows("title_basics")

INGEST_METADATA_FILES = feed_rows("movies_metadata")

INGEST_RATING_FILES = feed_rows("ml_ratings")

UPLOAD_CATALOG_TO_SILVER = clean_catalog(f"({loaded_rows('show_catalog')})")

# Equivalent to `capture_load_errors` without the error code and error message.
FIRST_LOAD_ERRORS = f"""
SELECT file_path, stage AS source_stage, target_table, status, error_record_number,
    first_fault[1] AS error_column_name, first_fault[2] AS rejected_value
FROM ({_LOAD_HISTORY}) WHERE status != 'SUCCESS' AND arrived_at >= {NOW} - INTERVAL 1 HOUR"""

LOAD_FAILURE_ALERT = f"""
SELECT 'load_failure' AS alert, count(*) > 0 AS fired, count(*)::DOUBLE AS observed, {NOW} AS evaluated_at
FROM ({FIRST_LOAD_ERRORS}) WHERE status IN ('FAILED')"""

FEED_FAILURE_ALERT = (
    f"{LOAD_FAILURE_ALERT} AND split_part(file_path, '/', 1) NOT LIKE '%upload'"
)

REJECTED_UPLOAD_RECORDS = f"""
SELECT file_path, target_table, fault[1] AS error_column_name, fault[2] AS rejected_value
FROM ({_VALIDATED_RECORDS}) WHERE on_error = 'CONTINUE' AND fault IS NOT NULL"""

RECENT_LOADS = f"""
SELECT {_OUTCOME_COLUMNS}, arrived_at, error_record_number FROM ({_LOAD_HISTORY}) WHERE arrived_at >= {NOW} - INTERVAL 24 HOUR"""

LOADED_PER_ROUTE = f"""
SELECT stage, target_table, sum(rows_loaded) AS row_count, max(arrived_at) AS last_loaded
FROM ({_LOAD_HISTORY}) WHERE rows_loaded > 0 GROUP BY ALL"""
