"""Read plain or gzipped CSV and TSV files, mapping fields to bronze table columns by position.

All files are processed the same way regardless of size: read as lines, merge lines split by a quoted line break, then
split each record into fields. Spark's CSV reader is not used because it limits the number of fields and only supports
multiline records by reading each file in a single task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstrata.concurrency import run_in_parallel
from filmstrata.functions.parsing import try_number_sql
from filmstrata.operators.rows import union_all
from filmstrata.session import create_small_df
from filmstrata.sources.exports import escape_glob
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.routing import TAB_SEPARATED_TABLES
from filmstrata.sources.schemas import BRONZE_FIELDS
from filmstrata.sources.scratch import materialize

MANY_FILES_THRESHOLD = 16

# Coalesce small input files to avoid writing many small Parquet files. Gzip files are not splittable, so their
# lines are written to multiple part files that can be parsed in parallel.
MIN_TASK_BYTES = 4 * 1024 * 1024
FILE_OPEN_COST_BYTES = 64 * 1024
LINES_PER_PART = 250_000

_IS_TAB_SEPARATED = f"_table IN {tuple(sorted(TAB_SEPARATED_TABLES))}"
_LINEAGE_COLUMNS = ("_table", "_file", "_block", "_place")
_BLOCK_LAYOUT_SCHEMA = (
    "_file bigint, _block bigint, _shift bigint, _header bigint, _spanning boolean"
)

# Field values that are treated as null.
_NULL_MARKERS = r"('', 'NULL', r'\N')"

# A quote only opens at the start of a field. Quotes elsewhere, and anything after the closing quote, are literal text.
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = f",((?:{_QUOTED_PREFIX_PATTERN})?+[^,]*+)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)

# Spark and Hadoop error message fragments that indicate a missing file or a corrupt archive.
_UNREADABLE_FILE_ERRORS = (
    "PATH_NOT_FOUND",
    "FILE_NOT_EXIST",
    "not a gzip file",
    "incorrect header check",
    "gzip stream CRC failure",
    "Unexpected end of input stream",
)


def store_lines(
    spark: SparkSession, sizes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Materialize file lines as scratch Parquet for `parse_records`. `sizes` maps each bronze table to {URI: bytes}."""

    def read_table_lines(table: str) -> DataFrame:
        num_partitions = math.ceil(
            sum(size + FILE_OPEN_COST_BYTES for size in sizes[table].values())
            / MIN_TASK_BYTES
        )
        return (
            _read_lines(spark, sorted(sizes[table]))
            .selectExpr(
                f"'{table}' AS _table",
                f"{file_id('_metadata.file_path')} AS _file",
                "_metadata.file_block_start AS _block",
                "monotonically_increasing_id() AS _place",
                "value AS _text",
            )
            .coalesce(num_partitions)
        )

    # Each partition holds a single table, so filtering on one table can skip the other tables' files.
    lines_df = union_all(
        run_in_parallel(spark, (partial(read_table_lines, table) for table in sizes))
    )
    return materialize(lines_df, maxRecordsPerFile=LINES_PER_PART)


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse stored lines into records with a target `_table` and a `_fields` array.

    Skips empty lines and each file's header (its first non-empty record). Each row includes lineage columns: `_file`
    (the `file_id`), `_block` (the input split) and `_place` (the record's first line number). `_error` describes the
    first field that cannot be cast to its column's type, or is null if there is none.
    """
    blocks = list(_compute_block_layouts(lines_df))
    # Materialize the layout so that downstream query plans don't embed a row for every file.
    layout_df = materialize(
        create_small_df(lines_df.sparkSession, blocks, _BLOCK_LAYOUT_SCHEMA).coalesce(1)
    )
    joined_df = lines_df.join(F.broadcast(layout_df), ["_file", "_block"])
    text_df = joined_df.withColumn("_place", F.expr("_place + _shift"))
    if any(block["_spanning"] for block in blocks):
        text_df = union_all(
            [
                text_df.where("NOT _spanning"),
                materialize(_merge_multiline_records(text_df.where("_spanning"))),
            ]
        )
    data_df = text_df.where("_place > _header AND _text NOT IN ('', char(13))")
    return data_df.selectExpr(*_LINEAGE_COLUMNS, f"{_fields()} AS _fields").selectExpr(
        "*", f"{_first_error_sql()} AS _error"
    )


def cast_to_table_schema(
    records_df: DataFrame, table: str, *passthrough_cols: str
) -> DataFrame:
    """Cast record fields to the schema of `table`. Missing fields become null and extra fields are dropped."""
    fields = BRONZE_FIELDS[table]
    raw_df = records_df.selectExpr(
        *passthrough_cols,
        *(f"{_field_sql(index)} AS `{name}`" for index, name in enumerate(fields)),
    )
    cast_exprs = (
        f"`{name}`" if dtype == "string" else try_number_sql(name, dtype)
        for name, dtype in fields.items()
    )
    return raw_df.selectExpr(*passthrough_cols, *cast_exprs).toDF(
        *passthrough_cols, *fields
    )


def file_id(uri_expr: str) -> str:
    """Return SQL that hashes a file URI to an ID for use within a batch, as the URI is longer than most records."""
    return f"xxhash64({uri_expr})"


def is_unreadable(uri: str, message: str) -> bool:
    """Return whether an error message reports this file as corrupt or missing, in which case a retry won't help."""
    path = uri.partition(":")[2]
    return (f"{path}. " in message or f"{unquote(path)}. " in message) and any(
        error in message for error in _UNREADABLE_FILE_ERRORS
    )


def _read_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read lines from exactly these files, using folder paths where possible because they are much faster to list."""
    files_by_folder = defaultdict(list)
    for path in map(unquote, uris):
        files_by_folder[path.rpartition("/")[0]].append(path)

    def is_fully_selected(folder: str) -> bool:
        return len(files_by_folder[folder]) == FileSystem(spark, folder).entry_count(
            folder
        )

    full_folders = {
        folder
        for folder, files in files_by_folder.items()
        if len(files) > MANY_FILES_THRESHOLD and is_fully_selected(folder)
    }
    paths = [
        *full_folders,
        *(
            path
            for folder, files in files_by_folder.items()
            if folder not in full_folders
            for path in files
        ),
    ]
    lines_df = spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    # Recheck now that the reader has listed the folders: files that arrived in the meantime belong to a later batch.
    return (
        lines_df
        if all(map(is_fully_selected, full_folders))
        else _read_lines(spark, uris)
    )


def _has_unclosed_quote(line_expr: str) -> str:
    """Return a SQL predicate that checks whether a line ends inside a quoted field."""
    return f"""(contains({line_expr}, '"') AND {line_expr} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')"""


def _compute_block_layouts(lines_df: Mapping[str, DataFrame]) -> Iterator[dict]:
    """Yield each block's `_shift` (the offset from `_place` to line number) along with file-level metadata.

    `_header` is the header's line number, and `_spanning` is whether the file may contain multiline records.
    """
    block_stats_df = lines_df.groupBy("_file", "_block").agg(
        F.expr("min(_place) AS start"),
        F.expr("count(*) AS lines"),
        F.expr("min(IF(_text IN ('', char(13)), NULL, _place)) AS first_filled"),
        F.expr(
            f"bool_or(NOT {_IS_TAB_SEPARATED} AND {_has_unclosed_quote('_text')}) AS open"
        ),
    )
    for _, file_blocks in groupby(
        sorted(block_stats_df.collect()), lambda block: block["_file"]
    ):
        file_blocks, next_line, header_line = list(file_blocks), 1, None
        is_multiline = any(block.open for block in file_blocks)
        for block in file_blocks:
            offset = next_line - block.start
            next_line = next_line + block.lines
            if header_line is None and block.first_filled is not None:
                header_line = block.first_filled + offset
            yield {
                **block.asDict(),
                "_shift": offset,
                "_header": header_line,
                "_spanning": is_multiline,
            }


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines that belong to the same record. A quote that is never closed ends at the end of its line.

    Each line is evaluated twice, assuming it starts outside and then inside quotes. If both results agree, the line
    resets the quote state; otherwise it either toggles or preserves it. Only these two flags, for lines containing
    a quote, need to be sorted per file, so the line text stays distributed.
    """
    file_window = Window.partitionBy("_file").orderBy("_place")
    stays_open_sql = _has_unclosed_quote("""'"' || _text""")
    quoted_df = lines_df.where(F.col("_text").contains('"'))
    flags_df = quoted_df.selectExpr(
        "_file",
        "_place",
        f"INT({_has_unclosed_quote('_text')}) AS opens",
        f"INT({stays_open_sql}) AS stays",
    )
    toggles_df = flags_df.withColumn(
        "flips", F.count_if(F.expr("opens > stays")).over(file_window)
    )
    last_reset = F.last(
        F.expr("IF(opens = stays, opens + flips, NULL)"), ignorenulls=True
    ).over(file_window)
    states_df = toggles_df.withColumn(
        "inside", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1
    )
    transitions_df = states_df.withColumn(
        "was_inside", F.lag("inside", 1, False).over(file_window)
    ).where("inside != was_inside")
    spans_df = transitions_df.withColumn(
        "last", F.lead("_place").over(file_window)
    ).where("inside")
    span_lines_df = spans_df.selectExpr(
        "_file", "_place AS _first", "explode(sequence(_place, last)) AS _place"
    )
    joined_df = lines_df.join(span_lines_df, ["_file", "_place"], "left")
    return (
        joined_df.groupBy(
            "_table",
            "_file",
            "_header",
            F.coalesce("_first", "_place").alias("_record"),
        )
        .agg(
            F.expr("min(_block) AS _block"),
            F.expr("listagg(_text, char(10)) WITHIN GROUP (ORDER BY _place) AS _text"),
        )
        .withColumnRenamed("_record", "_place")
    )


def _fields() -> str:
    """Return SQL that splits a record into enough fields for the widest bronze table."""
    max_fields = max(map(len, BRONZE_FIELDS.values()))
    record_sql = "IF(endswith(_text, char(13)), left(_text, length(_text) - 1), _text)"
    raw_fields_sql = f"slice(regexp_extract_all(',' || {record_sql}, r'{_FIELD_AFTER_COMMA_PATTERN}'), 1, {max_fields})"
    unquote_sql = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE WHEN {_IS_TAB_SEPARATED} THEN split({record_sql}, char(9), {max_fields + 1})
        WHEN contains(_text, '"') THEN transform({raw_fields_sql}, field -> {unquote_sql})
        ELSE split({record_sql}, ',', {max_fields + 1}) END"""


def _field_sql(index: int | str, fields_expr: str = "_fields") -> str:
    return f"IF(get({fields_expr}, {index}) IN {_NULL_MARKERS}, NULL, get({fields_expr}, {index}))"


def _first_error_sql() -> str:
    """Return SQL for `_error`. Column types are embedded as literals so that a single plan validates all tables."""
    typed_columns = {
        table: [
            (index, name, dtype)
            for index, (name, dtype) in enumerate(fields.items())
            if dtype != "string"
        ]
        for table, fields in BRONZE_FIELDS.items()
    }
    dtypes = sorted(
        {dtype for columns in typed_columns.values() for _, _, dtype in columns}
    )
    cast_checks_sql = " ".join(
        f"WHEN '{dtype}' THEN {try_number_sql('value', dtype)} IS NULL"
        for dtype in dtypes
    )
    is_invalid_sql = f"exists(array({_field_sql('it.col1', 'fields')}), value -> value IS NOT NULL AND CASE it.col3 {cast_checks_sql} END)"
    columns_sql = _case_by_table_sql(
        {
            table: [f"struct{column}" for column in columns]
            for table, columns in typed_columns.items()
            if columns
        }
    )
    names_sql = _case_by_table_sql(
        {table: map(repr, fields) for table, fields in BRONZE_FIELDS.items()}
    )
    field_map_sql = f"map_from_entries(transform({names_sql}, (name, place) -> (name, {_field_sql('place', 'fields')})))"
    record_sql = (
        f"to_json(map_filter({field_map_sql}, (name, text) -> text IS NOT NULL))"
    )
    error_sql = f"named_struct('column', it.col2, 'value', fields[it.col1], 'record', {record_sql})"
    errors_sql = (
        f"transform(filter({columns_sql}, it -> {is_invalid_sql}), it -> {error_sql})"
    )
    # Reference `_fields` only once, because Catalyst inlines the whole split expression during predicate pushdown.
    return f"transform(array(_fields), fields -> get({errors_sql}, 0))[0]"


def _case_by_table_sql(items_by_table: Mapping[str, Iterable[str]]) -> str:
    cases = (
        f"WHEN '{table}' THEN array({', '.join(items)})"
        for table, items in items_by_table.items()
    )
    return f"CASE _table {' '.join(cases)} END"
