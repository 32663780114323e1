"""Shared helpers for building the DuckDB reference queries.

The queries use straightforward SQL (window functions, pairwise joins and recursion) and share no code with
the Spark plans that the tests compare them against.
"""

NOW = "TIMESTAMP '2024-01-31 12:00:00'"
MONTH_START = "TIMESTAMP '2024-01-01 00:00:00'"
BRONZE_TABLES = (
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

_STRING = """(?:''[^'']*''|"[^"]*")"""
_MEMBER = f"{_STRING} *: *(?:{_STRING}|-?[0-9.]+|null|true|false)"
_OBJECT = f"[{{] *(?:{_MEMBER}(?: *, *{_MEMBER})*)? *[}}]"


def union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def number(expr: str, sql_type: str = "DECIMAL(38,12)") -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def integer(expr: str) -> str:
    return f"TRY_CAST(round({number(expr)}) AS BIGINT)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero using integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled_ratio = f"(sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor})))"
    return (
        f"({scaled_ratio}::DOUBLE / {10**scale})"
        if scale
        else f"{scaled_ratio}::BIGINT"
    )


def mean(expr: str, scale: int, decimals: int = 0) -> str:
    """Build SQL for the exactly rounded mean of values with at most `decimals` decimal places."""
    return rounded_ratio(
        f"sum(round({expr} * {10**decimals})::HUGEINT)",
        f"count({expr}) * {10**decimals}",
        scale,
    )


def json_array_names(expr: str) -> str:
    """Build SQL to extract the `name` values from a JSON array of objects, accepting single or double quotes."""
    names = f"""regexp_extract_all({expr}, '[''"]name[''"] *: *({_STRING})', 1)"""
    is_array = (
        rf"regexp_full_match({expr}, ' *\[ *(?:{_OBJECT}(?: *, *{_OBJECT})*)? *\] *')"
    )
    return f"CASE WHEN {is_array} THEN [quoted[2:-2] FOR quoted IN {names}] END"


def pieces(expr: str, separator: str) -> str:
    return f"[trim(piece, ' ') FOR piece IN string_split({expr}, '{separator}')]"


def top_k_sql(
    query: str, order_by: str, k: int, per: str = "", rank_col: str = "position"
) -> str:
    """Build SQL for the top `k` rows, overall or `per` group, with `rank_col` first. DuckDB sorts nulls last."""
    window = f"{f'PARTITION BY {per}' if per else ''} ORDER BY {order_by}"
    return f'SELECT (row_number() OVER ({window}))::INTEGER AS "{rank_col}", * FROM ({query}) QUALIFY "{rank_col}" <= {k}'


def union_named_lists(**statements: str) -> str:
    return union_all(
        f"SELECT '{name}' AS list_name, * FROM ({query})"
        for name, query in statements.items()
    )
