"""Parse string-encoded lists and serialize rows to JSON."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(text: Column | str, separator: str) -> Column:
    """Split a delimited string and trim spaces from each item, preserving empty and duplicate items."""
    return F.transform(F.split(text, re.escape(separator)), lambda item: F.trim(item))


def json_names(column: str) -> Column:
    """The non-null names in a list like `[{'id': 1, 'name': 'Drama'}]`; null if the text is no such list."""
    # from_json also accepts a single object and ignores trailing content. To reject both, wrap the input in an outer
    # array and require it to be followed directly by a sentinel that cannot occur in the input.
    sentinel = f"md5(`{column}`)"
    wrapped = f"""'[' || `{column}` || ', [{{"name": "' || {sentinel} || '"}}]]'"""
    parsed = f"from_json({wrapped}, 'array<array<struct<name:string>>>')"
    names = f"IF(size(lists) = 2 AND lists[1].name = array({sentinel}), array_compact(lists[0].name), NULL)"
    return F.expr(f"transform(array({parsed}), lists -> {names})[0]")


def stripped_names(column: str) -> Column:
    """Extract the names from a JSON-like list by stripping its punctuation.

    Unlike `json_names`, this tolerates truncated or malformed input, but may leave unparsed fragments in the result.
    """
    stripped = F.regexp_replace(
        F.translate(column, "[]{}'\"", ""), "id: [0-9]+, name: ", ""
    )
    return F.array_remove(pieces(stripped, ","), "")


def row_json(columns: Iterable[str]) -> Column:
    """Serialize the given columns to a JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
