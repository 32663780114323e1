"""Array column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column] = lambda left, right: left + right,
) -> Column:
    """Compute the cumulative sum of an array, or its inclusive scan with another associative `combine` function.

    Each step doubles the stride, for O(n log n) total work. Appending to an array in `aggregate` would be O(n^2).
    """
    steps = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return F.aggregate(
        F.transform(steps, lambda step: F.pow(2, step).cast("int")), values, scan_step
    )


def lengths_to_spans(lengths: Column) -> Column:
    """Convert an array of lengths to contiguous (`start`, `end`) spans."""
    return F.zip_with(
        lengths, prefix_scan(lengths), lambda length, end: span(end - length, end)
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code points. Calling `substring` would rescan the text for every span."""

    def extract_span(utf32: Column, bounds: Column) -> Column:
        # Prepend a byte order mark (BOM) so the decoder does not mistake a leading U+FEFF in the text for one.
        with_bom = F.concat(
            F.lit(b"\x00\x00\xfe\xff"),
            F.substr(utf32, bounds.start * 4 + 1, (bounds.end - bounds.start) * 4),
        )
        return F.decode(with_bom, "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )
