"""Exact arithmetic that keeps results independent of partitioning and summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to a decimal wide enough for sums and products that would overflow 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28,0)")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide an integer or decimal by an integer, rounding the exact quotient half away from zero.

    Decimal division rounds to six places, which could turn 0.12499996 into a tie. To avoid double rounding, the
    remainder is subtracted first, truncating the quotient to `scale + 1` places. Returns a `bigint` if `scale`
    is zero and a `double` otherwise, or null if the denominator is zero.
    """
    divisor = F.nullifzero(denominator).cast("decimal(32,0)")
    modulus = divisor * F.lit(Decimal(1).scaleb(-scale - 1))
    rounded = F.round(F.try_divide(numerator - numerator % modulus, divisor), scale)
    return rounded.try_cast("double" if scale else "bigint")


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate non-null values to their mean, rounded with `rounded_ratio`."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def exact_mean(value: Column) -> Column:
    """Aggregate decimals to their unrounded mean as a double, avoiding the limited decimal scale of `avg`."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part.cast("double") * 100, total)


def to_tenths(rating_column: str) -> Column:
    """Convert a rating with one decimal place to integer tenths for fast, exact summation."""
    return F.expr(f"BIGINT(rint(DOUBLE(`{rating_column}`) * 10))")


def mean_of_tenths(total: Column, count: Column) -> Column:
    """Return the mean rating as the double nearest to its exact value, or null if `count` is zero."""
    return F.try_divide(total, count * 10)


def rounded_rating(mean: Column) -> Column:
    """Round a `mean_of_tenths` result to two decimal places, half away from zero.

    This is equivalent to rounding the exact mean: Spark rounds a double's decimal string representation, which
    preserves exact ties, and any other mean of fewer than 10^12 ratings is too far from a tie to be mistaken for one.
    """
    return F.round(mean, 2)
