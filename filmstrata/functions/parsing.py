"""Strict string parsers. Each takes a column name and returns null for invalid input.

Spark's casts accept values that are invalid in these feeds (`1.5d`, `NaN`, a bare year as a date), so input is
validated with a regex first. No parser depends on ANSI mode, the time parser policy or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]{1,18}\z"
_NUMBER = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
_ISO_DATE = r"^ *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *\z"
_LONG_DATE = r"^ *([A-Za-z]+) ([0-9]{1,2}), ((?!0000)[0-9]{4}) *\z"
_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"


def try_number_sql(column: str, data_type: str) -> str:
    """Build a SQL expression that parses a numeric string as `bigint`, `double` or `decimal(p,s)`.

    The value is rounded half away from zero to the type's scale, and is null if the result overflows. As a
    `bigint`, `81.0` is 81, `92.5` is 93 and `2.5e6` is 2500000.
    """
    quoted = f"`{column}`"
    double_sql = f"try_cast({quoted} AS DOUBLE)"
    if data_type == "double":
        return f"IF({quoted} RLIKE r'{_NUMBER}' AND abs({double_sql}) < DOUBLE('Infinity'), {double_sql}, NULL)"
    if data_type == "bigint":
        rounded_sql = try_number_sql(column, "decimal(19,0)")
        return f"IF({quoted} RLIKE r'{_DIGITS}', try_cast({quoted} AS BIGINT), try_cast({rounded_sql} AS BIGINT))"
    # Rescaling a value such as 1e-99999999 would take minutes, and it rounds to zero at every scale Spark supports.
    return f"IF({quoted} RLIKE r'{_NUMBER}', try_cast(IF(abs({double_sql}) < 1e-40, '0', {quoted}) AS {data_type}), NULL)"


def try_integer(column: str) -> Column:
    return F.expr(try_number_sql(column, "bigint"))


def try_double(column: str) -> Column:
    return F.expr(try_number_sql(column, "double"))


def try_iso_date(column: str) -> Column:
    """Parse a valid calendar date formatted like `2004-03-07` or `2004-3-7`."""
    return F.expr(
        f"IF(`{column}` RLIKE r'{_ISO_DATE}', try_cast(`{column}` AS DATE), NULL)"
    )


def try_long_date(column: str) -> Column:
    """A real calendar date written as `September 5, 2021`, with the month in any case."""
    month, day, year = (
        f"regexp_extract(`{column}`, r'{_LONG_DATE}', {group})" for group in (1, 2, 3)
    )
    iso_date_sql = f"concat_ws('-', {year}, STRING(find_in_set(lower({month}), '{_MONTHS}')), {day})"
    return F.expr(
        f"IF(`{column}` RLIKE r'{_LONG_DATE}', try_cast({iso_date_sql} AS DATE), NULL)"
    )
