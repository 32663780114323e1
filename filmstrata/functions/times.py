"""Date and time helpers. All timestamps are timezone-naive UTC and independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix timestamps of the first second of year 1 and the last second of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def at(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def since(column: str, now: datetime, **lookback: float) -> Column:
    """Check whether a timestamp is at or after `now` minus `lookback` (e.g. `hours=24`), with no upper bound."""
    return F.col(column) >= at(now - timedelta(**lookback))


def epoch_date(column: str) -> Column:
    """Convert Unix epoch seconds to a UTC date. Returns null outside the years 1 to 9999."""
    epoch_days = f"INT((`{column}` - pmod(`{column}`, 86400)) DIV 86400)"
    return F.expr(
        f"IF(`{column}` BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}, date_from_unix_date({epoch_days}), NULL)"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def boundaries_between(unit: str, start: Column, end: Column) -> Column:
    """Count the `unit` boundaries crossed from `start` to `end`. For example, 00:59 to 01:01 counts as one hour."""

    def units_since_epoch(timestamp: Column) -> Column:
        return F.floor(
            seconds_between(at(datetime(1970, 1, 1)), timestamp) / _UNIT_SECONDS[unit]
        )

    return (units_since_epoch(end) - units_since_epoch(start)).cast("bigint")


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)).cast("bigint")
