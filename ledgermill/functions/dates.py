"""Helpers for budget months and load timestamps, independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    month,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from ledgermill.schema import MONTH

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Names of the month columns in matrix reports, by month number.
MONTH_COLUMNS = {number: f"m{number:02d}" for number in range(1, 13)}


def parse_month_sql(column: str) -> str:
    """Build SQL that parses a six-digit ``yyyyMM`` (year 1 or later) to the month's first day, or null if invalid.

    This runs on every bronze scan, and casting ``yyyy-MM`` is cheaper than a regex or a date parser.
    The guard rejects input that the cast would accept: other lengths, year 0 and trailing whitespace.
    """
    guard = f"octet_length({column}) = 6 AND {column} >= '0001' AND substring({column}, 6, 1) BETWEEN '0' AND '9'"
    return f"CASE WHEN {guard} THEN try_cast(overlay({column} PLACING '-' FROM 5 FOR 0) AS date) END"


def pivot_by_month(agg_func: Callable[[Column], Column], value: Column) -> list[Column]:
    """Return one aggregate of ``value`` per calendar month, aliased using ``MONTH_COLUMNS``."""
    return [
        agg_func(when(month(MONTH) == number, value)).alias(name)
        for number, name in MONTH_COLUMNS.items()
    ]


def month_index(date: Column | str) -> Column:
    """Return a sequential index for a date's month, so that differences count calendar months."""
    return year(date) * 12 + month(date)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return trunc(utc_date(timestamp), "month")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be subject to DST in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Collected timestamps arrive as naive local times, which are ambiguous when DST ends.
    """
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def utc_months_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the UTC calendar months from ``start`` to ``end``, inclusive."""
    return sequence(utc_month(start), utc_month(end), expr("INTERVAL 1 MONTH"))


def time_bucket(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(unix_micros(timestamp) / (bucket_width // timedelta(microseconds=1)))
