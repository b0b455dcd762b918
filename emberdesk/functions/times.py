"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Several Spark built-ins convert through the session time zone and are off by an hour around
daylight saving time (DST) transitions. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    return _seconds_between(start, end).cast("double") / unit.total_seconds()


def epoch_micros(time: Column) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    return (_seconds_between(timestamp_literal(EPOCH), time) * 1_000_000).cast("bigint")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp string with a time zone offset into UTC, returning null if invalid."""
    since_epoch = F.unix_micros(text.try_cast("timestamp")) * F.lit(MICROSECOND)
    return timestamp_literal(EPOCH) + since_epoch


def epoch_day(time: Column) -> Column:
    """Return the timestamp's date as days since the Unix epoch."""
    return F.unix_date(time.cast("date"))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def month_number(time: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(time) * 12 + F.month(time)


def hour_start(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.hour(time) * F.lit(HOUR)


def clock_text(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)
