"""Exact time arithmetic on epoch microseconds, independent of any time zone setting."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(dt) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def floor_datetime(dt: datetime, step: timedelta) -> datetime:
    """Round ``dt`` down to a multiple of ``step``."""
    return EPOCH + (as_utc(dt) - EPOCH) // step * step


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def between(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Return whether ``timestamp_col`` is between ``start`` and ``end``, inclusive."""
    return col(timestamp_col).between(timestamp_lit(start), timestamp_lit(end))


def floor_to(timestamp_col: Column | str, step: timedelta) -> Column:
    """Round ``timestamp_col`` down to a multiple of ``step``."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(step // MICROSECOND)))


def ceil_to(timestamp_col: Column | str, step: timedelta) -> Column:
    """Round ``timestamp_col`` up to a multiple of ``step``."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros + pmod(-micros, lit(step // MICROSECOND)))


def timestamp_sequence(start: Column, end: Column, step: timedelta) -> Column:
    """Return an array of timestamps from ``start`` to ``end``, or null if ``start`` is after ``end``."""
    return when(start <= end, sequence(start, end, lit(step)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hour_start(timestamp_col: Column | str = "event_timestamp") -> Column:
    """Truncate ``timestamp_col`` to the hour, aliased as ``hour_start``."""
    return floor_to(timestamp_col, HOUR).alias("hour_start")


def event_date(timestamp_col: Column | str = "event_timestamp") -> Column:
    """Return the date of ``timestamp_col``, aliased as ``event_date``. Assumes a UTC session."""
    return to_date(timestamp_col).alias("event_date")
