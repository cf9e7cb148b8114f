"""Predicates and metric expressions for event rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from viewtally.schemas import EVENT_FIELDS, METADATA

REACTIONS = ("like", "comment", "share")


def is_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return col("event_type").isin(*event_types)


def is_view() -> Column:
    """Return whether the event is a view."""
    return is_type("view")


def is_like() -> Column:
    """Return whether the event is a like."""
    return is_type("like")


def is_counted_view() -> Column:
    """Return whether the event counts towards unique views. An empty user ID counts as a user."""
    return is_view() & col("user_id").isNotNull()


def is_identified() -> Column:
    """Return whether the event has a non-null, non-empty user ID."""
    return col("user_id") != ""


def log_watch_time() -> Column:
    """Return ``log1p(watch_time)`` for use in models, or null if watch time is null or negative."""
    return when(col("watch_time") >= 0, log1p("watch_time"))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def total_view_time() -> Column:
    """Sum the watch time of view events in seconds, returning 0 if there are no non-null values."""
    return total(when(is_view(), col("watch_time")))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or null."""
    return when(col(denominator) != 0, col(numerator) / col(denominator)).otherwise(0.0)


def flat_event_columns() -> list[str]:
    """Return the event columns to ``select`` in order to flatten the metadata struct."""
    top_level_columns = [name for name in EVENT_FIELDS if name != "metadata"]
    return top_level_columns + [f"metadata.{name}" for name in METADATA.names]
