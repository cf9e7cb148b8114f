"""Setup, loading, retention and compaction for the events table."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewtally.functions.times import DAY, as_utc, timestamp_lit
from viewtally.operators.events import distinct_events
from viewtally.sources.day_table import DayPartitionedTable
from viewtally.sources.warehouse import Warehouse


def setup_tables(
    warehouse: Warehouse,
    events_name: str = "raw_events",
    hourly_name: str = "hourly_metrics",
) -> tuple[DayPartitionedTable, DayPartitionedTable]:
    """Create the events and hourly metrics tables if they do not exist, preserving existing data."""
    return warehouse.events(events_name), warehouse.hourly_metrics(hourly_name)


def append_events(
    table: DayPartitionedTable, events: DataFrame, load_id: str | None = None
) -> str:
    """Append events without deduplicating. Raises if they do not conform to the table schema."""
    if "message_id" not in events.columns:
        events = events.withColumn("message_id", lit(None).cast("bigint"))
    return table.append(events, load_id)


def delete_expired(
    table: DayPartitionedTable, as_of: datetime, retention_days: int
) -> int:
    """Delete rows older than ``retention_days`` at ``as_of`` and return the deleted row count.

    The cutoff is a timestamp, and rows exactly at the cutoff are retained. Earlier day partitions
    are dropped, the partition containing the cutoff is rewritten, and later partitions are not
    read. Works on any day-partitioned table.
    """
    if retention_days < 0:
        raise ValueError(f"retention must not be negative: {retention_days}")
    cutoff = as_utc(as_of) - retention_days * DAY
    is_expired = col(table.layout.time) < timestamp_lit(cutoff)

    table.recover()
    candidate_days = {day for day in table.days() if day <= cutoff.date()}
    expired_counts = (
        table.read_days(candidate_days)
        .filter(is_expired)
        .groupBy(table.layout.day)
        .count()
    )
    expired_per_day = dict(expired_counts.collect())
    table.drop_days(candidate_days - {cutoff.date()})
    if cutoff.date() in expired_per_day:
        table.rewrite({cutoff.date()}, lambda df: df.filter(~is_expired))
    return sum(expired_per_day.values())


def compact_daily_loads(table: DayPartitionedTable, before: date) -> set[date]:
    """Compact each day earlier than ``before`` into a single load and return the compacted days.

    Compacted days still accept late loads, but ignore retries of loads that were already merged.
    """
    table.recover()
    loads_per_day = Counter(partition.day for partition in table.partitions())
    days_to_compact = {
        day for day, count in loads_per_day.items() if count > 1 and day < before
    }
    table.merge_loads(days_to_compact)
    return days_to_compact


def write_distinct_events(events: DataFrame, target_table: DayPartitionedTable) -> None:
    """Write deduplicated events to ``target_table``, overwriting the output of any previous call."""
    target_table.append(distinct_events(events), "distinct")
