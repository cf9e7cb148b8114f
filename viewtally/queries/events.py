"""Queries that set up, load, scan and clean up the events table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_format,
    lit,
)

from viewtally.functions.events import flat_event_columns, is_identified, is_like
from viewtally.functions.times import HOUR, as_utc, timestamp_lit
from viewtally.jobs import event_tables, restatements
from viewtally.operators import events
from viewtally.operators.messages import validate_messages, valid_events
from viewtally.operators.metrics import hourly_metrics
from viewtally.queries.instants import CLEANUP_TIME, SNAPSHOT_TIME
from viewtally.sources.day_table import LOAD_ID_COLUMN, DayPartitionedTable
from viewtally.sources.inputs import read_input
from viewtally.sources.warehouse import Warehouse


def load_events_table(warehouse: Warehouse, data_dir: str) -> DayPartitionedTable:
    """Load the input events into the warehouse's events table and return the table."""
    table = warehouse.events()
    event_tables.append_events(
        table, read_input(warehouse.spark, data_dir, "raw_events"), "initial"
    )
    return table


def setup_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, load the events, rerun setup, and summarize stored events by day and type."""
    warehouse = Warehouse.scratch(spark)
    event_tables.setup_tables(warehouse)
    load_events_table(warehouse, data_dir)
    table, _ = event_tables.setup_tables(warehouse)
    event_count, first_event, last_event = _event_summary_aggregates()
    video_count = count_distinct("video_id").alias("videos")
    return (
        table.read()
        .groupBy("event_date", "event_type")
        .agg(event_count, video_count, first_event, last_event)
    )


def partition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events organized by day, video and type, and read them back with their partition date."""
    table = load_events_table(Warehouse.scratch(spark), data_dir)
    return table.read().select("event_date", *flat_event_columns())


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid messages to the events table and summarize its events by day and load."""
    table = load_events_table(Warehouse.scratch(spark), data_dir)
    valid_df = valid_events(
        validate_messages(read_input(spark, data_dir, "event_messages"))
    )
    event_tables.append_events(table, valid_df, "messages")
    return (
        table.read().groupBy("event_date", "load_id").agg(*_event_summary_aggregates())
    )


def scan_events_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the events from ``start`` to ``end`` inclusive, defaulting to the last hour."""
    return events.scan_range(read_input(spark, data_dir, "raw_events"), end, start)


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CLEANUP_TIME,
    retention_days: int = 7,
) -> DataFrame:
    """Delete expired events from a copy of the table and return the retained events."""
    table = load_events_table(Warehouse.scratch(spark), data_dir)
    event_tables.delete_expired(table, as_of, retention_days)
    return table.read().select("event_date", *flat_event_columns())


def retention_cleanup_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CLEANUP_TIME,
    retention_days: int = 7,
) -> DataFrame:
    """Run the daily cleanup and summarize the retained events by day and video."""
    retained_df = retention_cleanup(spark, data_dir, as_of, retention_days)
    return retained_df.groupBy("event_date", "video_id").agg(
        *_event_summary_aggregates()
    )


def dedup_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, write the result to a table and return its rows."""
    table = Warehouse.scratch(spark).distinct_events()
    event_tables.write_distinct_events(read_input(spark, data_dir, "raw_events"), table)
    return table.read().select(*flat_event_columns(), "received_at", "copies")


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag by day and device."""
    return events.arrival_lag_report(read_input(spark, data_dir, "raw_events"))


def consolidate_event_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME - 12 * HOUR
) -> DataFrame:
    """Write one load per arrival hour, compact completed days at ``as_of``, and return rows with load counts."""
    table = Warehouse.scratch(spark).events()
    events_df = read_input(spark, data_dir, "raw_events").withColumn(
        "message_id", lit(None).cast("bigint")
    )
    load_id = date_format("received_at", "yyyyMMdd'T'HH")
    is_before_cutoff = col("received_at") < timestamp_lit(as_of)
    table.append_loads(events_df.filter(is_before_cutoff), load_id)
    event_tables.compact_daily_loads(table, as_utc(as_of).date())
    table.append_loads(events_df.filter(~is_before_cutoff), load_id)
    stored_df = table.read()
    load_counts_df = stored_df.groupBy("event_date").agg(
        count_distinct(LOAD_ID_COLUMN).alias("day_loads")
    )
    joined_df = stored_df.join(broadcast(load_counts_df), "event_date")
    return joined_df.select(
        "event_date", "day_loads", *flat_event_columns(), "received_at"
    )


def archive_expiring_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CLEANUP_TIME,
    retention_days: int = 7,
) -> DataFrame:
    """Archive expiring events to the hourly history and delete them, using copies of both tables."""
    warehouse = Warehouse.scratch(spark)
    history_table = warehouse.hourly_history()
    history_table.append(read_input(spark, data_dir, "hourly_history"))
    return restatements.archive_expiring(
        load_events_table(warehouse, data_dir), history_table, as_of, retention_days
    )


def erase_user_events(
    spark: SparkSession, data_dir: str, min_likes: int = 10
) -> DataFrame:
    """In a table copy, erase users with at least ``min_likes`` likes on one video and restate affected hours."""
    warehouse = Warehouse.scratch(spark)
    events_table = load_events_table(warehouse, data_dir)
    hourly_table = warehouse.hourly_metrics()
    hourly_table.append(hourly_metrics(events_table.read()))
    like_counts_df = (
        events_table.read()
        .filter(is_like() & is_identified())
        .groupBy("user_id", "video_id")
        .count()
    )
    return restatements.erase_users(
        events_table, hourly_table, like_counts_df.filter(col("count") >= min_likes)
    )


def _event_summary_aggregates() -> list[Column]:
    return [
        count("*").alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    ]
