"""Queries that read, audit and repair the hourly history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.jobs import rollups
from viewtally.operators import history
from viewtally.operators.events import VideoIds
from viewtally.queries.events import load_events_table
from viewtally.queries.instants import (
    EVENTS_START,
    HISTORY_FIRST_HOUR,
    HISTORY_LAST_HOUR,
    LOG_END,
)
from viewtally.schemas import HOURLY_HISTORY
from viewtally.sources.inputs import read_input
from viewtally.sources.warehouse import Warehouse


def historical_metrics(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_FIRST_HOUR,
    end: datetime = HISTORY_LAST_HOUR,
    video_ids: VideoIds = None,
) -> DataFrame:
    """Aggregate each video's stored hourly rows from ``start`` to ``end``."""
    return history.historical_metrics(
        _read_history(spark, data_dir), start, end, video_ids
    )


def serve_historical_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the video and time range of each logged historical request."""
    requests_df = read_input(spark, data_dir, "request_log").filter(
        col("endpoint") == "historical"
    )
    return history.lookup_range_metrics(requests_df, _read_history(spark, data_dir))


def messages_to_history_job(
    spark: SparkSession,
    data_dir: str,
    start: datetime = EVENTS_START,
    end: datetime = LOG_END,
) -> DataFrame:
    """Ingest messages into a copy of the events table, roll up, and return per-video metrics for the range."""
    warehouse = Warehouse.scratch(spark)
    load_events_table(warehouse, data_dir)
    messages_df = read_input(spark, data_dir, "event_messages")
    return rollups.run_history_pipeline(messages_df, warehouse, "messages", start, end)


def compact_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the history and return it with the original row count per video and hour."""
    table = Warehouse.scratch(spark).hourly_history()
    table.append(_read_history(spark, data_dir))
    duplicates_df = rollups.compact_history(table)
    compacted_df = table.read().select(*HOURLY_HISTORY.names)
    return compacted_df.join(duplicates_df, ["video_id", "hour_start"], "left").fillna(
        1, "stored_rows"
    )


def hourly_history_audit(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = HISTORY_FIRST_HOUR,
    last_hour: datetime = HISTORY_LAST_HOUR,
) -> DataFrame:
    """Return the hours in the expected range that the rollup missed or duplicated."""
    return history.audit_hours(_read_history(spark, data_dir), first_hour, last_hour)


def daily_metrics_all_time(
    spark: SparkSession, data_dir: str, cutover: datetime = EVENTS_START
) -> DataFrame:
    """Build one daily series per video from the hourly history and the stored events."""
    events_df = read_input(spark, data_dir, "raw_events")
    return history.build_all_time_daily_series(
        _read_history(spark, data_dir), events_df, cutover
    )


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily chart series per video, with a running total and a seven-day mean."""
    return history.daily_series_filled(_read_history(spark, data_dir))


def metric_definition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics aggregated from hourly rows with the exact daily values."""
    return history.compare_daily_metrics(read_input(spark, data_dir, "raw_events"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hourly_history")
