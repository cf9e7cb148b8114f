"""Batch and streaming queries for sliding windows and the recent event buffer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.times import MINUTE
from viewtally.jobs.restatements import correct_windows, publish_windows
from viewtally.operators import windows
from viewtally.operators.messages import validate_messages, valid_events
from viewtally.queries.instants import LOG_END, SNAPSHOT_TIME
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.closed_windows import ClosedWindowCountsJob
from viewtally.streaming.ingest import LateEventRoutingJob, RecentEventBufferJob
from viewtally.streaming.windows import (
    LiveMetricsJob,
    LiveViewersJob,
    WindowGroupingJob,
    TrendingVideosJob,
)


def sliding_window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid message and per-video sliding window, in batch mode for backfills."""
    return windows.assign_messages_to_windows(
        valid_events(_read_validated_messages(spark, data_dir))
    )


def stream_window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the message stream by video and sliding window, and return the stored groups."""
    source = stream_input(spark, data_dir, "event_messages")
    return WindowGroupingJob(Warehouse.scratch(spark)).catch_up(source).read()


def live_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compute metrics for each video's latest closed window in batch mode."""
    return windows.live_metrics(
        valid_events(_read_validated_messages(spark, data_dir)), as_of
    )


def stream_live_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Publish each video's latest closed window from the message stream and return the stored metrics."""
    source = stream_input(spark, data_dir, "event_messages")
    return (
        LiveMetricsJob(Warehouse.scratch(spark), clock=lambda: as_of)
        .catch_up(source)
        .table.read()
    )


def recent_event_buffer(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Buffer deduplicated recent payloads from the message stream and return the buffer."""
    job = RecentEventBufferJob(Warehouse.scratch(spark), clock=lambda: as_of)
    return job.catch_up(stream_input(spark, data_dir, "event_messages")).table.read()


def window_events(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Return each video's deduplicated recent payloads in chronological order."""
    entries = windows.to_buffer_entries(_read_validated_messages(spark, data_dir))
    return windows.collect_buffer_payloads(
        windows.filter_recent_entries(entries, as_of)
    )


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top-N videos per sliding window of the event stream and return the rankings."""
    source = stream_input(spark, data_dir, "raw_events")
    return TrendingVideosJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream and return the side table of late events that missed windows."""
    source = stream_input(spark, data_dir, "raw_events")
    late_events = (
        LateEventRoutingJob(Warehouse.scratch(spark)).catch_up(source).table.read()
    )
    return late_events.select(
        "video_id",
        "event_timestamp",
        "event_type",
        "user_id",
        "received_at",
        "missed_windows",
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Emit final counts per video and window, and return them with open-window and late-event counts."""
    source = stream_input(spark, data_dir, "raw_events")
    return (
        ClosedWindowCountsJob(Warehouse.scratch(spark), clock=lambda: as_of)
        .catch_up(source)
        .read()
    )


def correct_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write windows as originally published, restate those with late events, and compare the versions."""
    events = read_input(spark, data_dir, "raw_events")
    table = Warehouse.scratch(spark).window_metrics()
    publish_windows(events, table)
    return correct_windows(events, table)


def read_video_buffers(
    spark: SparkSession, data_dir: str, stored_at: datetime = LOG_END
) -> DataFrame:
    """Write the recent event buffer, then read it for each requested video as of two minutes later."""
    job = RecentEventBufferJob(Warehouse.scratch(spark), clock=lambda: stored_at)
    requests = read_input(spark, data_dir, "request_log").filter("endpoint = 'current'")
    return job.catch_up(stream_input(spark, data_dir, "event_messages")).events_of(
        requests, stored_at + 2 * MINUTE
    )


def approx_live_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate viewer counts per video and sliding window from the event stream."""
    source = stream_input(spark, data_dir, "raw_events")
    return (
        LiveViewersJob(Warehouse.scratch(spark))
        .catch_up(source)
        .table.read()
        .drop("sketch")
    )


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_messages(read_input(spark, data_dir, "event_messages"))
