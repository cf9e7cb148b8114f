"""Per-video event metrics: hourly, trailing-hour and on-demand aggregations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, when

from viewtally.defaults import WINDOW_SIZE
from viewtally.functions.times import DAY, hour_start, timestamp_lit
from viewtally.jobs import rollups
from viewtally.operators import metrics
from viewtally.operators.events import VideoIds
from viewtally.queries.instants import ALL_TIME, SNAPSHOT_TIME
from viewtally.schemas import HOURLY_HISTORY, HOURLY_MEASURES, HOURLY_METRICS
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.totals import EventCountersJob, HourlyMetricsJob


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, likes, watch time, users and countries per video and clock hour."""
    return metrics.hourly_counts(_read_events(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, engagement rate and average watch time per video and clock hour."""
    return metrics.hourly_metrics(_read_events(spark, data_dir))


def hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all hours into the hourly table and return its contents."""
    hourly_table = Warehouse.scratch(spark).hourly_metrics()
    rollups.roll_up_hours(_read_events(spark, data_dir), hourly_table, *ALL_TIME)
    return hourly_table.read().select(*HOURLY_METRICS.names)


def save_hourly_metrics(
    spark: SparkSession, data_dir: str, written_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append metrics for all hours, tagged with ``written_at``, to the history table and return it."""
    history_table = Warehouse.scratch(spark).hourly_history()
    rollups.append_hourly_run(
        _read_events(spark, data_dir), history_table, written_at, *ALL_TIME
    )
    return history_table.read().select(*HOURLY_HISTORY.names)


def refresh_late_hours(
    spark: SparkSession, data_dir: str, last_run: datetime = SNAPSHOT_TIME - DAY
) -> DataFrame:
    """Populate the hourly table as of ``last_run``, then refresh it with events received since.

    The ``action`` column records whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    events = _read_events(spark, data_dir)
    hourly_table = Warehouse.scratch(spark).hourly_metrics()
    is_new = col("received_at") >= timestamp_lit(last_run)
    rollups.roll_up_hours(events.filter(~is_new), hourly_table, *ALL_TIME)
    rollups.refresh_hours(events, hourly_table, events.filter(is_new))

    action = (
        when(bool_and(is_new), "inserted")
        .when(bool_or(is_new), "updated")
        .otherwise("kept")
    )
    actions = events.groupBy("video_id", hour_start()).agg(action.alias("action"))
    refreshed_df = hourly_table.read().join(actions, ["video_id", "hour_start"], "left")
    return refreshed_df.select(*actions.columns, *HOURLY_MEASURES)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly table from the event stream and return its contents."""
    source = stream_input(spark, data_dir, "raw_events")
    return HourlyMetricsJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def stream_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update cumulative per-video counters from the event stream and return them."""
    source = stream_input(spark, data_dir, "raw_events")
    return EventCountersJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def trailing_hour_metrics(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute per-video metrics and breakdowns for the hour before ``run_ts``."""
    return metrics.flatten_trailing(
        metrics.trailing_hour_metrics(_read_events(spark, data_dir), run_ts)
    )


def save_trailing_metrics(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write nested trailing-hour metrics for a single run at ``run_ts`` and return them flattened."""
    trailing_table = Warehouse.scratch(spark).trailing_metrics()
    rollups.run_trailing_hour(_read_events(spark, data_dir), trailing_table, run_ts)
    return metrics.flatten_trailing(trailing_table.read())


def trailing_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested trailing-hour metrics for every hour boundary and return them flattened."""
    trailing_table = Warehouse.scratch(spark).trailing_metrics()
    rollups.run_trailing_hour(_read_events(spark, data_dir), trailing_table, *ALL_TIME)
    return metrics.flatten_trailing(trailing_table.read())


def recent_metrics(
    spark: SparkSession,
    data_dir: str,
    end: datetime = SNAPSHOT_TIME,
    length: timedelta = WINDOW_SIZE,
    video_ids: VideoIds = None,
) -> DataFrame:
    """Compute per-video metrics over a window of duration ``length`` ending at ``end``."""
    return metrics.recent_metrics(_read_events(spark, data_dir), end, length, video_ids)


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's event counts by device, as a list sorted by name."""
    return _compute_breakdown_list(spark, data_dir, "device")


def quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's event counts by playback quality, as a list sorted by name."""
    return _compute_breakdown_list(spark, data_dir, "quality")


def device_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each video's events by device and playback quality."""
    return metrics.compute_breakdown_shares(_read_events(spark, data_dir))


def _compute_breakdown_list(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    breakdown_col = f"{dimension}_breakdown"
    breakdown_df = metrics.compute_breakdown(_read_events(spark, data_dir), dimension)
    return breakdown_df.withColumn(breakdown_col, metrics.sorted_entries(breakdown_col))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")
