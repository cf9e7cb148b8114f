"""Queries that read and update the current metrics store and replay its change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from viewtally.defaults import TRENDING_LIMIT
from viewtally.functions.times import HOUR, MINUTE, timestamp_lit
from viewtally.jobs import store as store_jobs
from viewtally.operators import change_log, store
from viewtally.operators.events import VideoIds
from viewtally.operators.messages import validate_messages, valid_events
from viewtally.queries.instants import LOG_END, SNAPSHOT_TIME
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.keyed_table import KeyedTable
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.realtime import RealtimeServingJob, union_messages_and_changes
from viewtally.streaming.store import MetricsStoreJob


def current_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    video_ids: VideoIds = None,
) -> DataFrame:
    """Return the seven current metrics for each video with an unexpired row."""
    return store.current_metrics(_read_snapshot(spark, data_dir), as_of, video_ids)


def basic_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return views, likes and watch time for each requested video found in the store."""
    return store.basic_metrics(
        _read_snapshot(spark, data_dir), _read_current_requests(spark, data_dir), as_of
    )


def trending_videos(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    limit: int = TRENDING_LIMIT,
) -> DataFrame:
    """Return the top videos by stored engagement rate, excluding expired rows."""
    return store.trending_videos(_read_snapshot(spark, data_dir), as_of, limit)


def metrics_with_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read per-video metrics from a copy of the store; on a miss, compute from recent events and write back."""
    table = _load_metrics_table(Warehouse.scratch(spark), data_dir)
    return store_jobs.read_through(
        table, read_input(spark, data_dir, "raw_events"), as_of
    )


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged ``set`` operations into a copy of the store, using last-write-wins per metric."""
    table = _load_metrics_table(Warehouse.scratch(spark), data_dir)
    return store_jobs.upsert_metrics(table, _read_changes(spark, data_dir)).drop(
        "expires_at"
    )


def purge_expired_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete expired rows from a copy of the store and return the deleted and retained counts."""
    return store_jobs.purge_expired(
        _load_metrics_table(Warehouse.scratch(spark), data_dir), as_of
    )


def increment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild per-video counters from the change log alone: the last value set plus later increments."""
    return change_log.rebuild_counters(_read_changes(spark, data_dir))


def expire_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation and expiry times of each video's stored row, one record per lifetime."""
    return change_log.compute_row_lifetimes(_read_changes(spark, data_dir))


def metrics_store_job(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Stream changes up to ``as_of`` into a copy of the store and return its unexpired rows."""
    warehouse = Warehouse.scratch(spark)
    _load_metrics_table(warehouse, data_dir)
    changes = stream_input(spark, data_dir, "metric_changes").filter(
        col("op_ts") <= timestamp_lit(as_of)
    )
    job = MetricsStoreJob(warehouse, clock=lambda: as_of).catch_up(changes)
    return job.table.read().filter(store.is_live(as_of))


def serve_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time store lookup for each logged request for current metrics."""
    inputs = (
        _read_current_requests(spark, data_dir),
        _read_snapshot(spark, data_dir),
        _read_changes(spark, data_dir),
    )
    return change_log.lookup_request_metrics(*inputs)


def store_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store's hourly hit rate, with misses broken down by reason."""
    inputs = (
        _read_current_requests(spark, data_dir),
        _read_snapshot(spark, data_dir),
        _read_changes(spark, data_dir),
    )
    return change_log.compute_hit_rate(*inputs)


def trending_over_time(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = 15 * MINUTE,
    end: datetime = LOG_END,
) -> DataFrame:
    """Reconstruct the trending list at regular intervals after the snapshot."""
    snapshot = _read_snapshot(spark, data_dir)
    changes = _read_changes(spark, data_dir)
    return change_log.trending_over_time(
        snapshot, changes, SNAPSHOT_TIME + every, end, every
    )


def apply_metric_changes(
    spark: SparkSession, data_dir: str, split: datetime = SNAPSHOT_TIME + 6 * HOUR
) -> DataFrame:
    """Apply changes to a copy of the store in two batch runs and return the rows written by each."""
    warehouse = Warehouse.scratch(spark)
    changes = _read_changes(spark, data_dir)
    _load_metrics_table(warehouse, data_dir)
    job = MetricsStoreJob(warehouse)
    run_col = when(col("op_ts") <= timestamp_lit(split), 1).otherwise(2)
    first_run_df, second_run_df = (
        job.apply(changes.filter(run_col == run), f"run-{run}").select(
            lit(run).alias("run"), "*"
        )
        for run in (1, 2)
    )
    return first_run_df.union(second_run_df)


def realtime_serving_job(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Stream window metrics and changes into one store and return unexpired rows with their trending rank."""
    warehouse = Warehouse.scratch(spark)
    table = _load_metrics_table(warehouse, data_dir)
    changes = stream_input(spark, data_dir, "metric_changes").filter(
        col("op_ts") <= timestamp_lit(as_of)
    )
    source = union_messages_and_changes(
        stream_input(spark, data_dir, "event_messages"), changes
    )
    RealtimeServingJob(warehouse, clock=lambda: as_of).catch_up(source)
    ranks = store.trending_videos(table.read(), as_of).select(
        "video_id", col("rank").alias("trending_rank")
    )
    live_df = store.get_live_rows(table.read(), as_of).select(
        "video_id", "views", "likes", "engagement_rate", "expires_at"
    )
    return live_df.join(ranks, "video_id", "left")


def serve_recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each logged request from a copy of the store, falling back to preceding events on a miss."""
    message_events = valid_events(
        validate_messages(read_input(spark, data_dir, "event_messages"))
    ).drop("message_id")
    events = read_input(spark, data_dir, "raw_events").unionByName(message_events)
    table = _load_metrics_table(Warehouse.scratch(spark), data_dir)
    return store_jobs.serve_requests(
        table,
        _read_current_requests(spark, data_dir),
        _read_changes(spark, data_dir),
        events,
    )


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metrics_snapshot")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_changes")


def _read_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "request_log").filter(
        col("endpoint") == "current"
    )


def _load_metrics_table(warehouse: Warehouse, data_dir: str) -> KeyedTable:
    table = warehouse.metrics_store()
    table.replace(_read_snapshot(warehouse.spark, data_dir))
    return table
