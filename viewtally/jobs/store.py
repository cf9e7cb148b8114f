"""Batch writes to the store of current metrics. Each write is a single atomic commit."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from viewtally.defaults import METRICS_TTL, WINDOW_SIZE
from viewtally.operators.change_log import (
    lookup_request_metrics,
    to_set_changes,
    apply_changes_to_snapshot,
    merge_updates,
)
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.operators.fallback import compute_fallback_responses
from viewtally.operators.store import compute_fallback_rows, is_live, get_live_rows
from viewtally.plans.reuse import materialize
from viewtally.schemas import METRICS
from viewtally.sources.day_table import RowSource, filter_time_range
from viewtally.sources.keyed_table import KeyedTable


def read_through(
    store: KeyedTable,
    events: RowSource,
    as_of: datetime,
    video_ids: VideoIds = None,
    lookback: timedelta = WINDOW_SIZE,
    ttl: timedelta = METRICS_TTL,
    write: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Return each video's unexpired row. On a miss, compute its metrics from recent events and store them.

    The ``source`` column is ``store`` or ``events``. For a store maintained by a stream, use
    ``MetricsStore.lookup``, which passes a ``write`` callback that goes through the stream's journal.
    """
    snapshot = store.read()
    recent_events = filter_videos(
        filter_time_range(events, "event_timestamp", as_of - lookback, as_of), video_ids
    )
    fallback_rows = materialize(
        compute_fallback_rows(snapshot, recent_events, as_of, lookback, ttl)
    )
    (write or store.upsert)(fallback_rows)
    return (
        get_live_rows(snapshot, as_of, video_ids)
        .withColumn("source", lit("store"))
        .unionByName(fallback_rows.withColumn("source", lit("events")))
        .select("video_id", "source", *METRICS, "expires_at")
    )


def serve_requests(
    store: KeyedTable,
    requests: DataFrame,
    changes: DataFrame,
    events: DataFrame,
    lookback: timedelta = WINDOW_SIZE,
    ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Replay changes and requests against the store, with a read-through lookup at each request's timestamp.

    Returns every request with its metrics and their ``source``: ``store``, ``events`` or ``none``.
    """
    snapshot = store.read()
    fallback_responses = materialize(
        compute_fallback_responses(requests, snapshot, changes, events, lookback, ttl)
    )
    all_changes = changes.unionByName(
        to_set_changes(fallback_responses, col("request_ts"), ttl, seq=2**63 - 1)
    )
    lookup_responses = lookup_request_metrics(
        requests, snapshot, all_changes, ttl
    ).join(fallback_responses, "request_id", "left_anti")
    source = (
        when(col("found"), "store")
        .when(~col("found"), "none")
        .otherwise("events")
        .alias("source")
    )
    responses = lookup_responses.unionByName(
        fallback_responses, allowMissingColumns=True
    ).select("request_id", "video_id", source, *METRICS)
    responses = materialize(responses)
    store.replace(apply_changes_to_snapshot(snapshot, all_changes, ttl))
    return responses


def upsert_metrics(
    store: KeyedTable, changes: DataFrame, default_ttl: timedelta = METRICS_TTL
) -> DataFrame:
    """Merge a backlog of set operations into the store and return every row with its ``action``."""
    merged = materialize(merge_updates(store.read(), changes, default_ttl))
    store.upsert(merged.filter(col("action") != "kept").drop("action"))
    return merged


def purge_expired(store: KeyedTable, as_of: datetime) -> DataFrame:
    """Rewrite the store without the rows that have expired by ``as_of``.

    Returns one row of counts: ``cleaned``, ``kept`` and ``kept_without_expiry``.
    """
    snapshot = store.read()
    expired_count = snapshot.filter(~is_live(as_of)).count()
    if expired_count:
        store.replace(snapshot.filter(is_live(as_of)))
    return store.read().select(
        lit(expired_count).cast("bigint").alias("cleaned"),
        count("*").alias("kept"),
        count_if(col("expires_at").isNull()).alias("kept_without_expiry"),
    )
