"""Queries against the current metrics store.

The store has one row per video. A row is treated as expired at and after its ``expires_at``, even
if it has not been deleted yet. Metrics that were never written default to 0.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from viewtally.defaults import METRICS_TTL, TRENDING_LIMIT, WINDOW_SIZE
from viewtally.functions.times import between, timestamp_lit
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.operators.metrics import (
    to_partial_aggregates,
    compute_standard_metrics,
    with_store_names,
)
from viewtally.plans.ranking import top_overall
from viewtally.schemas import METRICS

TRENDING_COLUMNS = ["rank", "video_id", "views", "likes", "engagement_rate"]


def is_live(as_of: datetime) -> Column:
    """Return whether a stored row is unexpired at ``as_of``."""
    return col("expires_at").isNull() | (col("expires_at") > timestamp_lit(as_of))


def trending_order() -> list[Column]:
    """Return the sort order for all trending lists: engagement rate descending, then video id."""
    return [desc("engagement_rate"), asc("video_id")]


def get_live_rows(
    store: DataFrame, as_of: datetime, video_ids: VideoIds = None
) -> DataFrame:
    """Return the rows that are unexpired at ``as_of``, filling missing metrics with 0."""
    return (
        filter_videos(store, video_ids).filter(is_live(as_of)).fillna(0, list(METRICS))
    )


def current_metrics(
    store: DataFrame, as_of: datetime, video_ids: VideoIds = None
) -> DataFrame:
    """Return the seven metrics for each video with a live row. Ratios are returned as stored."""
    return get_live_rows(store, as_of, video_ids).select("video_id", *METRICS)


def basic_metrics(
    store: DataFrame, requested_videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Look up views, likes and watch time for each distinct requested id; null if not ``found``."""
    video_ids = requested_videos.select("video_id").dropna().distinct()
    live_rows = get_live_rows(store, as_of).select(
        "video_id", "views", "likes", "watch_time"
    )
    return video_ids.join(live_rows, "video_id", "left").select(
        "video_id",
        col("views").isNotNull().alias("found"),
        "views",
        "likes",
        "watch_time",
    )


def trending_videos(
    store: DataFrame, as_of: datetime, limit: int = TRENDING_LIMIT
) -> DataFrame:
    """Return the top live rows by stored engagement rate, regardless of view count."""
    return top_overall(get_live_rows(store, as_of), trending_order(), limit).select(
        *TRENDING_COLUMNS
    )


def compute_fallback_rows(
    store: DataFrame,
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta = WINDOW_SIZE,
    ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Compute new store rows from recent events for videos that have no live row."""
    recent_events = events.filter(between("event_timestamp", as_of - lookback, as_of))
    return (
        with_store_names(
            compute_standard_metrics(to_partial_aggregates(recent_events), ["video_id"])
        )
        .join(store.filter(is_live(as_of)), "video_id", "left_anti")
        .withColumn("expires_at", timestamp_lit(as_of + ttl))
    )
