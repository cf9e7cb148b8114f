"""Sessionization and video-to-video transitions within sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from viewtally.defaults import SESSION_GAP
from viewtally.functions.events import is_identified, is_like, is_view, total_view_time
from viewtally.functions.times import floor_to
from viewtally.plans.joins import join_summary
from viewtally.plans.ordered import OrderedScan


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into one partial session per user and time bucket of length ``gap``.

    A session boundary cannot fall between events in the same bucket, so full sessions can be built
    from these rows. Even the most active user has only one row per bucket.
    """
    buckets = events.groupBy("user_id", floor_to("event_timestamp", gap).alias("slot"))
    return buckets.agg(
        *_session_aggregates("event_timestamp", "event_timestamp", lit(1))
    ).drop("slot")


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most ``gap`` apart."""
    sessions = _assign_session_numbers(partial_sessions, gap).groupBy(
        "user_id", "session_no"
    )
    return sessions.agg(
        *_session_aggregates("session_start", "session_end", col("events"))
    ).drop("session_no")


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each identified user's events into sessions, numbered from 1, with viewing metrics for each."""
    bucketed_events = events.filter(is_identified()).withColumn(
        "slot", floor_to("event_timestamp", gap)
    )
    session_numbers = _assign_session_numbers(
        build_partial_sessions(bucketed_events, gap), gap
    ).select("user_id", floor_to("session_start", gap).alias("slot"), "session_no")
    return (
        bucketed_events.groupBy("user_id", "slot", "video_id")
        .agg(
            *_session_aggregates("event_timestamp", "event_timestamp", lit(1)),
            bool_or(is_view()).alias("viewed"),
            count_if(is_like()).alias("likes"),
            total_view_time().alias("watch_time"),
        )
        .join(session_numbers, ["user_id", "slot"])
        .groupBy("user_id", "session_no")
        .agg(
            *_session_aggregates("session_start", "session_end", col("events")),
            count_distinct(when(col("viewed"), col("video_id"))).alias("videos"),
            F.sum("likes").alias("likes"),
            F.sum("watch_time").alias("watch_time"),
            F.min(struct("session_start", "video_id"))["video_id"].alias("entry_video"),
        )
    )


def get_views_with_previous_video(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return identified users' distinct views, with the ``from_video`` they transitioned from, if any.

    A transition is two consecutive views of different videos at most ``gap`` apart. Views with the
    same timestamp are ordered by video id.
    """
    views = events.filter(is_view() & is_identified()).select(
        "user_id", "event_timestamp", "video_id"
    )
    scan = OrderedScan(views, ["user_id"], "event_timestamp", ["video_id"])
    with_previous = scan.previous(
        views.distinct().withColumn("before", struct("event_timestamp", "video_id")),
        "before",
    )
    is_transition = (col("before.video_id") != col("video_id")) & (
        col("event_timestamp") <= col("before.event_timestamp") + gap
    )
    return with_previous.withColumn(
        "from_video", when(is_transition, col("before.video_id"))
    ).drop("before")


def compute_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the transition count, distinct users and transition probability per ordered pair of videos."""
    pairs = (
        get_views_with_previous_video(events, gap)
        .filter(col("from_video").isNotNull())
        .groupBy("from_video", col("video_id").alias("to_video"))
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outgoing_totals = pairs.groupBy("from_video").agg(F.sum("moves").alias("moves_out"))
    probability = (col("moves") / col("moves_out")).alias("probability")
    return join_summary(pairs, outgoing_totals, "from_video").select(
        *pairs.columns, probability
    )


def _session_aggregates(
    start_column: str, end_column: str, event_count: Column
) -> list[Column]:
    return [
        F.min(start_column).alias("session_start"),
        F.max(end_column).alias("session_end"),
        F.sum(event_count).alias("events"),
    ]


def _assign_session_numbers(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    latest_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_break", col("session_start") > latest_end + gap
        )
        .withColumn(
            "session_no", (count_if("after_break").over(user_window) + 1).cast("int")
        )
        .drop("after_break")
    )
