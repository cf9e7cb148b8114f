"""Conversion from views to likes, comments and shares. Anonymous events are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from viewtally.functions.events import (
    REACTIONS,
    is_identified,
    is_like,
    is_type,
    is_view,
    safe_divide,
)
from viewtally.functions.times import floor_to, seconds_between
from viewtally.plans.joins import join_summary
from viewtally.plans.ordered import OrderedScan

_VIEWER_KEYS = ["user_id", "video_id"]


def engagement_funnel(events: DataFrame) -> DataFrame:
    """Count the users who viewed, then liked, then shared each video. Equal timestamps count as in order."""
    identified = events.filter(is_identified())
    event_time = col("event_timestamp")
    viewers = (
        identified.filter(is_type("view", "share"))
        .groupBy(*_VIEWER_KEYS)
        .agg(
            F.min(when(is_view(), event_time)).alias("first_view"),
            F.max(when(is_type("share"), event_time)).alias("last_share"),
        )
        .filter(col("first_view").isNotNull())
    )
    likers = (
        join_summary(
            identified.filter(is_like()).select(*_VIEWER_KEYS, event_time).distinct(),
            viewers,
            _VIEWER_KEYS,
        )
        .filter(event_time >= col("first_view"))
        .groupBy(*_VIEWER_KEYS)
        .agg(bool_or(event_time <= col("last_share")).alias("went_on"))
    )
    viewer_counts = viewers.groupBy("video_id").agg(count("*").alias("viewed"))
    reaction_counts = likers.groupBy("video_id").agg(
        count("*").alias("liked"), count_if("went_on").alias("shared")
    )
    rates = {
        "like_rate": safe_divide("liked", "viewed"),
        "share_rate": safe_divide("shared", "liked"),
    }
    return (
        viewer_counts.join(reaction_counts, "video_id", "left")
        .fillna(0)
        .withColumns(rates)
    )


def attribute_reactions(events: DataFrame) -> DataFrame:
    """Attribute each distinct reaction to the user's latest view of that video at or before it.

    This as-of join is implemented as a single ordered scan over both views and reactions.
    """
    views_and_reactions = events.filter(is_identified() & is_type("view", *REACTIONS))
    projected = views_and_reactions.select(
        *_VIEWER_KEYS,
        "event_type",
        "event_timestamp",
        when(is_view(), col("metadata.referrer")).alias("referrer"),
    )
    deduplicated = projected.groupBy(
        *_VIEWER_KEYS, "event_type", "event_timestamp"
    ).agg(F.min("referrer").alias("referrer"))
    flagged = deduplicated.withColumns(
        {
            "is_reaction": ~is_view(),
            "view": when(is_view(), struct("event_timestamp", "referrer")),
        }
    )
    scan = OrderedScan(
        views_and_reactions, _VIEWER_KEYS, "event_timestamp", ["is_reaction"]
    )
    return (
        scan.running(flagged, latest=["view"])
        .filter("is_reaction")
        .select(
            *_VIEWER_KEYS,
            "event_type",
            "event_timestamp",
            col("view.event_timestamp").alias("view_ts"),
            seconds_between("view.event_timestamp", "event_timestamp").alias(
                "seconds_after"
            ),
            col("view.referrer").alias("view_referrer"),
        )
    )


def select_views_and_likes(events: DataFrame) -> DataFrame:
    """Select identified users' views and likes, with only the columns needed to match them."""
    views_and_likes = events.filter(is_identified() & is_type("view", "like"))
    return views_and_likes.select(*_VIEWER_KEYS, "event_type", "event_timestamp")


def in_match_slots(rows: DataFrame, within: timedelta) -> DataFrame:
    """Assign each view to its time bucket (``slot``), and each like to every bucket whose views it may match."""
    bucket = floor_to("event_timestamp", within)
    match_buckets = when(is_like(), array(bucket, bucket - within)).otherwise(
        array(bucket)
    )
    return rows.withColumn("slot", explode(match_buckets))


def match_likes_in_buckets(bucketed_events: DataFrame, within: timedelta) -> DataFrame:
    """Match each distinct view to the first like, if any, at the same time or up to ``within`` later."""
    event_time = col("event_timestamp")
    lookahead_window = Window.partitionBy(*_VIEWER_KEYS, "slot").orderBy(
        event_time.desc()
    )
    return (
        bucketed_events.withColumn(
            "next_like", F.min(when(is_like(), event_time)).over(lookahead_window)
        )
        .filter(is_view())
        .groupBy(*_VIEWER_KEYS, "slot", event_time.alias("view_ts"))
        .agg(
            F.min(
                when(col("next_like") <= event_time + within, col("next_like"))
            ).alias("like_ts")
        )
        .drop("slot")
    )
