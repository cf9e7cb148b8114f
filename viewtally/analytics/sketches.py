"""Approximate metrics from mergeable sketches, whose size does not grow with traffic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from viewtally.analytics.playback import filter_views_with_watch_time
from viewtally.functions.events import is_counted_view, is_identified, is_view
from viewtally.functions.times import event_date

# 2^14 buckets: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# 2^15 retained hashes: a standard error of 0.6%.
_THETA_BITS = 15
_QUANTILE_ACCURACY = 2000
# The frequent-items sketch's count error is less than 4 / 16,384 of the row count.
_MAX_TRACKED_VIDEOS = 16_384


def viewer_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of non-null user ids."""
    # Hash the id first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), _HLL_BITS)


def estimated_viewers(sketch: Column) -> Column:
    """Return the estimated number of distinct users in a sketch."""
    return hll_sketch_estimate(sketch)


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one viewer sketch per video and day."""
    views = events.filter(is_counted_view())
    return views.groupBy("video_id", event_date()).agg(viewer_sketch().alias("sketch"))


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate viewers for each day and its trailing ``days``, using only :func:`build_daily_sketches` output."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn("viewers", estimated_viewers(col("sketch")))
        .withColumn("days_later", explode(lit(list(range(days)))))
        .groupBy("video_id", date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_current_day, col("viewers"))).alias("day_viewers"),
            estimated_viewers(hll_union_agg("sketch")).alias("week_viewers"),
        )
        .filter(col("day_viewers").isNotNull())
    )


def estimate_watch_time_quantiles(events: DataFrame) -> DataFrame:
    """Estimate each video's median, 90th and 99th percentile watch time, with a rank error of at most 0.05%."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "watch_time", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_views_with_watch_time(events)
        .groupBy("video_id")
        .agg(
            count("*").alias("plays"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the videos with at least ``min_share`` of each day's events, using one sketch per task and day.

    The cutoff is 90% of ``min_share``, so videos slightly below ``min_share`` may also be returned.
    """
    cutoff = 0.9 * min_share
    k = math.ceil(1 / cutoff)
    max_items_tracked = max(_MAX_TRACKED_VIDEOS, 50 * k)
    frequent_items = call_function(
        "approx_top_k", col("video_id"), lit(k), lit(max_items_tracked)
    )
    return (
        events.groupBy(event_date())
        .agg(frequent_items.alias("frequent"), count("*").alias("day_events"))
        .select(
            "event_date", inline("frequent").alias("video_id", "events"), "day_events"
        )
        .filter(col("events") >= cutoff * col("day_events"))
    )


def estimate_audience_overlap(events: DataFrame, videos: int = 20) -> DataFrame:
    """Estimate the shared and combined viewers for each pair of the ``videos`` most played videos.

    Both the broadcast table and the array used to generate pairs are limited to ``videos`` entries.
    """
    views = events.filter(is_view())
    most_played = (
        views.groupBy("video_id")
        .count()
        .orderBy(desc("count"), "video_id")
        .limit(videos)
    )
    sketch = theta_sketch_agg(when(is_identified(), col("user_id")), _THETA_BITS)
    collected_sketches = (
        views.join(broadcast(most_played), "video_id", "left_semi")
        .groupBy("video_id")
        .agg(sketch.alias("sketch"))
        .select(sort_array(collect_list(struct("video_id", "sketch"))).alias("listed"))
    )
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", _THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return (
        collected_sketches.select("listed", posexplode("listed").alias("place", "b"))
        .select(explode(F.slice("listed", 1, col("place"))).alias("a"), "b")
        .select(
            col("a.video_id").alias("video_a"),
            col("b.video_id").alias("video_b"),
            least(intersection_size, union_size).alias("shared_viewers"),
            union_size.alias("combined_viewers"),
        )
    )
