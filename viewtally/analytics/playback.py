"""Watch time and playback concurrency metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from viewtally.functions.events import is_view
from viewtally.plans.intervals import compute_peak_overlap

WATCH_TIME_THRESHOLDS = (5, 15, 30, 60, 120, 300, 600, 1800)

# A play this long ends after any possible start time, so capping longer ones does not change the result.
_MAX_WATCH_SECONDS = 1e12


def filter_views_with_watch_time(events: DataFrame) -> DataFrame:
    """Return the views with a non-null watch time."""
    return events.filter(is_view() & col("watch_time").isNotNull())


def peak_concurrent_views(events: DataFrame) -> DataFrame:
    """Compute each video's play count, peak concurrency and the time the peak was first reached.

    A play's duration is its watch time rounded up to whole seconds. Intervals are half-open, so a
    play does not overlap one that starts exactly when it ends.
    """
    plays = events.filter(is_view() & (col("watch_time") > 0))
    start = col("event_timestamp")
    duration_seconds = ceil(least("watch_time", lit(_MAX_WATCH_SECONDS)))
    end = timestamp_micros(unix_micros(start) + duration_seconds * 1_000_000)
    return compute_peak_overlap(plays, ["video_id"], start, end).withColumnRenamed(
        "intervals", "plays"
    )


def compute_watch_time_curve(
    events: DataFrame, thresholds: Sequence[int] = WATCH_TIME_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of each video's plays that reach each watch time threshold, in seconds."""
    points = [
        struct(
            lit(threshold).alias("mark_seconds"),
            count_if(col("watch_time") >= threshold).alias("reached"),
        )
        for threshold in thresholds
    ]
    share = (col("reached") / col("plays")).alias("share")
    return (
        filter_views_with_watch_time(events)
        .groupBy("video_id")
        .agg(count("*").alias("plays"), array(*points).alias("points"))
        .select("video_id", "plays", inline("points"))
        .select("video_id", "mark_seconds", "plays", "reached", share)
    )
