"""Audience size, growth and retention metrics.

Events are first deduplicated to one row per viewer and hour or day. Each window partition then has
one row per hour or day, so a hot video or user does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    inline,
    lead,
    least,
    length,
    lit,
    map_from_arrays,
    struct,
    transform,
)

from viewtally.functions.events import is_counted_view, is_identified, is_view
from viewtally.functions.times import HOUR, MINUTE, event_date, floor_to, hour_start
from viewtally.plans.ranking import values_at_ranks

# 10, 100, 1,000 and so on, up to the largest power of ten that fits in a long.
MILESTONES = [10**power for power in range(1, 19)]


def get_video_viewers(events: DataFrame) -> DataFrame:
    """Return one row per video and identified user who viewed it."""
    return (
        events.filter(is_view() & is_identified())
        .select("video_id", "user_id")
        .distinct()
    )


def count_rolling_viewers(events: DataFrame, hours: int = 24) -> DataFrame:
    """Count exact distinct viewers per video for each hour with views and its trailing ``hours``.

    A viewer's visit counts until it leaves the rolling window or their next visit supersedes it.
    This emits one +1 and one -1 delta per viewer and hour instead of a row for every hour of the window.
    """
    hour = col("hour_start")
    visits = (
        events.filter(is_counted_view())
        .select("video_id", "user_id", hour_start())
        .distinct()
    )
    next_visit = lead(hour).over(
        Window.partitionBy("video_id", "user_id").orderBy(hour)
    )
    deltas = array(
        struct(hour, lit(1).alias("step")),
        struct(col("until").alias("hour_start"), lit(-1).alias("step")),
    )
    rolling_viewers = F.sum("net").over(Window.partitionBy("video_id").orderBy(hour))
    return (
        visits.withColumn("until", least(next_visit, hour + hours * HOUR))
        .select("video_id", inline(deltas))
        .groupBy("video_id", "hour_start")
        .agg(
            count_if(col("step") > 0).alias("hour_viewers"), F.sum("step").alias("net")
        )
        .select(
            "video_id",
            "hour_start",
            "hour_viewers",
            rolling_viewers.alias("day_viewers"),
        )
        .filter(col("hour_viewers") > 0)
    )


def compute_audience_growth(events: DataFrame) -> DataFrame:
    """Count new, returning and cumulative viewers per video and day."""
    viewer_keys = ["video_id", "user_id"]
    visits = (
        events.filter(is_view() & is_identified())
        .select(*viewer_keys, event_date())
        .distinct()
    )
    is_first_visit = col("event_date") == F.min("event_date").over(
        Window.partitionBy(*viewer_keys)
    )
    cumulative_viewers = F.sum("new_viewers").over(
        Window.partitionBy("video_id").orderBy("event_date")
    )
    return (
        visits.withColumn("is_first", is_first_visit)
        .groupBy("video_id", "event_date")
        .agg(
            count_if("is_first").alias("new_viewers"),
            count_if(~col("is_first")).alias("returning_viewers"),
        )
        .withColumn("total_viewers", cumulative_viewers)
    )


def viewer_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    active_days = (
        events.filter(is_identified()).select("user_id", event_date()).distinct()
    )
    # Every user is active on their first day, so the maximum daily count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        active_days.withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def first_arrivals(views: DataFrame) -> DataFrame:
    """Return the earliest ``received_at`` per video and user, i.e. when the user joined the audience."""
    return views.groupBy("video_id", "user_id").agg(
        F.min("received_at").alias("received_at")
    )


def highest_milestone(viewer_count: Column) -> Column:
    """Return the highest milestone reached by ``viewer_count``, or null if there is none."""
    return array_max(_milestones_reached(viewer_count))


def compute_milestones(arrivals: DataFrame) -> DataFrame:
    """Compute when each video reached its 10th, 100th, ... viewer from :func:`first_arrivals` output.

    Each input row must also have its video's total audience ``size``. Arrivals before a cutoff time
    may be omitted, in which case the milestones they reached are omitted too.
    """

    def get_milestone_ranks(row_count: Column) -> Column:
        milestones = _milestones_reached(col("key.size"))
        omitted_count = col("key.size") - row_count
        return map_from_arrays(
            milestones,
            transform(milestones, lambda milestone: milestone - omitted_count),
        )

    milestone_times = values_at_ranks(
        arrivals,
        ["video_id", "size"],
        "received_at",
        lambda time: floor_to(time, MINUTE),
        get_milestone_ranks,
    )
    return milestone_times.drop("size").toDF("video_id", "milestone", "reached_at")


def _milestones_reached(viewer_count: Column) -> Column:
    return F.slice(lit(MILESTONES), 1, length(viewer_count.cast("string")) - 1)
