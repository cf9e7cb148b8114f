"""Aggregate events into per-video metrics.

There are three similar metric definitions that intentionally give different results:

* **standard** metrics, for clock hours and sliding windows, count non-null users and countries
  and the watch time of views;
* **trailing-hour** metrics count null as one additional user and one additional country;
* **recent** metrics count users and watch time across all event types.

In all of them "views" means viewers rather than plays and every like is counted, so the engagement
rate can exceed 1. Distinct counts are exact. They are computed in two stages, first per video and
user, then per video, so that a hot video is distributed across all tasks to avoid skew.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from viewtally.defaults import WINDOW_SIZE
from viewtally.functions.events import is_like, is_view, safe_divide, total
from viewtally.functions.times import (
    HOUR,
    between,
    ceil_to,
    hour_start,
    timestamp_lit,
    timestamp_sequence,
)
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.schemas import BIGINT, BOOLEAN, DOUBLE, STRING

# Schema of a partial aggregate, which summarizes one or more events with the same user and country.
PARTIAL_AGGREGATE_COLUMNS = {
    "user_id": STRING,
    "country_code": STRING,
    "viewed": BOOLEAN,
    "likes": BIGINT,
    "watch_time": DOUBLE,
}

DIMENSIONS = {"device": "device_type", "quality": "playback_quality"}


def to_partial_aggregates(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event partial aggregate."""
    return events.withColumns(
        {
            "viewed": is_view(),
            "likes": is_like().cast("bigint"),
            "watch_time": when(is_view(), col("watch_time")).otherwise(0.0),
        }
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Merge partial aggregates to the coarsest grain that still gives exact metrics per ``keys``."""
    return partials.groupBy(*keys, "user_id", "country_code").agg(
        *_partial_aggregate_exprs()
    )


def compute_standard_counts(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate viewers, likes, watch time, users and countries per ``keys``.

    ``total_watch_time`` is null if the group contains only views with a null watch time.
    """
    subtotals = _aggregate_per_dimension(partials, keys, ["user_id", "country_code"])
    is_user_row = col("by_user_id")
    return subtotals.groupBy(*keys).agg(
        count(when(col("viewed"), col("user_id"))).alias("unique_views"),
        F.sum(when(is_user_row, col("likes"))).alias("likes"),
        F.sum(when(is_user_row, col("watch_time"))).alias("total_watch_time"),
        count("user_id").alias("unique_users"),
        count("country_code").alias("countries_reached"),
    )


def compute_standard_metrics(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :func:`compute_standard_counts` plus likes and watch time per viewer (0 without viewers)."""
    return with_rates(compute_standard_counts(partials, keys))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``engagement_rate`` and ``avg_watch_time`` to the standard counts."""
    return counts.withColumns(
        {
            "engagement_rate": safe_divide("likes", "unique_views"),
            "avg_watch_time": safe_divide("total_watch_time", "unique_views"),
        }
    )


def with_store_names(metrics: DataFrame) -> DataFrame:
    """Rename the standard metric columns to match the metrics store and the API."""
    return metrics.withColumnsRenamed(
        {"unique_views": "views", "total_watch_time": "watch_time"}
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Compute the standard counts per video and clock hour."""
    return compute_standard_counts(
        to_partial_aggregates(events).select("*", hour_start()),
        ["video_id", "hour_start"],
    )


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute the standard metrics per video and clock hour, for all hours in one pass."""
    partials = to_partial_aggregates(events).select("*", hour_start())
    return compute_standard_metrics(partials, ["video_id", "hour_start"])


def recent_metrics(
    events: DataFrame,
    end: datetime,
    lookback: timedelta = WINDOW_SIZE,
    video_ids: VideoIds = None,
) -> DataFrame:
    """Aggregate events of all types per video from ``end - lookback`` to ``end``, inclusive."""
    recent = filter_videos(events, video_ids).filter(
        between("event_timestamp", end - lookback, end)
    )
    return recent.groupBy("video_id").agg(
        count_distinct("user_id").alias("unique_viewers"),
        count_if(is_like()).alias("likes"),
        F.sum("watch_time").alias("total_watch_time"),
        count_distinct("country_code").alias("countries_reached"),
    )


def trailing_hour_metrics(
    events: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Compute nested metrics and breakdowns per video over the hour before a run, both ends inclusive.

    If ``run_ts`` is given, there is a single run at that time. Otherwise there is a run at every
    hour boundary, and an event exactly on the hour belongs to two runs.
    """
    event_ts = col("event_timestamp")
    if run_ts is None:
        run_events = events.withColumn(
            "run_ts",
            explode(timestamp_sequence(ceil_to(event_ts, HOUR), event_ts + HOUR, HOUR)),
        )
    else:
        hour_events = events.filter(between("event_timestamp", run_ts - HOUR, run_ts))
        run_events = hour_events.withColumn("run_ts", timestamp_lit(run_ts))

    keys = ["video_id", "run_ts"]

    def summarize(columns: Sequence[str], aggregates: dict[str, Column]) -> DataFrame:
        subtotals = _aggregate_per_dimension(
            to_partial_aggregates(run_events), keys, columns
        )
        return subtotals.groupBy(*keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    is_user_row = col("by_user_id")
    counts = {
        "unique_views": count_if(is_user_row & col("viewed")),
        "likes": F.sum(when(is_user_row, col("likes"))),
        "total_watch_time": total(when(is_user_row, col("watch_time"))),
        "unique_users": count_if(is_user_row),
        "countries_reached": count_if("by_country_code"),
    }
    breakdowns = {
        f"{name}_breakdown": _event_count_map(column)
        for name, column in DIMENSIONS.items()
    }
    engagement_rate = safe_divide("likes", "unique_views").alias("engagement_rate")
    # Building maps prevents hash aggregation, so aggregate the high-cardinality per-user rows separately.
    joined = summarize(["user_id", "country_code"], counts).join(
        summarize(list(DIMENSIONS.values()), breakdowns), keys
    )
    return joined.select(
        *keys, struct(*counts, engagement_rate, *breakdowns).alias("metrics")
    )


def flatten_trailing(nested: DataFrame) -> DataFrame:
    """Flatten trailing-hour rows to one column per measure, with the breakdowns as sorted arrays."""
    breakdown_arrays = {
        f"{name}_breakdown": sorted_entries(f"{name}_breakdown") for name in DIMENSIONS
    }
    return nested.select("video_id", "run_ts", "metrics.*").withColumns(
        breakdown_arrays
    )


def sorted_entries(breakdown_column: str) -> Column:
    """Convert a breakdown map to an array of ``(name, events)`` structs sorted by name."""
    return sort_array(map_entries(breakdown_column)).cast(
        "array<struct<name:string,events:bigint>>"
    )


def compute_breakdown(events: DataFrame, dimension: str) -> DataFrame:
    """Build a per-video map of event counts by device or quality; empty if all values are null."""
    column = DIMENSIONS[dimension]
    counts = events.groupBy("video_id", column).agg(count("*").alias("events"))
    return counts.groupBy("video_id").agg(
        _event_count_map(column).alias(f"{dimension}_breakdown")
    )


def compute_breakdown_shares(events: DataFrame) -> DataFrame:
    """Return one row per video and non-null device or quality, with its share within that dimension."""
    dimension_values = events.select(
        "video_id", *[col(c).alias(name) for name, c in DIMENSIONS.items()]
    )
    dimension_total = F.sum("events").over(Window.partitionBy("video_id", "dimension"))
    return (
        dimension_values.unpivot("video_id", list(DIMENSIONS), "dimension", "name")
        .filter(col("name").isNotNull())
        .groupBy("video_id", "dimension", "name")
        .agg(count("*").alias("events"))
        .withColumn("share", col("events") / dimension_total)
    )


def _partial_aggregate_exprs() -> list[Column]:
    return [
        bool_or("viewed").alias("viewed"),
        F.sum("likes").alias("likes"),
        F.sum("watch_time").alias("watch_time"),
    ]


def _aggregate_per_dimension(
    partials: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate by ``keys`` plus each of ``columns`` separately; ``by_<column>`` flags the grouping set."""
    flags = [(grouping(column) == 0).alias(f"by_{column}") for column in columns]
    grouped = partials.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    )
    return grouped.agg(*_partial_aggregate_exprs(), count("*").alias("events"), *flags)


def _event_count_map(column: str) -> Column:
    entry = when(col(column).isNotNull(), struct(column, "events"))
    return map_from_entries(collect_list(entry))
