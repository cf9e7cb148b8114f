"""Filter and deduplicate stored events."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, to_date, when

from viewtally.functions.events import flat_event_columns
from viewtally.functions.times import HOUR, between, floor_to, seconds_between
from viewtally.plans.joins import join_summary
from viewtally.plans.ranking import with_percentiles
from viewtally.schemas import EVENT_FIELDS, METADATA

VideoIds = Iterable[str] | DataFrame | None


def filter_videos(df: DataFrame, video_ids: VideoIds) -> DataFrame:
    """Filter rows to the given videos, or return all rows if ``video_ids`` is None.

    A list of ids is pushed down to the scan. For a long list, prefer a DataFrame with a
    ``video_id`` column, which is applied as a semi join.
    """
    if video_ids is None:
        return df
    if isinstance(video_ids, DataFrame):
        return join_summary(
            df, video_ids.select("video_id").distinct(), "video_id", "left_semi"
        )
    id_list = [video_ids] if isinstance(video_ids, str) else list(video_ids)
    return df.filter(col("video_id").isin(id_list))


def scan_range(
    events: DataFrame, end: datetime, start: datetime | None = None
) -> DataFrame:
    """Return flattened events from ``start`` (default: an hour before ``end``) to ``end``, inclusive."""
    in_range = between("event_timestamp", start or end - HOUR, end)
    return events.filter(in_range).select(*flat_event_columns())


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``received_at`` and the number of ``copies``.

    Events have no id, so two rows are duplicates if all sender-supplied fields match. Null
    metadata is treated as equal to empty metadata.
    """
    return _aggregate_per_event(
        events, F.min("received_at").alias("received_at"), count("*").alias("copies")
    )


def find_new_events(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct ``candidates`` not in ``stored``, with their earliest arrival and lowest message id."""
    deduplicated = _aggregate_per_event(
        candidates,
        F.min("received_at").alias("received_at"),
        F.min("message_id").alias("message_id"),
    )
    # A struct key makes the join null-safe. Stored events are deduplicated before the join.
    join_key = struct(*flat_event_columns()).alias("identity")
    stored_keys = stored.select(join_key).distinct()
    return (
        deduplicated.select("*", join_key)
        .join(stored_keys, "identity", "left_anti")
        .drop("identity")
    )


def arrival_lag_report(events: DataFrame) -> DataFrame:
    """Report the lag in seconds from event time to arrival, per arrival date and device type.

    ``after_hour`` counts the late events that a rollup right at the end of their hour would miss.
    """
    keys = ["received_date", "device_type"]
    lags = events.withColumns(
        {
            "received_date": to_date("received_at"),
            "lag": seconds_between("event_timestamp", "received_at"),
        }
    )
    hour_end = floor_to("event_timestamp", HOUR) + HOUR
    counts = lags.groupBy(*keys).agg(
        count("*").alias("events"),
        count_if(col("lag") < 0).alias("early"),
        count_if(col("lag") > 60).alias("over_minute"),
        count_if(col("received_at") >= hour_end).alias("after_hour"),
    )
    return with_percentiles(counts, lags, keys, "lag", {"p50_lag": 50, "p99_lag": 99})


def _aggregate_per_event(events: DataFrame, *aggregates: Column) -> DataFrame:
    grouped = events.groupBy(*flat_event_columns()).agg(*aggregates)
    has_metadata = coalesce(*METADATA.names).isNotNull()
    nested = grouped.withColumn("metadata", when(has_metadata, struct(*METADATA.names)))
    return nested.select(*EVENT_FIELDS, *grouped.columns[-len(aggregates) :])
