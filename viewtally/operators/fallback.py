"""Compute fallback responses from recent events for logged requests that miss the metrics store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, greatest, lit

from viewtally.defaults import METRICS_TTL, WINDOW_SIZE
from viewtally.functions.times import MICROSECOND, floor_to
from viewtally.operators.change_log import find_cache_fill_requests
from viewtally.operators.metrics import (
    to_partial_aggregates,
    compute_standard_metrics,
    with_store_names,
)
from viewtally.plans.joins import broadcast_if_small, join_summary
from viewtally.plans.ordered import OrderedScan
from viewtally.plans.reuse import materialize


def compute_fallback_responses(
    requests: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    events: DataFrame,
    lookback: timedelta = WINDOW_SIZE,
    ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Compute metrics for each cache miss that has recent events, assuming these responses are cached.

    An event is active from the later of its event time and arrival until ``lookback`` after its event time.
    """
    time_bucket = floor_to("request_ts", lookback).alias("slot")
    events = _filter_requested_events(
        events,
        materialize(requests.select("video_id", time_bucket).distinct()),
        lookback,
    )
    cache_fills = find_cache_fill_requests(
        materialize(_filter_requests_with_events(requests, events)),
        snapshot,
        changes,
        ttl,
    )
    recent = events.join(
        cache_fills.select("*", time_bucket), ["video_id", "slot"]
    ).filter("request_ts BETWEEN since AND until")
    return with_store_names(
        compute_standard_metrics(
            to_partial_aggregates(recent), ["request_id", "video_id", "request_ts"]
        )
    )


def _filter_requested_events(
    events: DataFrame, request_keys: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each event once per time bucket (``slot``) in which it is active and its video is requested."""
    bounds = {
        "since": greatest("event_timestamp", "received_at"),
        "until": col("event_timestamp") + lookback,
    }
    buckets = explode(
        array_distinct(array(floor_to("since", lookback), floor_to("until", lookback)))
    )
    bucketed_events = (
        events.withColumns(bounds)
        .filter("since <= until")
        .select(
            "video_id",
            "event_type",
            "user_id",
            "watch_time",
            "country_code",
            *bounds,
            buckets.alias("slot")
        )
        .join(
            broadcast_if_small(materialize(request_keys.select("slot").distinct())),
            "slot",
            "left_semi",
        )
    )
    return materialize(
        join_summary(bucketed_events, request_keys, ["video_id", "slot"], "left_semi")
    )


def _filter_requests_with_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the requests whose video has at least one active event at request time."""
    boundaries = events.select(
        "video_id", col("since").alias("request_ts"), lit(1).alias("counting")
    ).union(events.select("video_id", col("until") + MICROSECOND, lit(-1)))
    deltas = boundaries.groupBy("video_id", "request_ts").agg(
        F.sum("counting").alias("counting")
    )
    timeline = deltas.unionByName(
        requests.select("request_id", "video_id", "request_ts"),
        allowMissingColumns=True,
    )
    timeline = materialize(timeline)
    active_counts = OrderedScan(
        timeline, ["video_id"], "request_ts", ["request_id"]
    ).running(timeline, totals=["counting"])
    return active_counts.filter("request_id IS NOT NULL AND counting > 0").drop(
        "counting"
    )
