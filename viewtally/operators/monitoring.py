"""Latency and error checks over the request log of the metrics API.

Requests are pre-aggregated by the range of checks that include them, so every stage after the scan
processes only a few rows per minute, regardless of traffic volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    session_window,
    try_divide,
    window,
)

from viewtally import defaults
from viewtally.functions.times import (
    between,
    ceil_to,
    floor_to,
    hour_start,
    timestamp_lit,
    format_interval,
    timestamp_sequence,
)
from viewtally.plans.ranking import with_percentiles


@dataclass(frozen=True)
class AlertPolicy:
    """Check schedule and alert thresholds. An alert fires only strictly above its threshold.

    Checks run at every multiple of ``interval`` and cover the requests in the trailing
    ``lookback`` period, inclusive of both bounds.
    """

    interval: timedelta = defaults.CHECK_INTERVAL
    lookback: timedelta = defaults.CHECK_LOOKBACK
    latency_ms: float = defaults.LATENCY_THRESHOLD_MS
    error_percent: float = defaults.ERROR_THRESHOLD_PERCENT

    def is_slow(self) -> Column:
        """Return whether ``avg_latency_ms`` exceeds the threshold; false if there are no samples."""
        return coalesce(col("avg_latency_ms") > self.latency_ms, lit(False))

    def is_failing(self) -> Column:
        """Return whether ``errors`` as a percentage of ``requests`` exceeds the threshold."""
        return col("errors") * 100 > col("requests") * self.error_percent


DEFAULT_POLICY = AlertPolicy()


def latency_alerts(
    requests: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the checks where the mean latency across all endpoints exceeds the threshold."""
    checks = _compute_trailing_totals(requests, [], policy)
    return checks.filter(policy.is_slow()).select(
        "check_ts", "samples", "avg_latency_ms"
    )


def alert_episodes(
    requests: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Group consecutive latency alerts into episodes, each with its duration and peak latency."""
    # The session gap is between one and two check intervals, so only consecutive alerts merge.
    session_gap = format_interval(1.5 * policy.interval)
    return (
        latency_alerts(requests, policy)
        .groupBy(session_window("check_ts", session_gap))
        .agg(
            F.min("check_ts").alias("first_check"),
            F.max("check_ts").alias("last_check"),
            count("*").alias("minutes"),
            F.max("avg_latency_ms").alias("peak_latency_ms"),
        )
        .drop("session_window")
    )


def error_rate_alerts(
    requests: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the endpoints and checks where the trailing error rate exceeds the threshold."""
    return (
        _compute_trailing_totals(requests, ["endpoint"], policy)
        .filter(policy.is_failing())
        .select("endpoint", "check_ts", "requests", "errors", _error_rate())
    )


def service_checks(
    requests: DataFrame,
    start: datetime,
    end: datetime,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute trailing mean latency and cumulative error rate per check from ``start`` to ``end``."""
    first_check = ceil_to(timestamp_lit(start), policy.interval)
    checks = requests.sparkSession.range(1).select(
        explode(
            timestamp_sequence(first_check, timestamp_lit(end), policy.interval)
        ).alias("check_ts")
    )
    recent_requests = requests.filter(
        between("request_ts", start - policy.lookback, end)
    )
    latency = _compute_trailing_totals(recent_requests, [], policy).select(
        "check_ts", "samples", "avg_latency_ms"
    )
    request_counts = (
        requests.filter(col("request_ts") <= timestamp_lit(end))
        .groupBy(
            greatest(ceil_to("request_ts", policy.interval), first_check).alias(
                "check_ts"
            )
        )
        .agg(count("*").alias("requests"), count_if("is_error").alias("errors"))
    )
    # This window is not partitioned, but it holds only one row per check.
    cumulative_window = Window.orderBy("check_ts")
    return (
        checks.join(latency, "check_ts", "left")
        .join(request_counts, "check_ts", "left")
        .fillna(0, ["samples", "requests", "errors"])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("requests", "errors")
            }
        )
        .select(
            "check_ts",
            "samples",
            "avg_latency_ms",
            policy.is_slow().alias("latency_alert"),
            "requests",
            "errors",
            _error_rate(),
            policy.is_failing().alias("error_alert"),
        )
    )


def extract_alerts(
    checks: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per alert in :func:`service_checks`, with its observed value and threshold."""

    def select_alerts(
        flag_col: str, alert_type: str, value_col: str, threshold: float
    ) -> DataFrame:
        return checks.filter(flag_col).select(
            "check_ts",
            lit(alert_type).alias("alert"),
            col(value_col).alias("value"),
            lit(float(threshold)).alias("threshold"),
        )

    high_latency = select_alerts(
        "latency_alert", "latency", "avg_latency_ms", policy.latency_ms
    )
    high_error_rate = select_alerts(
        "error_alert", "error_rate", "error_rate_percent", policy.error_percent
    )
    return high_latency.unionByName(high_error_rate)


def latency_series(
    requests: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute mean latency per sliding window, keyed by window end. Also supports streaming input."""
    size = format_interval(policy.lookback)
    slide = format_interval(policy.interval)
    return (
        requests.filter(col("latency_ms").isNotNull())
        .groupBy(window("request_ts", size, slide))
        .agg(count("*").alias("samples"), avg("latency_ms").alias("avg_latency_ms"))
        .select(col("window.end").alias("point_ts"), "samples", "avg_latency_ms")
    )


def latency_percentiles(
    requests: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute request, error and slow-call counts and exact latency percentiles per endpoint and hour."""
    keys = ["endpoint", "hour_start"]
    hourly = requests.select("*", hour_start("request_ts"))
    counts = hourly.groupBy(*keys).agg(
        count("*").alias("requests"),
        count_if("is_error").alias("errors"),
        count_if(col("latency_ms") > policy.latency_ms).alias("slow"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return with_percentiles(counts, hourly, keys, "latency_ms", percentiles)


def _error_rate() -> Column:
    rate = try_divide(col("errors") * 100, "requests")
    return coalesce(rate, lit(0.0)).alias("error_rate_percent")


def _compute_trailing_totals(
    requests: DataFrame, keys: Sequence[str], policy: AlertPolicy
) -> DataFrame:
    """Aggregate requests, errors and latency by ``keys`` for each check with at least one request."""
    request_ts = col("request_ts")
    span_totals = requests.groupBy(
        *keys,
        ceil_to(request_ts, policy.interval).alias("first_check"),
        floor_to(request_ts + policy.lookback, policy.interval).alias("last_check"),
    ).agg(
        count("*").alias("requests"),
        count_if("is_error").alias("errors"),
        count("latency_ms").alias("samples"),
        F.sum("latency_ms").alias("latency_ms"),
    )
    check_times = timestamp_sequence(
        col("first_check"), col("last_check"), policy.interval
    )
    return (
        span_totals.withColumn("check_ts", explode(check_times))
        .groupBy(*keys, "check_ts")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("requests", "errors", "samples", "latency_ms")
            ]
        )
        .withColumn("avg_latency_ms", try_divide("latency_ms", "samples"))
    )
