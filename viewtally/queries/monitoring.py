"""Health monitoring for the metrics API, based on its request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.jobs.monitor import monitor_service
from viewtally.operators import monitoring
from viewtally.operators.monitoring import DEFAULT_POLICY, AlertPolicy
from viewtally.queries.instants import LOG_END, SNAPSHOT_TIME
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.totals import LatencySeriesJob


def service_monitor_job(
    spark: SparkSession,
    data_dir: str,
    policy: AlertPolicy = DEFAULT_POLICY,
    end: datetime = LOG_END,
) -> DataFrame:
    """Run all health checks since the snapshot, write latency points and alerts, and return the checks."""
    warehouse = Warehouse.scratch(spark)
    latency_table = warehouse.latency_points()
    alert_table = warehouse.alert_log()
    start = SNAPSHOT_TIME + policy.interval
    return monitor_service(
        _read_requests(spark, data_dir), latency_table, alert_table, start, end, policy
    )


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes when the trailing five-minute mean latency exceeded one second."""
    return monitoring.latency_alerts(_read_requests(spark, data_dir))


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes when an endpoint's trailing five-minute error rate exceeded 1%."""
    return monitoring.error_rate_alerts(_read_requests(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive minutes of high latency into incidents."""
    return monitoring.alert_episodes(_read_requests(spark, data_dir))


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into a per-minute mean latency time series and return it."""
    source = stream_input(spark, data_dir, "request_log")
    return LatencySeriesJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles, slow requests and errors per endpoint and hour."""
    return monitoring.latency_percentiles(_read_requests(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "request_log")
