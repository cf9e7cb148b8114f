"""Monitoring job that checks API health, exports latency data points and logs alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtally.operators.monitoring import (
    DEFAULT_POLICY,
    AlertPolicy,
    extract_alerts,
    service_checks,
)
from viewtally.plans.reuse import materialize
from viewtally.sources.day_table import DayPartitionedTable


def monitor_service(
    requests: DataFrame,
    latency_table: DayPartitionedTable,
    alerts_table: DayPartitionedTable,
    start: datetime,
    end: datetime,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run health checks from ``start`` to ``end`` and return the results.

    Stored latency data points and alerts for the same time range are overwritten, so overlapping
    runs and restarts do not create duplicates.
    """
    checks = materialize(service_checks(requests, start, end, policy))
    latency_points = checks.filter(col("samples") > 0).select(
        "check_ts", "samples", "avg_latency_ms"
    )
    latency_table.replace_between(latency_points, start, end)
    alerts_table.replace_between(extract_alerts(checks, policy), start, end)
    return checks
