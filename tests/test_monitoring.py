"""Tests for alert thresholds and service check window boundaries."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import at, make_input_df
from viewtally.functions.times import SECOND
from viewtally.jobs.monitor import monitor_service
from viewtally.operators import monitoring
from viewtally.operators.monitoring import AlertPolicy


@pytest.fixture(scope="module")
def requests(spark):
    samples = [
        (-1, 5000.0, True),
        (0, 900.0, False),
        (100, 900.0, False),
        (300, 1200.0, False),
    ]
    rows = [
        {
            "request_ts": at("10:00") + t * SECOND,
            "endpoint": "current",
            "latency_ms": latency_ms,
            "is_error": is_error,
        }
        for t, latency_ms, is_error in samples
    ]
    return make_input_df(spark, "request_log", rows)


def test_mean_latency_at_threshold_does_not_alert(requests):
    assert_same_rows(
        monitoring.service_checks(requests, at("10:03:30"), at("10:05")),
        [
            (at("10:04"), 3, 6800 / 3, True, 3, 1, 100 / 3, True),
            (at("10:05"), 3, 1000.0, False, 4, 1, 25.0, True),
        ],
    )


def test_checks_without_requests_do_not_alert(requests):
    checks_df = monitoring.service_checks(requests, at("09:00"), at("09:00"))
    assert_same_rows(checks_df, [(at("09:00"), 0, None, False, 0, 0, 0.0, False)])


def test_interval_and_thresholds_are_configurable(requests):
    policy = AlertPolicy(interval=150 * SECOND, latency_ms=999, error_percent=25)
    checks_df = monitoring.service_checks(requests, at("10:01"), at("10:05"), policy)
    assert_same_rows(
        checks_df.select("check_ts", "latency_alert", "error_alert"),
        [(at("10:02:30"), True, True), (at("10:05"), True, False)],
    )


def test_single_passing_check_splits_alert_episodes(requests):
    assert_same_rows(
        monitoring.alert_episodes(requests),
        [(at("10:00"), at("10:04"), 5, 2950.0), (at("10:06"), at("10:10"), 5, 1200.0)],
    )


def test_overlapping_runs_do_not_duplicate_points_or_alerts(requests, warehouse):
    series = warehouse.latency_points()
    alerts = warehouse.alert_log()
    monitor_service(requests, series, alerts, at("10:03"), at("10:04"))
    monitor_service(requests, series, alerts, at("10:04"), at("10:05"))
    assert_same_rows(
        series.read().select("check_ts"),
        [(at(t),) for t in ("10:03", "10:04", "10:05")],
    )
    assert_same_rows(
        alerts.read().groupBy("alert").count(), [("latency", 2), ("error_rate", 3)]
    )
