"""Tests for reports, using small inputs and hand-computed results."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import A, B, at, make_event, make_message, write_tables
from viewtally.functions.times import DAY, HOUR, MINUTE
from viewtally.queries.catalog import all_queries

TEN_AM = at("10:00")
TODAY = TEN_AM.date()
TOMORROW = (TEN_AM + DAY).date()


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def test_cube_subtotals_count_distinct_users(report):
    rows = [
        make_event(A, TEN_AM, user="u", country_code="DE", watch_time=2.0),
        make_event(B, TEN_AM, user="u"),
        make_event(A, TEN_AM, "like"),
    ]
    cube = report("engagement_cube", raw_events=rows)
    assert cube.count() == 12
    assert_same_rows(
        cube.filter("level IN (5, 7)").drop(
            "event_date", "device_type", "comments", "shares"
        ),
        [
            (5, "DE", 1, 0, 1, 1, 2.0, 0.0),
            (5, None, 1, 1, 1, 2, 0.0, 1.0),
            (7, None, 2, 1, 1, 2, 2.0, 1.0),
        ],
    )


def test_funnel_requires_steps_in_order(report):
    steps = {
        "all": "view like share",
        "early": "view share like",
        "blind": "like view",
        "": "view",
        "none": "like",
    }
    rows = [
        make_event(A, TEN_AM + n * MINUTE, event_type, user_id)
        for user_id in steps
        for n, event_type in enumerate(steps[user_id].split())
    ]
    assert_same_rows(
        report("engagement_funnel", raw_events=rows * 2), [(A, 3, 2, 1, 2 / 3, 0.5)]
    )


def test_cohorts_group_users_by_first_seen_date(report):
    visits = [("a", 0), ("a", 0), ("a", 2), ("b", 0), ("c", 1), ("", 1)]
    assert_same_rows(
        report(
            "viewer_cohorts",
            raw_events=[
                make_event(A, TEN_AM + day * DAY, user=user_id)
                for user_id, day in visits
            ],
        ),
        [(TODAY, 0, 2, 2, 1.0), (TODAY, 2, 1, 2, 0.5), (TOMORROW, 0, 1, 1, 1.0)],
    )


def test_spike_detection_uses_previous_24_hours_as_baseline(report):
    # 24 plays in one of 24 hours give a mean of 1 and a standard deviation of 4.8, so the threshold is 15.4.
    plays = [(A, 0, 24), (A, 24, 16), (B, 0, 24), (B, 24, 15), (B, 99, 9)]
    rows = [
        make_event(video_id, TEN_AM + hour * HOUR)
        for video_id, hour, count in plays
        for _ in range(count)
    ]
    assert_same_rows(
        report("view_spikes", raw_events=rows),
        [
            (A, TEN_AM, 24, 0.0, 0.0),
            (A, TEN_AM + DAY, 16, 1.0, 23**0.5),
            (B, TEN_AM, 24, 0.0, 0.0),
        ],
    )


def test_referrers_are_normalized_to_host(report):
    referrers = [
        " HTTPS://WWW.Example.org:8/x",
        "http://example.org?q",
        "Search",
        "http://www./",
    ]
    rows = [
        make_event(A, TEN_AM, user="u", watch_time=1.5, metadata={"referrer": referrer})
        for referrer in referrers
    ]
    assert_same_rows(
        report(
            "referrer_traffic",
            raw_events=[*rows, make_event(B, TEN_AM), make_event(B, TEN_AM, "like")],
        ),
        [
            ("example.org", 2, 1, 1, 3.0, 0.4),
            ("search", 1, 1, 1, 1.5, 0.2),
            ("(none)", 2, 1, 2, 1.5, 0.4),
        ],
    )


def test_audit_counts_views_from_superseded_runs(report):
    hour = at("10:00", "2024-02-02")
    rows = [
        {
            "video_id": video_id,
            "hour_start": hour,
            "unique_views": views,
            "written_at": hour + run * HOUR,
        }
        for video_id, views, run in [(A, 3, 1), (A, 5, 2), (A, 5, 2), (B, 7, 1)]
    ]
    audit = report("hourly_history_audit", hourly_history=rows)
    assert audit.count() == 696
    assert_same_rows(
        audit.filter("status != 'missing'"), [(hour, "repeated", 4, 2, 2, 8)]
    )


def test_field_drift_lists_each_key_with_its_type(report):
    first_message = make_message(1, b'{"user_id": 7, "metadata": {"OS": null}}')
    rows = [
        first_message,
        first_message,
        make_message(2, b'{"user_id": 8}', TEN_AM + HOUR),
        make_message(3, b"[1]"),
    ]
    assert_same_rows(
        report("payload_field_drift", event_messages=rows),
        [
            ("event", "user_id", "number", True, 2, TEN_AM, TEN_AM + HOUR),
            ("event", "metadata", "object", True, 1, TEN_AM, TEN_AM),
            ("metadata", "OS", "null", False, 1, TEN_AM, TEN_AM),
        ],
    )


def test_trending_by_country_reports_share_of_country_viewers(report):
    views = [
        (B, "u", "DE"),
        (B, "u", "DE"),
        (B, "", "DE"),
        (A, "u", "DE"),
        (A, None, "DE"),
        (A, "v", None),
    ]
    rows = [
        make_event(video_id, TEN_AM, user=user_id, country_code=country)
        for video_id, user_id, country in views
    ]
    expected = [(TODAY, "DE", 1, B, 2, 1.0), (TODAY, "DE", 2, A, 1, 0.5)]
    assert_same_rows(report("trending_by_country", raw_events=rows), expected)
