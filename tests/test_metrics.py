"""Tests for metric definitions and windowing against hand-computed results on a small dataset."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds

from tests.comparing import assert_same_rows
from tests.rows import A, B, C, at, make_event, make_input_df, make_df
from viewtally.functions.times import MINUTE, SECOND
from viewtally.operators import history, metrics, store, windows

ROWS = [
    (A, "09:59:59", "view", "u1", 5.0, "US", "mobile", "720p"),
    (A, "10:00:00", "view", "u1", 10.0, "US", "mobile", "720p"),
    (A, "10:00:30", "view", "u1", 20.0, "US", "mobile", "1080p"),
    (A, "10:02:00", "view", "u2", 30.0, "DE", "desktop", "1080p"),
    (A, "10:03:00", "view", None, 40.0, None, None, None),
    (A, "10:04:00", "like", "u2", 7.0, "DE", "desktop", None),
    (A, "10:04:00", "like", "u2", 7.0, "DE", "desktop", None),
    (A, "10:05:00", "like", "u3", None, "FR", "tv", None),
    (A, "11:00:00", "view", "u1", 50.0, "JP", "mobile", "720p"),
    (B, "10:10:00", "like", "u4", None, "US", "tablet", None),
    (B, "10:11:00", "share", "u4", None, "US", "tablet", None),
    (B, "10:12:00", "comment", "u5", None, "US", "other", None),
    (C, "10:20:00", "view", "u6", None, None, None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    columns = ["watch_time", "country_code", "device_type", "playback_quality"]
    rows = [
        make_event(v, at(t), event_type, user, **dict(zip(columns, rest)))
        for v, t, event_type, user, *rest in ROWS
    ]
    return make_input_df(spark, "raw_events", rows)


def test_hourly_metrics(events):
    assert_same_rows(
        metrics.hourly_metrics(events),
        [
            (A, at("09:00"), 1, 0, 5.0, 1, 1, 0.0, 5.0),
            (A, at("10:00"), 2, 3, 100.0, 3, 3, 1.5, 50.0),
            (A, at("11:00"), 1, 0, 50.0, 1, 1, 0.0, 50.0),
            (B, at("10:00"), 0, 1, 0.0, 2, 1, 0.0, 0.0),
            (C, at("10:00"), 1, 0, None, 1, 0, 0.0, None),
        ],
    )


def test_trailing_hour_has_inclusive_bounds_and_counts_null_as_distinct(events):
    rows = metrics.trailing_hour_metrics(events, at("11:00")).collect()
    assert {row.video_id: tuple(row.metrics) for row in rows} == {
        A: (
            3,
            3,
            150.0,
            4,
            5,
            1.0,
            {"desktop": 3, "mobile": 3, "tv": 1},
            {"1080p": 2, "720p": 2},
        ),
        B: (0, 1, 0.0, 2, 1, 0.0, {"other": 1, "tablet": 2}, {}),
        C: (1, 0, 0.0, 1, 1, 0.0, {}, {}),
    }


def test_historical_metrics_sum_hours_and_average_ratios(events):
    result_df = history.historical_metrics(
        metrics.hourly_metrics(events), at("09:00"), at("11:00")
    )
    assert_same_rows(
        result_df.drop("start_time", "end_time"),
        [
            (A, 4, 3, 155.0, 5, 3, 0.5, 35.0),
            (B, 0, 1, 0.0, 2, 1, 0.0, 0.0),
            (C, 1, 0, None, 1, 0, 0.0, None),
        ],
    )


def test_recent_metrics_count_all_event_types(events):
    assert_same_rows(metrics.recent_metrics(events, at("10:05")), [(A, 3, 3, 114.0, 3)])


def test_video_ids_accepts_string_list_or_dataframe(spark, events):
    for video_ids in (
        B,
        [B, "unknown"],
        make_df(spark, "video_id string", [(B,), (B,)]),
    ):
        result_df = metrics.recent_metrics(
            events, at("11:00"), timedelta(hours=1), video_ids
        )
        assert_same_rows(result_df, [(B, 2, 1, None, 1)])


def test_fallback_uses_standard_metric_definitions(spark, events):
    fallback_df = store.compute_fallback_rows(
        make_input_df(spark, "metrics_snapshot", []), events, at("10:05")
    )
    assert_same_rows(fallback_df, [(A, 2, 3, 100.0, 3, 3, 1.5, 50.0, at("11:05"))])


def test_on_time_events_are_assigned_to_five_windows(events):
    windowed_df = windows.collect_window_messages(
        windows.assign_messages_to_windows(events.withColumn("message_id", lit(0)))
    )
    counts_df = windowed_df.groupBy("video_id").agg(count("*"), F.sum("events"))
    assert_same_rows(counts_df, [(A, 16, 45), (B, 7, 15), (C, 5, 5)])


@pytest.mark.parametrize("size, slide", [(300, 60), (90, 60), (20, 60), (60, 7)])
def test_window_assignment_matches_brute_force(spark, size, slide):
    sliding = windows.SlidingWindows(size * SECOND, slide * SECOND, MINUTE)
    epoch = at("00:00", "1970-01-01")
    times = [
        (t, t + lag) for t in (-61, 0, 19, 20, 59) for lag in (-5, 0, 61, 120, 200, 360)
    ]
    rows = [
        make_event(f"{t} {r}", epoch + t * SECOND, received_at=epoch + r * SECOND)
        for t, r in times
    ]
    window_ends = [i * slide + size for i in range(-100, 100)]
    ends_by_event = {
        (t, r): [end for end in window_ends if end - size <= t < end] for t, r in times
    }

    events_df = make_input_df(spark, "raw_events", rows)
    assert_same_rows(
        sliding.expand(sliding.assign(events_df)).select(
            "video_id", unix_seconds("window_end")
        ),
        [
            (f"{t} {r}", end)
            for (t, r), matching_ends in ends_by_event.items()
            for end in matching_ends
            if r < end + 60
        ],
    )
    assert_same_rows(
        events_df.select("video_id", sliding.missed()),
        [
            (f"{t} {r}", sum(r >= end + 60 for end in matching_ends))
            for (t, r), matching_ends in ends_by_event.items()
        ],
    )
