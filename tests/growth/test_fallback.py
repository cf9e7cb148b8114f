"""Test that fallback response cost scales with the requested data, not the total stored data."""

from tests.comparing import assert_same_rows
from tests.growth.plans import capture_materialized
from tests.rows import A, B, at, make_event, make_input_df
from viewtally.functions.times import MINUTE
from viewtally.operators import fallback


def test_filters_unrequested_events_before_materializing(spark, monkeypatch):
    rows = [
        make_event(video, at("08:00") + n * MINUTE, user=f"u{n}")
        for video in (A, B)
        for n in range(200)
    ]
    requests_df = make_input_df(
        spark,
        "request_log",
        [{"request_id": 1, "video_id": A, "request_ts": at("10:00")}],
    )
    store_dfs = make_input_df(spark, "metrics_snapshot", []), make_input_df(
        spark, "metric_changes", []
    )
    materialized_dfs = capture_materialized(monkeypatch, fallback)
    responses_df = fallback.compute_fallback_responses(
        requests_df, *store_dfs, make_input_df(spark, "raw_events", rows)
    )
    assert_same_rows(responses_df.select("request_id", "views"), [(1, 6)])
    assert max(df.count() for df in materialized_dfs) < 25
