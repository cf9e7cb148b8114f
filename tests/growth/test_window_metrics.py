"""Test that sliding window aggregation does not shuffle a copy of each event per window."""

import random
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows
from tests.growth.plans import capture_materialized, plan_of
from tests.rows import A, B, at, make_event, make_input_df
from viewtally.functions.times import MINUTE, SECOND
from viewtally.jobs.restatements import publish_windows
from viewtally.operators import windows
from viewtally.operators.metrics import (
    to_partial_aggregates,
    compute_standard_metrics,
    with_store_names,
)
from viewtally.streaming import closed_windows


@pytest.fixture
def events(spark):
    rng, rows = random.Random(3), []
    for _ in range(600):
        event_time = at("09:40") + rng.randrange(2400) * SECOND
        event_args = (
            rng.choice([A, A, A, B]),
            event_time,
            rng.choice(["view", "like"]),
            rng.choice([None, "", *"abcdefgh"]),
        )
        extra_fields = {
            "country_code": rng.choice([None, "DE", "FR", "US"]),
            "watch_time": rng.choice([None, 1.5]),
        }
        rows.append(
            make_event(
                *event_args,
                received_at=event_time + rng.choice([0, 0, 150, 280, 900]) * SECOND,
                **extra_fields
            )
        )
    return make_input_df(spark, "raw_events", rows)


def test_events_are_shuffled_once_before_window_expansion(events):
    table = Mock()
    publish_windows(events, table)
    (exchange,) = [
        line
        for line in plan_of(table.upsert.call_args.args[0]).splitlines()
        if "Exchange" in line
    ]
    assert "window_end" not in exchange


@pytest.mark.parametrize("task_rows", [150, 1000])
@pytest.mark.parametrize(
    "shape", [windows.DEFAULT_WINDOWS, windows.SlidingWindows(11 * MINUTE, 7 * SECOND)]
)
def test_window_metrics_match_standard_metrics_with_and_without_skew(
    events, monkeypatch, shape, task_rows
):
    monkeypatch.setattr(windows, "_TASK_ROWS", task_rows)
    spans_df = shape.assign(events)
    expected_df = with_store_names(
        compute_standard_metrics(
            to_partial_aggregates(shape.expand(spans_df)), ["video_id", "window_end"]
        )
    )
    assert_same_rows(windows.window_metrics(spans_df, shape), expected_df)


@pytest.mark.parametrize(("task_rows", "shuffles"), [(1000, 1), (150, 2)])
def test_closed_window_counts_reuse_event_partitioning(
    events, warehouse, monkeypatch, task_rows, shuffles
):
    monkeypatch.setattr(windows, "_TASK_ROWS", task_rows)
    materialized_dfs = capture_materialized(monkeypatch, closed_windows)
    job = closed_windows.ClosedWindowCountsJob(warehouse, clock=lambda: at("10:10"))
    job.process(job.prepare(events), "only")
    exchanges = [
        line
        for line in plan_of(materialized_dfs[0].select("*")).splitlines()
        if "Exchange" in line
    ]
    assert len(exchanges) == shuffles and "window_end" not in exchanges[0]
    assert job.read().groupBy().sum("events").first()[0] == 5 * 600
