"""Test that report and model task sizes stay bounded as event volume grows."""

import re

import pytest

from tests.growth.plans import capture_materialized, plan_of
from tests.rows import at, make_event, make_input_df
from viewtally.analytics import similarity
from viewtally.plans import graphs
from viewtally.queries.catalog import all_queries
from viewtally.streaming import viewers


@pytest.fixture
def run(spark, awkward_dir):
    return lambda query_name: all_queries()[query_name](spark, awkward_dir)


def get_shuffle_keys(*dfs):
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", "".join(map(plan_of, dfs))
    )
    return [re.findall(r"(\w+)#", keys) for keys in matches]


@pytest.mark.usefixtures("hot_keys")
def test_audience_is_partitioned_by_viewer_before_ranking(run, monkeypatch):
    materialized_dfs = capture_materialized(monkeypatch, viewers)
    assert not run("stream_viewer_milestones").isEmpty()
    assert ["video_id", "user_id"] in get_shuffle_keys(materialized_dfs[-1])
    assert "REBALANCE_PARTITIONS_BY_NONE" in plan_of(materialized_dfs[-1])


def test_co_viewing_row_count_scales_with_views_not_pairs(spark, monkeypatch):
    row_counts = []
    original = similarity._shared_viewers
    monkeypatch.setattr(
        similarity,
        "_shared_viewers",
        lambda *args: row_counts.append(args[0].count()) or original(*args),
    )
    rows = [
        make_event(f"v{video:02}", at("10:00"), user=user)
        for video in range(40)
        for user in "abc"
    ]
    co_viewed_df = similarity.co_viewed_videos(make_input_df(spark, "raw_events", rows))
    assert [row.shared_viewers for row in co_viewed_df.collect()] == [3] * 400
    assert row_counts[0] <= len(rows)


def test_cube_does_not_shuffle_viewers_per_grouping_set(run):
    viewer_shuffle_keys = [
        keys for keys in get_shuffle_keys(run("engagement_cube")) if "user_id" in keys
    ]
    assert viewer_shuffle_keys == [
        ["user_id"],
        ["event_date", "country_code", "device_type", "user_id"],
    ]


def test_flow_joins_bounded_adjacency_lists(spark, monkeypatch):
    row_counts, original = [], graphs._propagate
    monkeypatch.setattr(
        graphs,
        "_propagate",
        lambda *args: row_counts.append(args[1].count()) or original(*args),
    )
    nodes_df = spark.range(12_001).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "0L AS source", "node AS target", "0.5d AS weight"
    )
    assert dict(
        graphs.solve_flow(nodes_df, edges_df).groupBy("value").count().collect()
    ) == {1.0: 1, 1.5: 12_000}
    assert row_counts == [3]
