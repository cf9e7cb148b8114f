"""Test the graph, overlap and sketch reports against independently computed exact results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dayofmonth,
    expr,
    floor,
    length,
    lit,
    log2,
    pmod,
    timestamp_add,
    to_date,
    when,
    xxhash64,
)

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import at, make_event, make_input_df, write_tables
from viewtally.analytics import abuse, similarity, sketches
from viewtally.functions.times import MINUTE, timestamp_lit
from viewtally.queries import reports, windows
from viewtally.queries.statements import load_statement
from viewtally.sources.inputs import read_input

TEN_AM = at("10:00")


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def graph(request):
    """Return a data directory with its video ids, view counts and matrix of transition counts."""
    data_dir = request.getfixturevalue(request.param)
    _, views = run_sql(
        "SELECT video_id, count(DISTINCT (user_id, event_timestamp)) FROM raw_events "
        "WHERE event_type = 'view' AND user_id <> '' GROUP BY video_id",
        data_dir,
    )
    videos, counts = zip(*views)
    transitions = np.zeros((len(videos), len(videos)))
    for source, target, count, *_ in run_sql(
        load_statement("next_video_transitions"), data_dir
    )[1]:
        transitions[videos.index(source), videos.index(target)] = count
    return data_dir, videos, counts, transitions


def test_flow_rank_matches_exact_pagerank(spark, graph):
    data_dir, videos, _, transitions = graph
    n_videos = len(videos)
    out_weights = transitions.sum(axis=1, keepdims=True)
    probabilities = np.where(
        out_weights > 0, transitions / np.maximum(out_weights, 1), 1 / n_videos
    )
    scores = np.linalg.solve(
        np.eye(n_videos) - 0.85 * probabilities.T, np.full(n_videos, 0.15 / n_videos)
    )
    assert_same_rows(
        reports.video_flow_rank(spark, data_dir), zip(videos, scores.tolist())
    )


def test_follow_on_views_match_linear_system_solution(spark, graph):
    data_dir, videos, views, transitions = graph
    expected = np.linalg.solve(
        np.eye(len(videos)) - transitions / np.c_[list(views)], np.ones(len(videos))
    )
    assert_same_rows(
        reports.follow_on_views(spark, data_dir), zip(videos, views, expected.tolist())
    )


@pytest.mark.parametrize("heavy_user_videos", [0, 4, 30])
def test_co_viewing_is_exact_for_any_heavy_user_threshold(
    spark, tmp_path, heavy_user_videos
):
    rng = random.Random(2)
    videos = [f"video-{n:03d}" for n in range(120)]
    videos_by_user = {
        f"user-{n}": rng.sample(videos[:70], rng.randint(1, 7)) for n in range(150)
    }
    videos_by_user |= {
        f"crawler-{size}": rng.sample(videos, size) for size in (120, 119, 70, 40)
    }
    rows = [
        make_event(video, TEN_AM, user=user)
        for user, user_videos in videos_by_user.items()
        for video in user_videos
    ]
    data_dir = write_tables(tmp_path, {"raw_events": rows})
    co_viewed_df = similarity.co_viewed_videos(
        read_input(spark, data_dir, "raw_events"), 10, heavy_user_videos
    )
    assert_matches_sql(co_viewed_df, "co_viewed_videos", data_dir)


def test_co_viewing_is_exact_when_many_crawlers_view_random_subsets(spark, tmp_path):
    rng = random.Random(3)
    videos = [f"video-{n:03d}" for n in range(150)]
    videos_by_user = {
        f"crawler-{n}": rng.sample(videos, 90 if n < 6 else 9) for n in range(80)
    }
    videos_by_user |= {f"user-{n}": rng.sample(videos, 3) for n in range(60)}
    rows = [
        make_event(video, TEN_AM, user=user)
        for user, user_videos in videos_by_user.items()
        for video in user_videos
    ]
    data_dir = write_tables(tmp_path, {"raw_events": rows})
    co_viewed_df = similarity.co_viewed_videos(
        read_input(spark, data_dir, "raw_events"), 10, heavy_user_videos=5
    )
    assert_matches_sql(co_viewed_df, "co_viewed_videos", data_dir)


def test_like_rings_match_sql_when_accounts_like_random_subsets(spark, tmp_path):
    rng = random.Random(4)
    likes_by_user = {f"dense-{n}": rng.sample(range(20), 10) for n in range(120)}
    likes_by_user |= {f"sparse-{n}": rng.sample(range(20, 50), 4) for n in range(200)}
    likes_by_user |= {"tireless": range(45, 200), "sleepless": range(50, 200)}
    rows = [
        make_event(f"video-{video}", TEN_AM, "like", user)
        for user, user_videos in likes_by_user.items()
        for video in user_videos
    ]
    data_dir = write_tables(tmp_path, {"raw_events": rows})
    assert_matches_sql(
        abuse.like_rings(read_input(spark, data_dir, "raw_events")),
        "like_rings",
        data_dir,
    )


def test_like_rings_include_farms_and_chains_but_not_organic_users(spark, tmp_path):
    def make_likes(user, videos, minute=0):
        return [
            make_event(f"video-{video}", TEN_AM + minute * MINUTE, "like", user)
            for video in videos
        ]

    rows = [row for n in range(40) for row in make_likes(f"farm-{n}", [1, 2, 3])]
    rows += [
        row
        for n in range(12)
        for row in make_likes(f"chain-{n}", range(1 + 3 * n, 7 + 3 * n))
    ]
    rows += [row for n in range(30) for row in make_likes(f"fan-{n}", [1, 2, 100 + n])]
    rows += [
        row
        for user in "xy"
        for minute in range(5)
        for row in make_likes(user, [7, 200], minute)
    ]
    rows += [
        row
        for user in ("p", "q", "", None)
        for row in make_likes(user, [1, 2, 3], minute=9)
    ]
    data_dir = write_tables(tmp_path, {"raw_events": rows})
    rings_df = abuse.like_rings(make_input_df(spark, "raw_events", rows))
    assert_matches_sql(rings_df, "like_rings", data_dir)
    assert_same_rows(
        rings_df.select("ring_id", "ring_size").distinct(), [("chain-0", 52), ("p", 2)]
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return views of a few hot videos and a long tail, enough to put every sketch in estimation mode."""
    row_id = col("id")
    video_id = when(
        row_id % 3 > 0, floor(log2(1 + pmod(F.hash(row_id), lit(1023))))
    ).otherwise(row_id)
    return spark.range(0, 600_000, numPartitions=4).select(
        video_id.cast("string").alias("video_id"),
        timestamp_add("DAY", (row_id % 2 * 6).cast("int"), timestamp_lit(TEN_AM)).alias(
            "event_timestamp"
        ),
        lit("view").alias("event_type"),
        pmod(xxhash64(row_id), lit(250_000)).cast("string").alias("user_id"),
        pmod(xxhash64(row_id, lit(1)), lit(100_000)).cast("double").alias("watch_time"),
    )


def test_reach_is_within_tolerance_and_deduplicates_returning_viewers(crowd):
    hot_views_df = crowd.where(length("video_id") == 1)
    is_last_day = dayofmonth("event_timestamp") == 7
    exact_df = hot_views_df.groupBy("video_id").agg(
        count_distinct(when(is_last_day, col("user_id"))), count_distinct("user_id")
    )
    reach_df = sketches.estimate_rolling_reach(
        sketches.build_daily_sketches(hot_views_df)
    ).where("event_date = '2024-01-07'")
    for estimate, expected in zip(
        collect_sorted_rows(reach_df.drop("event_date")),
        collect_sorted_rows(exact_df),
        strict=True,
    ):
        assert estimate[1:] == pytest.approx(expected[1:], rel=0.05, abs=1)


def test_overlap_is_within_tolerance_for_every_pair(crowd):
    hot_views_df = crowd.where(col("video_id").isin("6", "7", "8", "9")).select(
        "video_id", "user_id"
    )
    viewers = hot_views_df.toArrow().to_pandas().groupby("video_id").user_id.agg(set)
    pairs = collect_sorted_rows(sketches.estimate_audience_overlap(crowd, videos=4))
    assert [pair[:2] for pair in pairs] == list(itertools.combinations("6789", 2))
    for a, b, intersection_size, union_size in pairs:
        expected = len(viewers[a] & viewers[b]), len(viewers[a] | viewers[b])
        assert (intersection_size, union_size) == pytest.approx(
            expected, abs=0.05 * expected[1]
        )


def test_heavy_hitters_include_hot_videos_and_exclude_long_tail(crowd):
    exact_df = (
        crowd.groupBy(to_date("event_timestamp"), "video_id")
        .count()
        .where("count >= 1200")
    )
    exact_counts = {(day, video): count for day, video, count in exact_df.collect()}
    estimates = {
        (day, video): count
        for day, video, count, _ in sketches.find_heavy_hitters(crowd).collect()
    }
    assert (
        {key for key in exact_counts if exact_counts[key] >= 1500}
        <= estimates.keys()
        <= exact_counts.keys()
    )
    assert all(abs(estimates[key] - exact_counts[key]) <= 300 for key in estimates)


@pytest.mark.parametrize("source", ["crowd", "awkward"])
def test_quantile_rank_error_is_within_tolerance(spark, crowd, awkward_dir, source):
    events_df = (
        crowd if source == "crowd" else read_input(spark, awkward_dir, "raw_events")
    )
    views_df = events_df.where("event_type = 'view' AND watch_time IS NOT NULL")
    failure_conditions = [
        f"avg(int(watch_time < {name})) > {quantile} + 0.005 "
        f"OR avg(int(watch_time <= {name})) < {quantile} - 0.005 OR NOT any(watch_time = {name})"
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ]
    grouped_views = views_df.join(
        sketches.estimate_watch_time_quantiles(events_df), "video_id"
    ).groupBy("video_id")
    assert (
        grouped_views.agg(expr(" OR ".join(failure_conditions)).alias("missed"))
        .where("missed")
        .isEmpty()
    )


def test_small_audience_counts_are_exact_and_include_empty_user_id(spark, awkward_dir):
    views_sql = "(FROM raw_events WHERE event_type = 'view' AND user_id IS NOT NULL)"
    _, expected_per_window = run_sql(
        "SELECT video_id, date_trunc('minute', event_timestamp) + to_minutes(step) AS window_end, "
        f"count(DISTINCT user_id) FROM {views_sql}, range(1, 6) AS steps (step) "
        "WHERE received_at < window_end + INTERVAL 1 MINUTE GROUP BY ALL",
        awkward_dir,
    )
    assert_same_rows(
        windows.approx_live_viewers(spark, awkward_dir), expected_per_window
    )

    _, expected_per_day = run_sql(
        "SELECT video_id, event_timestamp::DATE + step::INT, "
        "count(DISTINCT user_id) FILTER (step = 0) AS own, count(DISTINCT user_id) "
        f"FROM {views_sql}, range(7) AS steps (step) GROUP BY ALL HAVING own > 0",
        awkward_dir,
    )
    assert_same_rows(reports.approx_weekly_reach(spark, awkward_dir), expected_per_day)


def test_overlap_includes_videos_with_only_anonymous_viewers(spark):
    rows = [
        make_event("a", TEN_AM),
        make_event("b", TEN_AM, user=""),
        make_event("c", TEN_AM, user="u"),
    ]
    assert_same_rows(
        sketches.estimate_audience_overlap(make_input_df(spark, "raw_events", rows)),
        [("a", "b", 0, 0), ("a", "c", 0, 1), ("b", "c", 0, 1)],
    )
