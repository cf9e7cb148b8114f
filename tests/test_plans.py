"""Tests for the reusable query plans against brute-force Python implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.rows import at, make_df
from viewtally.functions.times import DAY, HOUR, MINUTE, SECOND
from viewtally.plans import graphs, intervals, overlap
from viewtally.plans.ordered import HOT_KEY_ROWS_SETTING, OrderedScan, hot_key_blocks
from viewtally.plans.spans import TimeSpans

START = at("00:00", "1970-01-01")


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("hot_above", [0, 100, 10_000])
def test_ordered_scan_matches_brute_force(spark, hot_above):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "", None]),
            START + rng.randint(-40, 90) * SECOND,
            row_id,
            rng.choice([None, None, -1, 2, 7]),
            rng.random() < 0.03,
        )
        for row_id in range(400)
    ]
    expected = []
    for key, ts, row_id, *_ in rows:
        group = sorted(row[1:] for row in rows if row[0] == key)
        index = [row[1] for row in group].index(row_id)
        reset_index = max((i for i in range(index + 1) if group[i][3]), default=0)
        preceding, cumulative, following, since_reset = (
            [row[2] for row in frame if row[2] is not None] or [None]
            for frame in (
                group[:index],
                group[: index + 1],
                group[index + 1 :],
                group[reset_index : index + 1],
            )
        )
        sums = [sum(filter(None, frame)) for frame in (cumulative, since_reset)]
        expected.append(
            (key, ts, row_id, cumulative[-1], *sums, preceding[-1], following[0])
        )

    output_columns = ["latest", "total", "balance", "before", "after"]
    df = make_df(spark, "k string, t timestamp, n int, v long, restart boolean", rows)
    spark.conf.set(HOT_KEY_ROWS_SETTING, str(hot_above))
    scan = OrderedScan(df, ["k"], "t", ["n"])
    df = df.withColumns({name: col("v") for name in output_columns})
    df = scan.running(df, ["latest"], ["total", "balance"], {"balance": col("restart")})
    df = scan.following(scan.previous(df, "before"), "after")
    assert_same_rows(df.select("k", "t", "n", *output_columns), expected)


@pytest.mark.parametrize("widths", [(), (HOUR,), (2 * MINUTE, 10 * MINUTE, HOUR)])
def test_range_join_counts_each_point_once(spark, widths):
    rng = random.Random(5)

    def random_timestamp():
        return START + rng.randint(-200, 200) * MINUTE + rng.choice([0, 0, 1]) * SECOND

    points = [(rng.choice("ab"), random_timestamp(), 1) for _ in range(500)]
    ranges = [
        (n, rng.choice("abc"), random_timestamp(), random_timestamp())
        for n in range(200)
    ]
    joined_df = intervals.join_ranges(
        make_df(
            spark, "n int, k string, start_time timestamp, end_time timestamp", ranges
        ),
        make_df(spark, "k string, t timestamp, v long", points),
        "k",
        "t",
        [F.sum("v").alias("v")],
        widths,
    )
    assert_same_rows(
        joined_df.groupBy("n").sum("v"),
        [
            (n, sum(k == key and start <= t <= end for k, t, _ in points) or None)
            for n, key, start, end in ranges
        ],
    )


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(6)
    tokens = range(60)
    weights = [1 / (1 + token) for token in tokens]
    return {
        owner: set(rng.choices(tokens, weights, k=rng.randint(1, 25)))
        for owner in range(700)
    }


def make_membership_df(spark, sets):
    rows = [(owner, token) for owner, tokens in sets.items() for token in tokens]
    return make_df(spark, "owner int, token int", rows)


@pytest.mark.parametrize("small_set", [10, 128])
def test_overlapping_pairs_match_brute_force(spark, sets, small_set):
    overlap_counts = (
        (a, b, len(sets[a] & sets[b])) for a, b in itertools.combinations(sets, 2)
    )
    expected = [pair for pair in overlap_counts if pair[2] >= 6]
    assert_same_rows(
        overlap.find_overlapping_pairs(
            make_membership_df(spark, sets), 6, small_set=small_set
        ),
        expected,
    )


@pytest.mark.parametrize("threshold, min_size", [(0.3, 10), (0.6, 1), (1.0, 2)])
def test_similar_pairs_match_brute_force(spark, sets, threshold, min_size):
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= min_size]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_owners, 2)
    )
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected
    assert_same_rows(
        overlap.find_similar_pairs(
            make_membership_df(spark, sets), threshold, min_size
        ),
        expected,
    )


def test_lsh_has_high_recall_and_finds_all_pairs_sharing_a_rare_token(spark, sets):
    token_counts = Counter(token for tokens in sets.values() for token in tokens)
    intersections = {
        (a, b): sets[a] & sets[b] for a, b in itertools.combinations(sets, 2)
    }
    pairs = {
        (a, b, len(shared), len(shared) / len(sets[a] | sets[b]))
        for (a, b), shared in intersections.items()
    }
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    actual = set(
        map(
            tuple,
            overlap.find_similar_pairs(
                make_membership_df(spark, sets), 0.5, max_crowd=60
            ).collect(),
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected)
    assert all(
        token_counts[token] > 60
        for a, b, *_ in expected - actual
        for token in intersections[a, b]
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(450, leaf) for leaf in range(400, 450)],
        (901, 900),
    ]
    expected = [(node, node // 400 * 400) for node in [*chain, *range(400, 451)]]
    components_df = graphs.connected_components(
        make_df(spark, "a int, b int", edges * 2)
    )
    assert_same_rows(components_df, [*expected, (900, 900), (901, 900)])


def test_flow_converges_on_cycle_with_gain_near_one(spark):
    edges = [
        (0, 1, 1.0),
        (1, 0, 0.9999),
        (1, 2, 0.5),
        *[(n, n + 1, 1.0) for n in range(2, 12)],
    ]
    matrix = np.zeros((14, 14))
    for source, target, weight in edges:
        matrix[target, source] = weight
    solution_df = graphs.solve_flow(
        make_df(spark, "node int", [(node,) for node in range(14)]),
        make_df(spark, "source int, target int, weight double", edges),
        max_passes=25,
    )
    assert_same_rows(
        solution_df,
        enumerate(np.linalg.solve(np.eye(14) - matrix, np.ones(14)).tolist()),
    )


def test_long_chain_converges_in_logarithmic_iterations(spark):
    nodes_df = spark.range(10_000).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "node - 1 AS source", "node AS target", "1d AS weight"
    )
    solution_df = graphs.solve_flow(
        nodes_df, graphs.shorten_chains(edges_df, max_passes=14), max_passes=1
    )
    assert solution_df.filter("value = node + 1").count() == 10_000


def test_time_spans_cover_timestamps_within_margin(spark):
    timestamps = [START + day * day * DAY for day in range(40)] + [
        at("23:59:59", "9999-12-31")
    ]
    spans = TimeSpans.around(
        make_df(spark, "t timestamp", [(ts,) for ts in timestamps]), "t", HOUR
    )
    boundaries = [ts - HOUR for ts in timestamps] + [
        ts + HOUR for ts in timestamps[:-1]
    ]
    probes_df = make_df(
        spark, "t timestamp", [(t,) for t in [*boundaries, at("00:00", "5000-01-01")]]
    )
    assert_same_rows(
        probes_df.filter(spans.may_overlap("t", "t")), [(t,) for t in boundaries]
    )
    assert spans.days() == {boundary.date() for boundary in boundaries}


@pytest.mark.parametrize(
    "seconds",
    [
        "if(id % 100 < 7, 0, 1700000000) + id",
        "1700000000 + if(id % 10 = 0, id * 100, id % 60)",
        "1700000000",
    ],
    ids=["wrong clocks", "burst", "one instant"],
)
def test_hot_key_block_size_is_bounded_for_skewed_timestamps(spark, seconds):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", f"timestamp_seconds({seconds}) AS at", "id"
    )
    block_sizes_df = df.groupBy(hot_key_blocks(df, ["key"], ["at", "id"])).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 6000
