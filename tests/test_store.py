"""Tests comparing the metrics store with hand-computed results and a sequential change log replay."""

import pytest
from pyspark.sql.functions import col

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import A, B, C, at, make_input_df
from viewtally.functions.times import SECOND, timestamp_lit
from viewtally.operators import change_log, store
from viewtally.queries.instants import SNAPSHOT_TIME
from viewtally.schemas import COUNTERS, METRICS

START = at("10:00")
CHANGE_LOG = [
    (1, A, 0, "set", None, 10, 2, 0.2),
    (2, A, 60, "incr", None, 5, None, None),
    (3, A, 120, "set", 0, None, 4, None),
    (4, A, 180, "incr", None, None, -1, None),
    (5, B, 0, "set", 100, 8, 4, 0.5),
    (6, B, 200, "incr", None, None, 1, None),
    (7, B, 210, "incr", None, None, 1, None),
    (8, C, 0, "set", 600, 5, 1, 0.2),
]
TRENDING_AFTER = {
    50: [(1, B, 8, 4, 0.5), (2, A, 10, 2, 0.2), (3, C, 5, 1, 0.2)],
    100: [(1, A, 15, 2, 0.2), (2, C, 5, 1, 0.2)],
    300: [(1, A, 15, 3, 0.2), (2, C, 5, 1, 0.2), (3, B, 0, 2, 0.0)],
    3720: [(1, B, 0, 2, 0.0)],
}


def replay_sequentially(snapshot: list[dict], changes: list[dict]) -> dict[str, dict]:
    """Return the store state after applying the changes in order, as a key-value server would."""
    rows = {row["video_id"]: dict(row) for row in snapshot}
    for change in sorted(changes, key=lambda change: (change["op_ts"], change["seq"])):
        writable_columns = {"set": METRICS, "incr": COUNTERS}.get(change["op"], ())
        values = {
            name: change[name] for name in writable_columns if change[name] is not None
        }
        if not values:
            continue
        row = rows.setdefault(change["video_id"], {})
        if row.get("expires_at") and row["expires_at"] <= change["op_ts"]:
            row.clear()
        if change["op"] == "set":
            row.update(
                values,
                expires_at=change["op_ts"] + (change["ttl_seconds"] or 3600) * SECOND,
            )
        else:
            row.update(
                {name: (row.get(name) or 0) + value for name, value in values.items()}
            )
    return rows


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=5)


@pytest.mark.parametrize("seconds", TRENDING_AFTER)
def test_sets_increments_and_expiry(spark, seconds):
    columns = [
        "seq",
        "video_id",
        "op_ts",
        "op",
        "ttl_seconds",
        "views",
        "likes",
        "engagement_rate",
    ]
    changes = [
        dict(zip(columns, row), op_ts=START + row[2] * SECOND)
        for row in CHANGE_LOG
        if row[2] <= seconds
    ]
    store_df = change_log.apply_changes_to_snapshot(
        make_input_df(spark, "metrics_snapshot", []),
        make_input_df(spark, "metric_changes", changes),
    )
    assert_same_rows(
        store.trending_videos(store_df, START + seconds * SECOND),
        TRENDING_AFTER[seconds],
    )


@pytest.mark.usefixtures("hot_keys")
def test_incremental_batches_match_sequential_replay(spark, tables):
    changes = make_input_df(spark, "metric_changes", tables["metric_changes"])
    store_df = make_input_df(spark, "metrics_snapshot", tables["metrics_snapshot"])
    is_early = col("op_ts") <= timestamp_lit(SNAPSHOT_TIME)
    for batch_df in (changes.filter(is_early), changes.filter(~is_early)):
        store_df = spark.createDataFrame(
            change_log.apply_changes_to_snapshot(store_df, batch_df).toArrow()
        )

    expected = replay_sequentially(tables["metrics_snapshot"], tables["metric_changes"])
    columns = [*METRICS, "expires_at"]
    assert_same_rows(
        store_df,
        [(video_id, *map(row.get, columns)) for video_id, row in expected.items()],
    )


def test_lookups_match_sequential_replay_as_of_request_time(spark, tables):
    expected = []
    for request in tables["request_log"]:
        now, video_id = request["request_ts"], request["video_id"]
        changes = [
            c
            for c in tables["metric_changes"]
            if c["video_id"] == video_id and c["op_ts"] <= now
        ]
        row = replay_sequentially(tables["metrics_snapshot"], changes).get(video_id)
        found = row is not None and not (
            row.get("expires_at") and row["expires_at"] <= now
        )
        values = [float(row.get(name) or 0) if found else None for name in METRICS]
        expected.append((request["request_id"], found, *values))

    inputs = [
        make_input_df(spark, n, tables[n])
        for n in ("request_log", "metrics_snapshot", "metric_changes")
    ]
    responses = change_log.lookup_request_metrics(*inputs)
    metrics_as_doubles = [col(name).cast("double") for name in METRICS]
    assert_same_rows(
        responses.select("request_id", "found", *metrics_as_doubles), expected
    )
