"""Tests for the shared metrics store, clock advancement without input, and journal retention."""

import random

import pytest

from tests.comparing import assert_same_rows, normalize_value, run_sql
from tests.rows import A, B, at, make_event, make_input_df, make_message, make_payload
from tests.test_streaming import TABLES, Feed
from viewtally.functions.times import DAY, HOUR, MINUTE, SECOND
from viewtally.jobs.store import purge_expired, serve_requests
from viewtally.operators.store import current_metrics, trending_videos
from viewtally.queries.instants import LOG_END
from viewtally.queries.statements import load_statement
from viewtally.queries.store import apply_metric_changes, realtime_serving_job
from viewtally.schemas import COUNTERS, METRICS
from viewtally.streaming.ingest import RecentEventBufferJob
from viewtally.streaming.realtime import RealtimeServingJob, union_messages_and_changes
from viewtally.streaming.store import MetricsStoreJob
from viewtally.streaming.totals import HourlyMetricsJob
from viewtally.streaming.windows import LiveMetricsJob

TEN_AM = at("10:00")


def view(time, user_id):
    return make_message(0, make_payload(at(time), user_id=user_id), at(time))


def make_change(seq, time, op, video_id=A, **metrics):
    return {"seq": seq, "video_id": video_id, "op_ts": at(time), "op": op, **metrics}


def replay_sequentially(rows, changes):
    """Apply changes to ``rows`` in order and return, per video, whether each write found a live row."""
    found = {}
    for change in sorted(
        changes, key=lambda change: (normalize_value(change["op_ts"]), change["seq"])
    ):
        writable_columns = {"set": METRICS, "incr": COUNTERS}.get(change["op"], ())
        if values := {
            name: change[name]
            for name in writable_columns
            if change.get(name) is not None
        }:
            video_id = change["video_id"]
            now = normalize_value(change["op_ts"])
            found.setdefault(video_id, []).append(
                video_id in rows and is_live_at(rows[video_id], now)
            )
            row = rows[video_id] if found[video_id][-1] else {}
            if change["op"] == "set":
                rows[video_id] = (
                    row
                    | values
                    | {"expires_at": now + (change.get("ttl_seconds") or 3600) * SECOND}
                )
            else:
                rows[video_id] = row | {
                    name: (row.get(name) or 0) + value for name, value in values.items()
                }
    return found


def is_live_at(row, now):
    return row.get("expires_at") is None or normalize_value(
        row["expires_at"]
    ) > normalize_value(now)


def test_batch_runs_match_sequential_replay(spark, awkward_dir):
    rows = {row["video_id"]: row for row in TABLES["metrics_snapshot"]}
    expected = []
    for run in (1, 2):
        run_changes = [
            c
            for c in TABLES["metric_changes"]
            if (c["op_ts"] <= LOG_END - 6 * HOUR) == (run == 1)
        ]
        for video_id, found in replay_sequentially(rows, run_changes).items():
            stored_values = map(rows[video_id].get, [*METRICS, "expires_at"])
            expected.append(
                (
                    run,
                    video_id,
                    "updated" if found[0] else "inserted",
                    len(found),
                    *stored_values,
                )
            )
    assert_same_rows(apply_metric_changes(spark, awkward_dir), expected)


def test_realtime_store_matches_sequential_replay(spark, awkward_dir):
    rows = {row["video_id"]: row for row in TABLES["metrics_snapshot"]}
    columns, windows = run_sql(load_statement("closed_window_sets"), awkward_dir)
    changes = [
        change for change in TABLES["metric_changes"] if change["op_ts"] <= LOG_END
    ]
    replay_sequentially(
        rows,
        changes
        + [dict(zip(columns, window), op="set", seq=-(2**63)) for window in windows],
    )
    live_rows = [
        (
            video_id,
            row.get("views") or 0,
            row.get("likes") or 0,
            row.get("engagement_rate") or 0.0,
            row.get("expires_at"),
        )
        for video_id, row in rows.items()
        if is_live_at(row, LOG_END)
    ]
    ranked_rows = enumerate(sorted(live_rows, key=lambda row: (-row[3], row[0])), 1)
    expected = [(*row, rank if rank <= 10 else None) for rank, row in ranked_rows]
    assert_same_rows(realtime_serving_job(spark, awkward_dir), expected)


@pytest.mark.usefixtures("hot_keys")
def test_read_through_lookups_use_state_as_of_request_time(spark, warehouse):
    rng = random.Random(0)

    def generate_rows(count):
        return [
            (n, rng.choice([A, B, "c"]), TEN_AM + rng.randrange(600) * MINUTE)
            for n in range(count)
        ]

    events = [
        make_event(video_id, ts, user=str(n % 3), received_at=ts + n % 8 * MINUTE)
        for n, video_id, ts in generate_rows(500)
    ]
    requests = [
        {"request_id": n, "video_id": video_id if n else None, "request_ts": ts}
        for n, video_id, ts in generate_rows(600)
    ]
    changes = [
        {
            "seq": n,
            "video_id": video_id,
            "op_ts": ts,
            "op": "incr" if n % 3 else "set",
            "ttl_seconds": 120,
            "views": 10,
        }
        for n, video_id, ts in generate_rows(30)
    ]
    store = warehouse.metrics_store()
    rows = {A: {"video_id": A, "views": 7, "expires_at": at("10:20")}}
    expected = []
    store.replace(make_input_df(spark, "metrics_snapshot", rows.values()))
    for now in (TEN_AM + minute * MINUTE for minute in range(600)):
        replay_sequentially(
            rows, [change for change in changes if change["op_ts"] == now]
        )
        recent_events = [
            e
            for e in events
            if e["received_at"] <= now <= e["event_timestamp"] + 5 * MINUTE
        ]
        for request_id, video_id, _ in (
            request.values() for request in requests if request["request_ts"] == now
        ):
            if video_id in rows and is_live_at(rows[video_id], now):
                expected.append((request_id, "store", rows[video_id]["views"]))
            elif views := len(
                {
                    event["user_id"]
                    for event in recent_events
                    if event["video_id"] == video_id
                }
            ):
                rows[video_id] = {"views": views, "expires_at": now + HOUR}
                expected.append((request_id, "events", views))
            else:
                expected.append((request_id, "none", None))

    inputs = {"request_log": requests, "metric_changes": changes, "raw_events": events}
    responses = serve_requests(
        store,
        *[make_input_df(spark, name, records) for name, records in inputs.items()],
    )
    assert_same_rows(responses.select("request_id", "source", "views"), expected)
    expected_store_rows = [
        (video_id, row["views"], row.get("expires_at"))
        for video_id, row in rows.items()
    ]
    assert_same_rows(
        store.read().select("video_id", "views", "expires_at"), expected_store_rows
    )


def test_windows_lookups_and_increments_share_one_store(
    spark, warehouse, tmp_path_factory
):
    message_feed = Feed(spark, tmp_path_factory.mktemp("messages"), "event_messages")
    change_feed = Feed(spark, tmp_path_factory.mktemp("changes"), "metric_changes")

    def run_job_at(now):
        job = RealtimeServingJob(warehouse, clock=lambda: at(now))
        return job.catch_up(
            union_messages_and_changes(message_feed.source, change_feed.source)
        ).store

    message_feed.add([view("10:00:10", "u1")])
    change_feed.add([make_change(1, "10:05", "incr", likes=2)])
    run_job_at("10:00:30")
    assert_same_rows(
        run_job_at("10:30").table.read().select("views", "likes", "expires_at"),
        [(1, 2, at("11:05"))],
    )
    message_feed.add([view("10:00:20", "u2")])
    store = run_job_at("10:30")
    assert_same_rows(store.table.read().select("views", "likes"), [(2, 2)])

    assert purge_expired(store.table, at("12:00")).first().cleaned == 1
    store.lookup(
        make_input_df(
            spark,
            "raw_events",
            [make_event(A, at("11:59"), user=f"u{n}") for n in range(50)],
        ),
        at("12:00"),
    )
    change_feed.add([make_change(2, "12:01", "incr", views=1)])
    store_df = run_job_at("12:02").table.read()
    assert_same_rows(store_df.select("expires_at"), [(at("13:00"),)])
    assert (
        current_metrics(store_df, at("12:02")).first().views
        == trending_videos(store_df, at("12:02")).first().views
        == 51
    )


def test_change_batches_update_stored_rows_idempotently(spark, warehouse):
    snapshot = [
        {"video_id": A, "views": 5, "expires_at": at("11:00")},
        {"video_id": B, "views": 7, "expires_at": TEN_AM},
    ]
    warehouse.metrics_store().replace(
        make_input_df(spark, "metrics_snapshot", snapshot)
    )
    first_batch = [
        make_change(1, "10:00", "incr", views=1),
        make_change(2, "10:00", "incr", B, likes=1),
        make_change(3, "10:01", "set"),
    ]

    def apply_batch(changes, load_id):
        written_df = MetricsStoreJob(warehouse, 10 * MINUTE).apply(
            make_input_df(spark, "metric_changes", changes), load_id
        )
        return written_df.select(
            "video_id", "action", "changes", "views", "likes", "expires_at"
        )

    assert_same_rows(
        apply_batch(first_batch, "one"),
        [(A, "updated", 1, 6, None, at("11:00")), (B, "inserted", 1, None, 1, None)],
    )
    apply_batch(first_batch, "one")
    assert_same_rows(
        apply_batch([make_change(4, "10:30", "set", likes=3)], "two"),
        [(A, "updated", 1, 6, 3, at("10:40"))],
    )


def test_windows_close_and_buffers_expire_without_new_input(spark, warehouse, tmp_path):
    source = Feed(spark, tmp_path, "event_messages").add([view("10:00:10", "u1")])

    def run_job_at(job_class, now):
        return job_class(warehouse, clock=lambda: at(now)).catch_up(source)

    assert run_job_at(LiveMetricsJob, "10:00:30").table.read().isEmpty()
    assert_same_rows(
        run_job_at(LiveMetricsJob, "10:30").table.read().select("window_end", "views"),
        [(at("10:05"), 1)],
    )
    buffer_job = run_job_at(RecentEventBufferJob, "10:00:30")
    assert_same_rows(
        buffer_job.events_of([A, B], at("10:05:09")).select("video_id", "position"),
        [(A, 1), (B, 0)],
    )
    assert_same_rows(
        buffer_job.events_of(A, at("10:05:10")).select("position", "user_id"),
        [(0, None)],
    )
    assert run_job_at(RecentEventBufferJob, "10:30").table.read().isEmpty()


def test_late_event_does_not_overwrite_metrics_of_trimmed_hour(
    spark, warehouse, tmp_path
):
    feed = Feed(spark, tmp_path, "raw_events")
    job = HourlyMetricsJob(warehouse)
    job.catch_up(feed.add([make_event(A, TEN_AM, user=f"u{n}") for n in range(100)]))
    assert job.journal.trim(TEN_AM + 3 * DAY, 2) == 100
    HourlyMetricsJob(warehouse).catch_up(
        feed.add(
            [
                make_event(A, TEN_AM, user="late"),
                make_event(A, TEN_AM + DAY, user="new"),
            ]
        )
    )
    assert_same_rows(
        job.table.read().select("hour_start", "unique_views"),
        [(TEN_AM, 100), (TEN_AM + DAY, 1)],
    )
    assert_same_rows(job.journal.overdue.read().select("user_id"), [("late",)])
