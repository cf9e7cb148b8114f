"""Tests for batch job idempotency and recovery from interrupted runs."""

import json

import pytest
from pyspark.sql.functions import input_file_name

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    A,
    B,
    C,
    at,
    make_event,
    make_input_df,
    make_message,
    make_payload,
)
from viewtally.functions.times import DAY, HOUR, MICROSECOND
from viewtally.jobs import event_tables, ingest, rollups, store
from viewtally.sources.day_table import LOAD_ID_COLUMN
from viewtally.sources.warehouse import Warehouse

TEN_AM = at("10:00")


def make_events_table(warehouse, *rows):
    table = warehouse.events()
    event_tables.append_events(
        table, make_input_df(warehouse.spark, "raw_events", rows)
    )
    return table


def stop(*_):
    raise InterruptedError


def test_cleanup_deletes_only_events_before_cutoff(spark, warehouse, tmp_path):
    local_warehouse = Warehouse(spark, str(tmp_path), warehouse.prefix)
    timestamps = [
        TEN_AM - 30 * DAY,
        TEN_AM - MICROSECOND,
        TEN_AM,
        TEN_AM,
        TEN_AM + DAY,
        TEN_AM + 900 * DAY,
    ]
    table = make_events_table(
        local_warehouse, *[make_event(A, ts) for ts in timestamps]
    )
    make_events_table(local_warehouse, make_event(B, TEN_AM - HOUR))
    later_files = set(tmp_path.glob("raw_events/event_date=2024-01-02/*/*.parquet"))

    assert event_tables.delete_expired(table, TEN_AM + 7 * DAY, 7) == 3
    assert event_tables.delete_expired(table, TEN_AM + 7 * DAY, 7) == 0
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert_same_rows(
        on_disk_df.select("event_timestamp"), [(ts,) for ts in timestamps[2:]]
    )
    assert later_files and all(file.exists() for file in later_files)


def test_rollup_overwrites_only_requested_hours(warehouse):
    events = make_events_table(
        warehouse,
        make_event(A, TEN_AM, user="u1"),
        make_event(B, TEN_AM + HOUR, user="u1"),
    )
    hourly = warehouse.hourly_metrics()
    rollups.roll_up_hours(events, hourly, TEN_AM, at("11:30"))
    make_events_table(
        warehouse,
        make_event(A, TEN_AM, user="u2"),
        make_event(B, TEN_AM + HOUR, user="u2"),
    )
    for _ in range(2):
        rollups.roll_up_hours(events, hourly, at("10:45"))
        assert_same_rows(
            hourly.read().select("video_id", "unique_views"), [(A, 2), (B, 1)]
        )


def test_refresh_recomputes_only_hours_with_new_events(spark, warehouse):
    initial_rows = [
        make_event(A, TEN_AM, user="u1"),
        make_event(B, TEN_AM + DAY, user="u1"),
    ]
    late_rows = [
        make_event(A, at("10:59:59"), user="u2"),
        make_event(C, TEN_AM - DAY, user="u2"),
    ]
    events = make_events_table(warehouse, *initial_rows)
    hourly = warehouse.hourly_metrics()
    rollups.roll_up_hours(events, hourly, TEN_AM, TEN_AM + DAY)
    original_files = (
        hourly.read_days({(TEN_AM + DAY).date()}).select(input_file_name()).collect()
    )

    make_events_table(warehouse, *late_rows)
    for _ in range(2):
        assert rollups.refresh_hours(
            events, hourly, make_input_df(spark, "raw_events", late_rows)
        ) == [TEN_AM - DAY, TEN_AM]
        assert_same_rows(
            hourly.read().select("video_id", "unique_views"), [(A, 2), (B, 1), (C, 1)]
        )
    assert (
        hourly.read_days({(TEN_AM + DAY).date()}).select(input_file_name()).collect()
        == original_files
    )


def test_trailing_run_is_idempotent_and_skips_empty_windows(warehouse):
    events = make_events_table(warehouse, make_event(A, TEN_AM))
    trailing = warehouse.trailing_metrics()
    for run_ts in (at("10:20"), at("10:20"), at("15:00")):
        rollups.run_trailing_hour(events, trailing, run_ts)
    assert_same_rows(
        trailing.read().select("run_ts", "metrics.unique_views"), [(at("10:20"), 1)]
    )


def test_compaction_keeps_latest_run(warehouse):
    events = make_events_table(warehouse, make_event(A, TEN_AM, user="u1"))
    history = warehouse.hourly_history()
    rollups.append_hourly_run(events, history, at("11:00"), TEN_AM)
    make_events_table(warehouse, make_event(A, TEN_AM, user="u2"))
    rollups.append_hourly_run(events, history, at("12:00"), TEN_AM)

    assert_same_rows(rollups.compact_history(history), [(A, TEN_AM, 2)])
    assert_same_rows(rollups.compact_history(history), [])
    assert_same_rows(
        history.read().select("unique_views", "written_at"), [(2, at("12:00"))]
    )


def test_history_pipeline_is_idempotent(spark, warehouse):
    like = make_payload(event_type="like")
    messages_df = make_input_df(
        spark,
        "event_messages",
        [make_message(1, like), make_message(1, like), make_message(2, b"{")],
    )
    for _ in range(2):
        result_df = rollups.run_history_pipeline(
            messages_df, warehouse, "morning", TEN_AM, TEN_AM
        )
        assert_same_rows(result_df.select("video_id", "hours", "likes"), [(A, 1, 2)])
        assert warehouse.quarantine().read().count() == 1


def test_replay_is_idempotent(spark, warehouse):
    events = make_events_table(warehouse, make_event(A, TEN_AM), make_event(A, TEN_AM))
    payloads = [
        make_payload(metadata={}),
        make_payload(user_id=""),
        make_payload(user_id="", extra=1),
    ]
    messages_df = make_input_df(
        spark,
        "event_messages",
        [make_message(i, payload) for i, payload in enumerate(payloads)],
    )
    assert_same_rows(
        ingest.replay_messages(messages_df, events).select("message_id"), [(1,)]
    )
    assert ingest.replay_messages(messages_df, events).isEmpty()
    assert events.read().count() == 3


def test_batches_load_exactly_once_after_interruption(spark, warehouse, monkeypatch):
    body = json.dumps([json.loads(make_payload()), 7])
    rows = [
        {"batch_id": "a", "stored_at": TEN_AM, "body": body},
        {"batch_id": "b", "stored_at": TEN_AM},
    ]
    events = warehouse.events()
    rejects = warehouse.batch_rejects()
    ledger = warehouse.batch_ledger()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger, "upsert", stop)
        ingest.load_batches(
            make_input_df(spark, "event_batches", rows), events, rejects, ledger
        )

    ingest.load_batches(
        make_input_df(spark, "event_batches", rows), events, rejects, ledger
    )
    rows.append({"batch_id": "c", "stored_at": TEN_AM, "body": body})
    ingest.load_batches(
        make_input_df(spark, "event_batches", rows), events, rejects, ledger
    )
    assert events.read().count() == 2
    assert_same_rows(
        rejects.read().select("batch_id", "position", "content", "error"),
        [
            ("a", 1, "7", "type:$"),
            ("b", None, None, "unreadable_batch"),
            ("c", 1, "7", "type:$"),
        ],
    )


def test_repair_loads_messages_once_and_keeps_unrepairable_in_quarantine(
    spark, warehouse, monkeypatch
):
    unrepairable = make_payload(event_type="WAVE")
    repairable = make_payload(
        event_type="Like", user_id=None, event_timestamp=1704103200999
    )
    messages = [
        make_message(1, repairable),
        make_message(1, repairable),
        make_message(2, unrepairable),
    ]
    events = warehouse.events()
    quarantine = warehouse.quarantine()
    ingest.store_messages(
        make_input_df(spark, "event_messages", messages), events, quarantine, "first"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quarantine, "rewrite", stop)
        ingest.repair_quarantine(quarantine, events)

    ingest.repair_quarantine(quarantine, events)
    assert_same_rows(
        events.read().select("event_timestamp", "event_type"), [(TEN_AM, "like")]
    )
    assert_same_rows(quarantine.read().select("payload"), [(unrepairable,)])


@pytest.fixture
def metrics_store(spark, warehouse):
    rows = [
        {"video_id": A, "likes": 5, "expires_at": TEN_AM},
        {"video_id": B, "likes": 6, "expires_at": TEN_AM + MICROSECOND},
        {"video_id": C},
    ]
    table = warehouse.metrics_store()
    table.replace(make_input_df(spark, "metrics_snapshot", rows))
    return table


def test_read_through_caches_computed_rows(spark, metrics_store):
    events_df = make_input_df(
        spark,
        "raw_events",
        [make_event(A, TEN_AM, "like"), make_event(B, TEN_AM, "like")],
    )
    for source in ("events", "store"):
        result_df = store.read_through(metrics_store, events_df, TEN_AM).select(
            "video_id", "source", "likes"
        )
        assert_same_rows(result_df, [(A, source, 1), (B, "store", 6), (C, "store", 0)])
    assert_same_rows(
        metrics_store.read().select("video_id", "likes"), [(A, 1), (B, 6), (C, None)]
    )


def test_purge_is_idempotent(metrics_store):
    assert_same_rows(store.purge_expired(metrics_store, TEN_AM), [(1, 2, 1)])
    assert_same_rows(store.purge_expired(metrics_store, TEN_AM), [(0, 2, 1)])


def test_upsert_is_idempotent(spark, metrics_store):
    update = {"seq": 1, "video_id": A, "op_ts": TEN_AM, "op": "set", "views": 9}
    changes_df = make_input_df(spark, "metric_changes", [update])
    store.upsert_metrics(metrics_store, changes_df)
    first_run_rows = collect_sorted_rows(metrics_store.read())
    store.upsert_metrics(metrics_store, changes_df)
    assert_same_rows(metrics_store.read(), first_run_rows)
    assert first_run_rows[0][:3] == (A, 9, 5)


def test_write_distinct_events_overwrites_previous_result(spark, warehouse):
    target = warehouse.distinct_events()
    for copies in (1, 3):
        event_tables.write_distinct_events(
            make_input_df(spark, "raw_events", [make_event(A, TEN_AM)] * copies), target
        )
    assert_same_rows(target.read().select("copies", LOAD_ID_COLUMN), [(3, "distinct")])
