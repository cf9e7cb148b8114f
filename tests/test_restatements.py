"""Tests for jobs that modify stored rows, covering interruptions, reruns and redelivered input."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.rows import (
    A,
    B,
    at,
    make_event,
    make_input_df,
    make_df,
    make_message,
    make_payload,
)
from tests.test_jobs import stop
from viewtally.functions.times import DAY, MINUTE
from viewtally.jobs import event_tables, ingest, restatements
from viewtally.operators.messages import parse_events
from viewtally.operators.metrics import hourly_metrics
from viewtally.sources.deliveries import stream_lines
from viewtally.streaming.ingest import MessageDeduplicationJob

TEN_AM = at("10:00")


def make_events_table(warehouse, rows):
    table = warehouse.events()
    event_tables.append_events(
        table, make_input_df(warehouse.spark, "raw_events", rows)
    )
    return table


def load_per_user(table, rows):
    events = make_input_df(table.spark, "raw_events", rows).withColumn(
        "message_id", lit(None).cast("bigint")
    )
    table.append_loads(events, col("user_id"))


def test_hour_spanning_cutoff_is_fully_archived_once(warehouse, monkeypatch):
    events_table = make_events_table(
        warehouse,
        [make_event(A, TEN_AM + n * 20 * MINUTE, user=f"u{n}") for n in range(3)],
    )
    history_table = warehouse.hourly_history()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(events_table, "drop_days", stop)
        restatements.archive_expiring(events_table, history_table, at("10:10"), 0)
    for cutoff in (at("10:10"), at("10:30")):
        report = restatements.archive_expiring(events_table, history_table, cutoff, 0)
        assert_same_rows(
            report.select("action", "deleted_events", "unique_views"), [("kept", 1, 3)]
        )
    assert (history_table.read().count(), events_table.read().count()) == (1, 1)


def test_retrying_interrupted_erasure_leaves_tables_consistent(
    spark, warehouse, monkeypatch
):
    rows = [
        make_event(A, TEN_AM, user="bot"),
        make_event(A, TEN_AM, user="u"),
        make_event(A, TEN_AM),
        make_event(B, TEN_AM + DAY, user="bot"),
    ]
    events_table = make_events_table(warehouse, rows)
    hourly_table = warehouse.hourly_metrics()
    hourly_table.append(hourly_metrics(events_table.read()))
    users = make_df(spark, "user_id string", [("bot",), ("bot",), (None,)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(events_table, "rewrite", stop)
        restatements.erase_users(events_table, hourly_table, users)
    report = restatements.erase_users(events_table, hourly_table, users)
    assert_same_rows(
        report.select("video_id", "action", "unique_views"),
        [(A, "restated", 1), (B, "deleted", None)],
    )
    assert_same_rows(hourly_table.read().select("video_id", "unique_views"), [(A, 1)])
    assert (
        events_table.read().count() == 2
        and restatements.erase_users(events_table, hourly_table, users).isEmpty()
    )


def test_append_skips_compacted_load_but_accepts_late_load(warehouse):
    table = warehouse.events()
    load_per_user(
        table,
        [make_event(A, TEN_AM, user=user_id) for user_id in ("one", "one", "two")],
    )
    event_tables.compact_daily_loads(table, (TEN_AM + DAY).date())
    load_per_user(
        table, [make_event(A, TEN_AM, user=user_id) for user_id in ("two", "three")]
    )
    assert (table.read().count(), len(table.partitions())) == (4, 2)


def test_dropping_day_with_many_loads_uses_few_spark_jobs(spark, warehouse):
    table, sc = warehouse.events(), spark.sparkContext
    load_per_user(
        table,
        [
            make_event(A, TEN_AM + DAY, user="kept"),
            *[make_event(A, TEN_AM, user=f"u{n}") for n in range(100)],
        ],
    )
    sc.setLocalProperty("spark.jobGroup.id", "dropping")
    table.drop_days({TEN_AM.date()})
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("dropping")) <= 3
    assert (
        table.read().count()
        == len(list(Path(table.location.removeprefix("file:")).rglob("*.parquet")))
        == 1
    )


def test_corrected_batch_replaces_its_rows_idempotently(spark, warehouse):
    tables = events_table, rejects_table, ledger_table = (
        warehouse.events(),
        warehouse.batch_rejects(),
        warehouse.batch_ledger(),
    )
    payload = make_payload().decode()
    initial_batches = [
        {"batch_id": batch_id, "stored_at": TEN_AM, "body": f"[{payload}, 7]"}
        for batch_id in "ab"
    ]
    corrected_batch = {
        "batch_id": "a",
        "stored_at": TEN_AM + MINUTE,
        "body": f"[{payload}, {payload}, {payload}]",
    }
    for rows in (
        initial_batches,
        [*initial_batches, corrected_batch],
        [corrected_batch],
        initial_batches,
    ):
        ingest.load_batches(make_input_df(spark, "event_batches", rows), *tables)
    assert events_table.read().count() == 4
    assert_same_rows(rejects_table.read().select("batch_id"), [("b",)])
    assert_same_rows(
        ledger_table.read().select("batch_id", "valid_events"), [("a", 3), ("b", 1)]
    )


def test_identical_lines_are_separate_messages(spark, warehouse, tmp_path):
    (tmp_path / "likes.jsonl").write_bytes(
        make_payload() + b"\r\n" + make_payload() + b"\n"
    )
    job = MessageDeduplicationJob(warehouse).catch_up(
        stream_lines(spark, str(tmp_path))
    )
    assert_same_rows(job.table.read().select("payload"), [(make_payload(),)] * 2)


def test_only_integers_in_int64_range_are_parsed(spark):
    cases = {
        "9.223372036854775808e18": None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    rows = [
        make_message(n, f'{{"event_timestamp": {text}}}'.encode())
        for n, text in enumerate(cases)
    ]
    parsed_df = parse_events(make_input_df(spark, "event_messages", rows)).select(
        "message_id", "event_timestamp"
    )
    assert_same_rows(parsed_df, enumerate(cases.values()))
