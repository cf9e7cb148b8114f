"""Test that writes to day-partitioned tables keep tasks small and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tests.growth.plans import plan_of
from tests.rows import A, at, make_event, make_input_df, write_tables
from viewtally.jobs import event_tables, restatements
from viewtally.queries import events
from viewtally.sources.day_table import TableLayout


@pytest.mark.usefixtures("hot_keys")
def test_daily_load_counts_are_broadcast_joined_to_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"raw_events": [make_event(A, at("10:00")), make_event(A, at("11:00"))]},
    )
    result_df = events.consolidate_event_loads(spark, data_dir)
    assert re.findall(r"\w+Join", plan_of(result_df)) == ["BroadcastHashJoin"]
    assert [row.day_loads for row in result_df.collect()] == [1, 1]


def test_large_file_is_deduplicated_in_small_splits(spark, warehouse, tmp_path):
    # Incompressible synthetic user IDs produce a file of about 25 MB.
    users_df = spark.range(0, 3000, 1, 1).selectExpr(
        "array_join(transform(sequence(1, 230), n -> uuid()), '') AS user_id"
    )
    events_df = users_df.crossJoin(
        broadcast(
            make_input_df(spark, "raw_events", [make_event(A, at("10:00"))]).drop(
                "user_id"
            )
        )
    )
    events_df.write.parquet(str(tmp_path / "events"), compression="none")
    split_size = col("_metadata.file_block_length").cast("double")
    source_df = spark.read.parquet(str(tmp_path / "events")).withColumn(
        "watch_time", split_size
    )
    table = warehouse.distinct_events()
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        event_tables.write_distinct_events(source_df, table)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    row_count, max_split_size = (
        table.read().agg(count("*"), F.max("watch_time")).first()
    )
    assert (row_count, max_split_size) == (3000, 16 << 20)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_large_day_partition_is_written_by_multiple_tasks(spark, warehouse):
    receipts_df = spark.range(600_000).select(
        xxhash64("id").alias("message_id"), lit(at("10:00")).alias("time")
    )
    table = warehouse.day_table(
        "receipts", TableLayout(receipts_df.schema, "time", "day", ("message_id",))
    )
    table.append(receipts_df)
    assert table.read().count() == 600_000
    assert len(table.read().inputFiles()) > 1


@pytest.mark.usefixtures("hot_keys")
def test_user_erasure_does_not_shuffle_retained_events(spark, warehouse, monkeypatch):
    table = warehouse.events()
    events_df = make_input_df(
        spark, "raw_events", [make_event(A, at("10:00"), user=user) for user in "ab"]
    )
    event_tables.append_events(table, events_df)
    plans = []
    commit = table._staging.commit
    overwrite = table._overwrite
    monkeypatch.setattr(
        table._staging,
        "commit",
        lambda *args: plans.append(plan_of(args[1])) or commit(*args),
    )
    monkeypatch.setattr(
        table,
        "_overwrite",
        lambda staged_df: plans.append(plan_of(staged_df)) or overwrite(staged_df),
    )
    restatements.erase_users(
        table, warehouse.hourly_metrics(), events_df.filter("user_id = 'a'")
    )
    assert [row.user_id for row in table.read().collect()] == ["b"]
    assert len(plans) == 2 and "Exchange hashpartitioning" not in "".join(plans)
