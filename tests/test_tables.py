"""Tests for partitioned and keyed tables: file layout, idempotent writes and failure recovery."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.rows import A, B, C, at, make_event, make_input_df, make_df
from viewtally.jobs.event_tables import append_events, compact_daily_loads
from viewtally.schemas import BIGINT, STRING, record
from viewtally.sources.folders import CommitFolder
from viewtally.sources.keyed_table import KeyedTable
from viewtally.sources.warehouse import Warehouse

MONDAY = at("10:00", "2024-01-01")
TUESDAY = at("10:00", "2024-01-02")


@pytest.fixture
def local(spark, tmp_path, warehouse):
    """Return a warehouse rooted at ``tmp_path`` so that tests can inspect its files."""
    return Warehouse(spark, str(tmp_path), warehouse.prefix)


def events(spark, *rows):
    return make_input_df(spark, "raw_events", rows)


def read_video_ids(table):
    return sorted(row.video_id for row in table.read().collect())


def test_files_are_partitioned_by_date_and_sorted_by_video_and_type(
    spark, local, tmp_path
):
    rows = [
        make_event(video_id, ts, event_type)
        for event_type in ("view", "like")
        for video_id in (C, A, B)
        for ts in (MONDAY, TUESDAY)
    ]
    append_events(local.events(), events(spark, *rows))
    files = list(tmp_path.glob("raw_events/event_date=*/*/*.parquet"))
    assert {file.parts[-3] for file in files} == {
        "event_date=2024-01-01",
        "event_date=2024-01-02",
    }
    for file in files:
        sort_keys = [
            (row["video_id"], row["event_type"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_retried_load_overwrites_only_its_previous_attempt(spark, warehouse):
    table = warehouse.events()
    append_events(
        table, events(spark, make_event(A, MONDAY), make_event(A, MONDAY)), "first"
    )
    append_events(
        table, events(spark, make_event(B, MONDAY), make_event(B, TUESDAY)), "second"
    )
    append_events(table, events(spark, make_event(C, MONDAY)), "second")
    assert read_video_ids(table) == [A, A, C]


def test_append_rejects_schema_violations(spark, warehouse):
    table = warehouse.events()
    valid_df = events(spark, make_event(A, MONDAY))
    for invalid_df in (
        valid_df.drop("user_id"),
        valid_df.withColumn("x", lit(1)),
        valid_df.withColumn("user_id", lit(1)),
    ):
        with pytest.raises(ValueError, match="do not fit"):
            append_events(table, invalid_df)
    assert read_video_ids(table) == []

    append_events(table, valid_df, "retried")
    with pytest.raises(Exception, match="video_id must not be null"):
        append_events(
            table,
            events(spark, make_event(B, MONDAY), make_event(None, MONDAY)),
            "retried",
        )
    assert read_video_ids(table) == [A]


def test_new_catalog_discovers_existing_files_via_relative_path(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "it's here")
    append_events(
        Warehouse(spark, root, warehouse.prefix).events(),
        events(spark, make_event(A, MONDAY)),
    )
    assert read_video_ids(
        Warehouse(spark, os.path.relpath(root), f"{warehouse.prefix}new_").events()
    ) == [A]


def test_min_and_max_dates_can_be_stored(spark, warehouse):
    table = warehouse.events()
    boundary_timestamps = [at("00:00", "0001-01-01"), at("23:59:59", "9999-12-31")]
    append_events(
        table, events(spark, *[make_event(A, ts) for ts in boundary_timestamps])
    )
    assert table.days() == {date.min, date.max}
    assert table.read_days(table.days()).count() == 2


def test_recover_completes_interrupted_partition_rewrite(
    spark, local, tmp_path, monkeypatch
):
    table = local.events()
    append_events(
        table,
        events(
            spark, make_event(A, MONDAY), make_event(B, MONDAY), make_event(C, TUESDAY)
        ),
    )

    def fail_during_overwrite(df):
        for file in tmp_path.glob("raw_events/event_date=2024-01-01/*/*.parquet"):
            file.unlink()
        raise InterruptedError

    monkeypatch.setattr(table, "_overwrite", fail_during_overwrite)
    with pytest.raises(InterruptedError):
        table.rewrite({MONDAY.date()}, lambda df: df.filter(col("video_id") != A))
    assert read_video_ids(table) == [C]

    reopened_table = local.events()
    reopened_table.recover()
    assert read_video_ids(reopened_table) == [B, C]
    reopened_table.drop_days({MONDAY.date()})
    reopened_table.recover()
    assert read_video_ids(reopened_table) == [C]


def test_interrupted_compaction_does_not_duplicate_rows(spark, warehouse, monkeypatch):
    table = warehouse.events()
    for video_id in (A, B):
        append_events(
            table,
            events(spark, make_event(video_id, MONDAY), make_event(video_id, TUESDAY)),
        )
    monkeypatch.setattr(table, "_empty", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        compact_daily_loads(table, TUESDAY.date())

    reopened_table = warehouse.events()
    assert compact_daily_loads(reopened_table, TUESDAY.date()) == set()
    assert read_video_ids(reopened_table) == [A, A, B, B]
    assert sorted(day.day for day, _ in reopened_table.partitions()) == [1, 2, 2]


def test_loads_can_run_concurrently(spark, warehouse):
    table = warehouse.events()
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda video_id: append_events(
                    table, events(spark, make_event(video_id, MONDAY))
                ),
                [A, B, C],
            )
        )
    assert read_video_ids(table) == [A, B, C]


def test_table_without_dynamic_partition_overwrite_is_rejected(spark, warehouse):
    schema_ddl = warehouse.events().read().schema.toDDL()
    spark.sql(
        f"CREATE TABLE {warehouse.prefix}foreign ({schema_ddl}) USING parquet "
        f"PARTITIONED BY (event_date, load_id) LOCATION '{warehouse.root}/foreign'"
    )
    with pytest.raises(ValueError, match="lacks the option"):
        warehouse.events("foreign")


def make_keyed_table(spark, location, **options):
    return KeyedTable(
        spark, str(location), record(k=STRING, v=BIGINT), ["k"], **options
    )


def make_key_value_df(spark, **values):
    return make_df(spark, "k string, v long", values.items())


@pytest.mark.parametrize("max_parts", [1, 2, 16])
def test_upserts_and_deletes_apply_in_order(spark, tmp_path, max_parts):
    table = make_keyed_table(spark, tmp_path, max_parts=max_parts)
    assert_same_rows(table.read(), [])
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1))
    table.upsert(
        make_key_value_df(spark, a=2), deletes=make_key_value_df(spark, b=1, c=1)
    )
    table.upsert(make_key_value_df(spark, c=None, d=3), "third")
    assert_same_rows(
        make_keyed_table(spark, tmp_path).read(), [("a", 2), ("c", None), ("d", 3)]
    )
    assert table.has_commit("third") and not table.has_commit("fourth")


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, max_parts=3)
    table.replace(spark.range(50_000).selectExpr("string(id) AS k", "id AS v"), "large")
    for n in range(6):
        table.upsert(
            make_key_value_df(spark, new=n),
            deletes=make_key_value_df(spark, **{str(n): n}),
        )
    assert_same_rows(table.read().filter("v < 7"), [("6", 6), ("new", 5)])
    assert any(".large/" in file for file in table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table = make_keyed_table(spark, tmp_path)
    table.replace(make_key_value_df(spark, a=1))
    with monkeypatch.context() as patch:
        patch.setattr(CommitFolder, "mark", lambda *_: None)
        table.replace(make_key_value_df(spark, lost=2))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(make_key_value_df(spark, b=3))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_writer_deletes_only_its_own_old_snapshots(spark, tmp_path):
    make_keyed_table(spark, tmp_path).replace(
        make_key_value_df(spark, a=0), "earlier-run"
    )
    table = make_keyed_table(spark, tmp_path)
    for n in range(1, 4):
        table.replace(make_key_value_df(spark, a=n), f"own-{n}")
    retained_commits = sorted(
        folder.name.split(".")[2] for folder in tmp_path.iterdir()
    )
    assert retained_commits == ["earlier-run", "own-2", "own-3"]


def test_superseded_lists_folders_older_than_latest_snapshot(spark, tmp_path):
    for n in range(3):
        make_keyed_table(spark, tmp_path).replace(
            make_key_value_df(spark, a=n), f"run-{n}"
        )
    make_keyed_table(spark, tmp_path).upsert(make_key_value_df(spark, b=1))
    (tmp_path / "000000000005.0.unfinished").mkdir()
    assert [
        path.rpartition(".")[2]
        for path in make_keyed_table(spark, tmp_path).superseded()
    ] == ["run-0", "run-1"]
