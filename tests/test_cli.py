"""End-to-end tests of the command-line interface."""

import json

import pytest

from tests.comparing import assert_same_rows
from tests.rows import A, B, at, make_df, make_payload
from viewtally.cli import build_parser, main
from viewtally.schemas import EVENT_SCHEMA
from viewtally.sources.deliveries import kafka_records_to_messages


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        main(
            [
                "--warehouse",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
                *map(str, args),
            ]
        )

    return run_command


def test_pipeline_from_jsonl_ingestion_to_cleanup(
    spark, warehouse, tmp_path, run, capsys
):
    input_dir = tmp_path / "inbox"
    schema_path = tmp_path / "schema.json"
    output_dir = tmp_path / "answer"
    input_dir.mkdir()
    # The last line is deliberately corrupted.
    lines = [
        make_payload(user_id="u1"),
        make_payload(at("11:30"), user_id="u1", video_id=B),
        make_payload(),
        b"\xff",
    ]
    (input_dir / "first.jsonl").write_bytes(b"\n".join(lines))
    schema_path.write_text(
        json.dumps(EVENT_SCHEMA | {"required": [*EVENT_SCHEMA["required"], "user_id"]})
    )

    run("setup")
    run("stream", "ingest", input_dir, "--lines", "--schema", schema_path)
    assert_same_rows(
        warehouse.quarantine().read().select("payload", "error"),
        [(make_payload(), "required:user_id"), (b"\xff", "malformed_json")],
    )

    run("rollup", "2024-01-01T10:00", "--end", "2024-01-01T12:00+01:00")
    run("--output", output_dir, "history", "2024-01-01", "2024-01-02")
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("video_id", "views"),
        [(A, 1), (B, 1)],
    )

    run("lookup", "--as-of", "2024-01-01T11:31")
    capsys.readouterr()
    run("trending", "--as-of", "2024-01-01T12:00")
    assert B in capsys.readouterr().out

    run("cleanup", 1, "--as-of", "2024-01-02T11:00")
    assert "deleted 1 events" in capsys.readouterr().out

    run("purge", "--as-of", "2024-01-02T11:00")
    capsys.readouterr()
    run("superseded")
    (superseded_dir,) = capsys.readouterr().out.split()
    assert "/metrics_store/000000000001." in superseded_dir


def test_rejects_unsupported_job_options(tmp_path, run):
    with pytest.raises(SystemExit, match="no use for: ttl"):
        run("stream", "counters", tmp_path, "--ttl", 60)


def test_lists_and_runs_queries(small_dir, run, capsys):
    run("queries")
    assert "trending_videos" in capsys.readouterr().out
    run("query", "trending_videos", small_dir)
    assert "engagement_rate" in capsys.readouterr().out
    assert "load-batches" in build_parser().format_help()


def test_kafka_partition_and_offset_produce_unique_message_ids(spark):
    rows = [
        (partition, offset, at("10:00"), b"{}")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    records_df = make_df(
        spark, "partition int, offset long, timestamp timestamp, value binary", rows
    )
    assert (
        kafka_records_to_messages(records_df).select("message_id").distinct().count()
        == 4
    )
