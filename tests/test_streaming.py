"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and replays."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, minute

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    A,
    make_arrow_table,
    at,
    make_event,
    make_input_df,
    make_message,
    make_payload,
)
from viewtally.functions.times import MINUTE, SECOND, timestamp_lit
from viewtally.operators.store import is_live
from viewtally.queries import windows as window_queries
from viewtally.queries.instants import LOG_END
from viewtally.queries.statements import load_statement
from viewtally.sources.inputs import INPUT_SCHEMAS, stream_files
from viewtally.streaming import ingest, totals, viewers, windows
from viewtally.streaming.closed_windows import ClosedWindowCountsJob
from viewtally.streaming.store import MetricsStoreJob

TABLES = generate_edge_case_tables()
TEN_AM = at("10:00")


def with_fixed_clock(job_class):
    return lambda warehouse: job_class(warehouse, clock=lambda: LOG_END)


# Maps the SQL statement that computes a job's expected output to (job factory, input table).
JOBS = {
    "stream_window_groups": (windows.WindowGroupingJob, "event_messages"),
    "stream_live_metrics": (with_fixed_clock(windows.LiveMetricsJob), "event_messages"),
    "recent_event_buffer": (
        with_fixed_clock(ingest.RecentEventBufferJob),
        "event_messages",
    ),
    "stream_trending": (windows.TrendingVideosJob, "raw_events"),
    "stream_late_events": (ingest.LateEventRoutingJob, "raw_events"),
    "stream_hourly_metrics": (totals.HourlyMetricsJob, "raw_events"),
    "stream_event_counters": (totals.EventCountersJob, "raw_events"),
    "stream_view_like_match": (viewers.ViewLikeMatchJob, "raw_events"),
    "stream_viewer_sessions": (viewers.ViewerSessionsJob, "raw_events"),
    "stream_viewer_milestones": (viewers.ViewerMilestonesJob, "raw_events"),
    "latency_series": (totals.LatencySeriesJob, "request_log"),
}


class Feed:
    """A file stream source to which a test adds one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder = folder
        self.table = table
        self.files = 0
        self.source = stream_files(spark, str(folder), INPUT_SCHEMAS[table])

    def add(self, rows):
        self.files += 1
        staging_path = self.folder / f".{self.files}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return self.source

    def run_roughly(self, job_factory, rows, pieces=3):
        """Process ``rows`` in ``pieces`` batches, restarting for each and failing the second once before commit."""
        batch_size = -(-len(rows) // pieces)
        for batch_index in range(pieces):
            self.add(rows[batch_index * batch_size : (batch_index + 1) * batch_size])
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="planned stop"):
                    fail_before_commit(job_factory()).catch_up(self.source)
            job = job_factory().catch_up(self.source)
        return job


def fail_before_commit(job):
    """Patch the job to fail after processing a batch but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch_df, load_id):
        original_process(batch_df, load_id)
        raise InterruptedError("planned stop")

    job.process = process_and_fail
    return job


def assert_contents_match_sql(actual_df, statement_name, data_dir):
    columns, expected = run_sql(load_statement(statement_name), data_dir)
    assert_same_rows(actual_df.select(*columns), expected)


def test_every_message_is_stored_or_quarantined_once(
    spark, warehouse, tmp_path, awkward_dir
):
    feed = Feed(spark, tmp_path, "event_messages")
    job = feed.run_roughly(
        lambda: ingest.MessageIngestionJob(warehouse), TABLES["event_messages"]
    )
    assert_contents_match_sql(
        job.events.read().select("*", "metadata.*"), "ingest_event_stream", awkward_dir
    )
    assert job.events.read().count() + job.quarantine.read().count() == len(
        TABLES["event_messages"]
    )


def test_messages_are_deduplicated_across_restarts(
    spark, warehouse, tmp_path, awkward_dir
):
    feed = Feed(spark, tmp_path, "event_messages")
    job = feed.run_roughly(
        lambda: ingest.MessageDeduplicationJob(warehouse), TABLES["event_messages"]
    )
    deduplicated_df = job.table.read().withColumn("payload_bytes", length("payload"))
    assert_contents_match_sql(deduplicated_df, "stream_dedup_messages", awkward_dir)


def test_sketches_merge_across_batches(spark, warehouse, tmp_path, awkward_dir):
    feed = Feed(spark, tmp_path, "raw_events")
    job = feed.run_roughly(
        lambda: windows.LiveViewersJob(warehouse), TABLES["raw_events"], pieces=2
    )
    assert_same_rows(
        job.table.read().drop("sketch"),
        window_queries.approx_live_viewers(spark, awkward_dir),
    )


@pytest.mark.parametrize("order", ["seq", "op_ts"])
def test_store_applies_changes_exactly_once_in_timestamp_order(
    spark, warehouse, tmp_path, awkward_dir, order
):
    warehouse.metrics_store().replace(
        make_input_df(spark, "metrics_snapshot", TABLES["metrics_snapshot"])
    )
    feed = Feed(spark, tmp_path, "metric_changes")
    feed.source = feed.source.filter(col("op_ts") <= timestamp_lit(LOG_END))
    changes = sorted(TABLES["metric_changes"], key=lambda change: change[order])
    job = feed.run_roughly(
        lambda: MetricsStoreJob(warehouse, settle_after=MINUTE), changes
    )
    assert_contents_match_sql(
        job.table.read().filter(is_live(LOG_END)), "metrics_store_job", awkward_dir
    )


def test_windows_are_published_as_processing_time_advances(spark, warehouse, tmp_path):
    feed = Feed(spark, tmp_path, "event_messages")

    def run_job_at(now, *event_times):
        views = [
            make_message(0, make_payload(at(time), user_id=time), at(time))
            for time in event_times
        ]
        job = windows.LiveMetricsJob(warehouse, clock=lambda: at(now)).catch_up(
            feed.add(views)
        )
        return job.table.read().select("window_end", "views")

    assert_same_rows(run_job_at("10:01:59", "10:00:10", "10:01:10"), [])
    assert_same_rows(run_job_at("10:03:00", "10:00:40"), [(at("10:02"), 3)])
    assert_same_rows(run_job_at("10:30:00", "10:29:30"), [(at("10:06"), 1)])
    assert_same_rows(run_job_at("10:03:00", "09:00:00"), [(at("10:06"), 1)])


def test_window_is_emitted_once_and_late_events_are_counted_separately(
    spark, warehouse, tmp_path
):
    feed = Feed(spark, tmp_path, "raw_events")

    def run_job_at(now, *event_times):
        if event_times:
            feed.add([make_event(A, at(time)) for time in event_times])
        return ClosedWindowCountsJob(warehouse, clock=lambda: at(now)).catch_up(
            feed.source
        )

    def read_counts(table):
        return table.read().select(minute("window_end"), "events")

    assert_same_rows(
        read_counts(run_job_at("10:01:59", "10:00:10", "10:01:10").table), []
    )
    assert_same_rows(
        read_counts(run_job_at("10:03:00", "10:00:40").table), [(1, 2), (2, 3)]
    )
    assert_same_rows(
        read_counts(run_job_at("10:03:30", "10:00:20").missed), [(1, 1), (2, 1)]
    )
    assert_same_rows(
        read_counts(run_job_at("10:30:00").table),
        [(1, 2), (2, 3), (3, 4), (4, 4), (5, 4), (6, 1)],
    )


def test_closed_open_and_late_counts_sum_to_total_across_batches(
    spark, warehouse, tmp_path
):
    job_factory = with_fixed_clock(ClosedWindowCountsJob)
    events = TABLES["raw_events"]
    job = Feed(spark, tmp_path, "raw_events").run_roughly(
        lambda: job_factory(warehouse), events
    )
    assert job.read().agg(F.sum("events")).first()[0] == 5 * len(events)


def test_running_job_picks_up_new_files(spark, warehouse, tmp_path):
    feed = Feed(spark, tmp_path, "raw_events")
    job = totals.EventCountersJob(warehouse)
    query = job.start(feed.source, every=SECOND / 5)
    try:
        for expected_views in (1, 2):
            feed.add([make_event(A, TEN_AM)])
            query.processAllAvailable()
            assert_same_rows(job.table.read().select("views"), [(expected_views,)])
    finally:
        query.stop()


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    feed = Feed(spark, tmp_path, "raw_events")
    job = viewers.ViewerSessionsJob(warehouse)
    job.catch_up(
        feed.add(
            [
                make_event(A, time, user="u")
                for time in (TEN_AM, at("11:00"), at("11:30:01"))
            ]
        )
    )
    assert job.table.read().count() == 3
    job.catch_up(feed.add([make_event(A, at("10:30"), user="u")]))
    assert_same_rows(
        job.table.read(),
        [("u", TEN_AM, at("11:00"), 3), ("u", at("11:30:01"), at("11:30:01"), 1)],
    )


def test_milestones_are_updated_by_new_and_backdated_views(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "raw_events")
    job = viewers.ViewerMilestonesJob(warehouse)

    def process_views(users, offset_seconds=lambda user: user):
        job.catch_up(
            feed.add(
                [
                    make_event(A, TEN_AM + offset_seconds(u) * SECOND, user=f"u{u}")
                    for u in users
                ]
            )
        )
        return job.table.read().select("milestone", "reached_at")

    assert_same_rows(process_views(range(1, 100)), [(10, TEN_AM + 10 * SECOND)])
    assert_same_rows(
        process_views(range(90, 120)),
        [(10, TEN_AM + 10 * SECOND), (100, TEN_AM + 100 * SECOND)],
    )
    assert_same_rows(
        process_views([119], lambda _: 0),
        [(10, TEN_AM + 9 * SECOND), (100, TEN_AM + 99 * SECOND)],
    )
    # Audience growth that crosses no milestone must not trigger viewer ranking.
    monkeypatch.delattr(viewers, "first_arrivals")
    assert process_views(range(100, 200)).count() == 2
    assert_same_rows(job.sizes.read(), [(A, 199)])


def test_milestone_update_ranks_only_recent_viewers(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "raw_events")
    job = viewers.ViewerMilestonesJob(warehouse)
    later_ts = at("10:00", "2024-01-09")
    early_views = [
        make_event(A, TEN_AM + n * SECOND, user=f"u{n}") for n in range(1, 95)
    ]
    job.catch_up(
        feed.add([*early_views, make_event(A, later_ts + 2 * SECOND, user="backdated")])
    )
    job.catch_up(feed.add([make_event(A, TEN_AM, user="backdated")]))

    ranked_row_counts = []
    first_arrivals = viewers.first_arrivals
    monkeypatch.setattr(
        viewers,
        "first_arrivals",
        lambda df: ranked_row_counts.append(df.count()) or first_arrivals(df),
    )
    job.catch_up(
        feed.add(
            [make_event(A, later_ts + n * SECOND, user=f"new{n}") for n in range(1, 9)]
        )
    )
    assert_same_rows(
        job.table.read(),
        [(A, 10, TEN_AM + 9 * SECOND), (A, 100, later_ts + 5 * SECOND)],
    )
    # Ranking covers the eight new viewers and both timestamps of the backdated viewer, but not the other 94.
    assert ranked_row_counts == [10]


def test_messages_are_redelivered_on_restart_after_handler_failure(
    spark, warehouse, tmp_path
):
    source = Feed(spark, tmp_path, "event_messages").add(
        [make_message(1, b"7"), make_message(2, None)]
    )
    deliveries = []

    def handler(decoded_df, load_id):
        deliveries.append(([row.message_id for row in decoded_df.collect()], load_id))
        if len(deliveries) <= 2:
            raise InterruptedError("planned stop")

    with pytest.raises(StreamingQueryException, match="planned stop"):
        ingest.MessageConsumerJob(warehouse, handler, attempts=2).catch_up(source)
    job = (
        ingest.MessageConsumerJob(warehouse, handler).catch_up(source).catch_up(source)
    )
    assert deliveries == [([1], deliveries[0][1])] * 3
    assert_same_rows(job.dead_letters.read().select("message_id"), [(2,)])
