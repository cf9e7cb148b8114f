"""Streaming jobs that maintain running aggregates without dropping late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from viewtally.functions.events import is_type, total_view_time
from viewtally.functions.times import hour_start, format_interval
from viewtally.operators.metrics import (
    PARTIAL_AGGREGATE_COLUMNS,
    to_partial_aggregates,
    merge_partial_aggregates,
    compute_standard_metrics,
)
from viewtally.operators.monitoring import DEFAULT_POLICY, AlertPolicy, latency_series
from viewtally.schemas import BIGINT, DOUBLE, HOURLY_METRICS, STRING, TIMESTAMP, record
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import BatchJournal, StreamJob

EVENT_COUNTERS_SCHEMA = record(
    video_id=STRING,
    views=BIGINT,
    likes=BIGINT,
    comments=BIGINT,
    shares=BIGINT,
    watch_time=DOUBLE,
    last_event=TIMESTAMP,
)
LATENCY_SERIES_SCHEMA = record(
    point_ts=TIMESTAMP, samples=BIGINT, avg_latency_ms=DOUBLE
)


class HourlyMetricsJob(StreamJob):
    """Aggregate events into standard metrics per video and hour in ``table``, updating them for late events."""

    def __init__(self, warehouse: Warehouse, name: str = "streamed_hourly_metrics"):
        super().__init__(warehouse, name)
        journal_schema = record(
            video_id=STRING, hour_start=TIMESTAMP, **PARTIAL_AGGREGATE_COLUMNS
        )
        self.journal = BatchJournal(
            warehouse, name, journal_schema, "hour_start", ["video_id"]
        )
        self.table = warehouse.keyed_table(
            name, HOURLY_METRICS, ["hour_start", "video_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return to_partial_aggregates(source).select(
            "video_id", hour_start(), *PARTIAL_AGGREGATE_COLUMNS
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        keys = self.table.keys
        partial_aggregates = self.journal.record_and_complete(
            merge_partial_aggregates(batch, keys), load_id, keys
        )
        self.table.upsert(compute_standard_metrics(partial_aggregates, keys), load_id)


class EventCountersJob(StreamJob):
    """Aggregate events into all-time view counts, reaction counts and watch time per video in ``table``.

    Spark's state store holds the running totals, one small row per video. The job upserts totals
    rather than increments, so replaying a batch is idempotent.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, name: str = "event_counters"):
        super().__init__(warehouse, name)
        self.table = warehouse.keyed_table(name, EVENT_COUNTERS_SCHEMA, ["video_id"])

    def prepare(self, source: DataFrame) -> DataFrame:
        event_types = ("view", "like", "comment", "share")
        return source.groupBy("video_id").agg(
            *[
                count_if(is_type(event_type)).alias(f"{event_type}s")
                for event_type in event_types
            ],
            total_view_time().alias("watch_time"),
            F.max("event_timestamp").alias("last_event"),
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.table.upsert(batch, load_id)


class LatencySeriesJob(StreamJob):
    """Aggregate the request log into mean latency per check interval in ``table``.

    The state is one small row per interval. ``watermark_delay`` sets a watermark that evicts old
    state, at the cost of dropping log records that arrive later than that delay.
    """

    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        policy: AlertPolicy = DEFAULT_POLICY,
        watermark_delay: timedelta | None = None,
        name: str = "latency_series",
    ):
        super().__init__(warehouse, name)
        self.policy = policy
        self.give_up_after = watermark_delay
        self.table = warehouse.keyed_table(name, LATENCY_SERIES_SCHEMA, ["point_ts"])

    def prepare(self, source: DataFrame) -> DataFrame:
        if self.give_up_after is not None:
            source = source.withWatermark(
                "request_ts", format_interval(self.give_up_after)
            )
        return latency_series(source, self.policy)

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.table.upsert(batch, load_id)
