"""Table names, locations and layouts for a deployment."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import MapType, StructType

from viewtally import schemas
from viewtally.plans.reuse import get_checkpoint_dir
from viewtally.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    record,
)
from viewtally.sources.day_table import DayPartitionedTable, TableLayout
from viewtally.sources.keyed_table import KeyedTable

# ``message_id`` is negative for events from a bulk batch and null for events loaded directly.
EVENTS = TableLayout(
    record(**schemas.EVENT_FIELDS, received_at=TIMESTAMP, message_id=BIGINT),
    time="event_timestamp",
    day="event_date",
    sort_by=("video_id", "event_type", "event_timestamp"),
    required=("video_id", "event_type", "received_at"),
)

DISTINCT_EVENTS = replace(
    EVENTS, schema=record(**schemas.EVENT_FIELDS, received_at=TIMESTAMP, copies=BIGINT)
)

QUARANTINE = TableLayout(
    record(message_id=BIGINT, publish_time=TIMESTAMP, payload=BINARY, error=STRING),
    time="publish_time",
    day="publish_date",
    sort_by=("error", "publish_time"),
)

BATCH_REJECTS = TableLayout(
    record(
        batch_id=STRING, stored_at=TIMESTAMP, position=INT, content=STRING, error=STRING
    ),
    time="stored_at",
    day="stored_date",
    sort_by=("batch_id", "position"),
)

BATCH_LEDGER = record(
    batch_id=STRING,
    readable=BOOLEAN,
    valid_events=BIGINT,
    rejected_events=BIGINT,
    first_error=STRING,
    stored_at=TIMESTAMP,
    digest=STRING,
    load_id=STRING,
)

# One row per video and hour.
HOURLY_METRICS = TableLayout(
    schemas.HOURLY_METRICS,
    time="hour_start",
    day="event_date",
    sort_by=("video_id", "hour_start"),
    required=("video_id",),
)

# One row per video, hour and run, for deployments that append every run.
HOURLY_HISTORY = TableLayout(
    schemas.HOURLY_HISTORY,
    time="hour_start",
    day="event_date",
    sort_by=("video_id", "hour_start"),
    required=("video_id", "written_at"),
)

TRAILING_METRICS = TableLayout(
    record(
        video_id=STRING,
        run_ts=TIMESTAMP,
        metrics=record(
            unique_views=BIGINT,
            likes=BIGINT,
            total_watch_time=DOUBLE,
            unique_users=BIGINT,
            countries_reached=BIGINT,
            engagement_rate=DOUBLE,
            device_breakdown=MapType(STRING, BIGINT),
            quality_breakdown=MapType(STRING, BIGINT),
        ),
    ),
    time="run_ts",
    day="run_date",
    sort_by=("video_id", "run_ts"),
    required=("video_id",),
)

AUDIENCE_SKETCHES = TableLayout(
    record(video_id=STRING, event_date=DATE, sketch=BINARY),
    time="event_date",
    day="sketch_date",
    sort_by=("video_id",),
)

LATENCY_POINTS = TableLayout(
    record(check_ts=TIMESTAMP, samples=BIGINT, avg_latency_ms=DOUBLE),
    time="check_ts",
    day="check_date",
    sort_by=("check_ts",),
)

ALERT_LOG = replace(
    LATENCY_POINTS,
    schema=record(check_ts=TIMESTAMP, alert=STRING, value=DOUBLE, threshold=DOUBLE),
)


class Warehouse:
    """Tables under one root folder, named ``<prefix><table>`` in the catalog.

    The prefix may include a database, as in ``"analytics."``. Tables are created on access if they
    do not exist.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for temporary tables in the shared checkpoint directory."""
        name = f"viewtally_{uuid.uuid4().hex}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", f"{name}_")

    def day_table(self, name: str, layout: TableLayout) -> DayPartitionedTable:
        """Return a day-partitioned table with the given name and layout."""
        return DayPartitionedTable(
            self.spark, f"{self.prefix}{name}", f"{self.root}/{name}", layout
        )

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table with one row per key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def events(self, name: str = "raw_events") -> DayPartitionedTable:
        """Return the table of valid events."""
        return self.day_table(name, EVENTS)

    def distinct_events(self, name: str = "distinct_events") -> DayPartitionedTable:
        """Return the table of deduplicated events."""
        return self.day_table(name, DISTINCT_EVENTS)

    def quarantine(self, name: str = "rejected_messages") -> DayPartitionedTable:
        """Return the table of rejected messages, each with its raw payload and error."""
        return self.day_table(name, QUARANTINE)

    def batch_rejects(self, name: str = "rejected_batch_events") -> DayPartitionedTable:
        """Return the table of rejected elements and unreadable bodies from bulk batches."""
        return self.day_table(name, BATCH_REJECTS)

    def batch_ledger(self, name: str = "loaded_batches") -> KeyedTable:
        """Return the table of load reports, one per loaded bulk batch."""
        return self.keyed_table(name, BATCH_LEDGER, ["batch_id"])

    def hourly_metrics(self, name: str = "hourly_metrics") -> DayPartitionedTable:
        """Return the table of metrics per video and clock hour."""
        return self.day_table(name, HOURLY_METRICS)

    def hourly_history(self, name: str = "hourly_history") -> DayPartitionedTable:
        """Return the table of hourly metrics from every run, with the run timestamp."""
        return self.day_table(name, HOURLY_HISTORY)

    def trailing_metrics(self, name: str = "trailing_metrics") -> DayPartitionedTable:
        """Return the table of nested metrics for the hour before each run."""
        return self.day_table(name, TRAILING_METRICS)

    def metrics_store(self, name: str = "metrics_store") -> KeyedTable:
        """Return the table of current metrics per video, each row with its expiry time."""
        return self.keyed_table(name, schemas.METRICS_SNAPSHOT, ["video_id"])

    def window_metrics(self, name: str = "window_metrics") -> KeyedTable:
        """Return the table of metrics per video and sliding window."""
        schema = record(video_id=STRING, window_end=TIMESTAMP, **schemas.METRICS)
        return self.keyed_table(name, schema, ["window_end", "video_id"])

    def audience_sketches(self, name: str = "audience_sketches") -> DayPartitionedTable:
        """Return the table of bounded-size viewer sketches, one per video and day."""
        return self.day_table(name, AUDIENCE_SKETCHES)

    def latency_points(self, name: str = "latency_points") -> DayPartitionedTable:
        """Return the table of mean API latency per monitoring check."""
        return self.day_table(name, LATENCY_POINTS)

    def alert_log(self, name: str = "alert_log") -> DayPartitionedTable:
        """Return the table of alerts raised by monitoring checks."""
        return self.day_table(name, ALERT_LOG)
