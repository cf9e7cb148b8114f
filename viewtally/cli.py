"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally import defaults, schemas
from viewtally.functions.times import as_utc, timestamp_lit, utc_now
from viewtally.jobs import event_tables, ingest, restatements, rollups
from viewtally.jobs.monitor import monitor_service
from viewtally.jobs.store import purge_expired
from viewtally.operators.history import historical_metrics
from viewtally.operators.metrics import recent_metrics
from viewtally.operators.monitoring import AlertPolicy
from viewtally.operators.store import current_metrics, trending_videos
from viewtally.operators.windows import SlidingWindows
from viewtally.queries.catalog import all_queries
from viewtally.session import build_session
from viewtally.sources.deliveries import stream_lines
from viewtally.sources.inputs import read_files, stream_files
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming import ingest as intake
from viewtally.streaming import totals, viewers, windows
from viewtally.streaming.closed_windows import ClosedWindowCountsJob
from viewtally.streaming.realtime import RealtimeServingJob, union_messages_and_changes
from viewtally.streaming.store import MetricsStoreJob

# Maps each streaming job name to its job class and input schema.
STREAM_JOBS = {
    "archive": (intake.MessageArchiveJob, schemas.EVENT_MESSAGES),
    "ingest": (intake.MessageIngestionJob, schemas.EVENT_MESSAGES),
    "deduplicate": (intake.MessageDeduplicationJob, schemas.EVENT_MESSAGES),
    "buffer": (intake.RecentEventBufferJob, schemas.EVENT_MESSAGES),
    "window-groups": (windows.WindowGroupingJob, schemas.EVENT_MESSAGES),
    "live-metrics": (windows.LiveMetricsJob, schemas.EVENT_MESSAGES),
    "late-events": (intake.LateEventRoutingJob, schemas.RAW_EVENTS),
    "trending": (windows.TrendingVideosJob, schemas.RAW_EVENTS),
    "live-viewers": (windows.LiveViewersJob, schemas.RAW_EVENTS),
    "closed-windows": (ClosedWindowCountsJob, schemas.RAW_EVENTS),
    "hourly": (totals.HourlyMetricsJob, schemas.RAW_EVENTS),
    "counters": (totals.EventCountersJob, schemas.RAW_EVENTS),
    "view-likes": (viewers.ViewLikeMatchJob, schemas.RAW_EVENTS),
    "sessions": (viewers.ViewerSessionsJob, schemas.RAW_EVENTS),
    "milestones": (viewers.ViewerMilestonesJob, schemas.RAW_EVENTS),
    "store": (MetricsStoreJob, schemas.METRIC_CHANGES),
    "latency": (totals.LatencySeriesJob, schemas.REQUEST_LOG),
}

# Jobs whose journals are safe to trim: each result depends only on rows with nearby timestamps.
TRIMMABLE_JOBS = ("live-metrics", "trending", "hourly", "view-likes")


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _load_schema_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# argparse options for each command parameter, keyed by parameter name.
_PARAMETERS = {
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the queries command",
    },
    "job": {"choices": STREAM_JOBS},
    "data_dir": {"help": "folder of input tables"},
    "source": {"help": "Parquet file or folder to read"},
    "changes": {"help": "Parquet file or folder of sets and increments"},
    "lines": {
        "action": "store_true",
        "help": "the source is text with one payload per line",
    },
    "load_id": {"help": "a repeated load with the same id replaces the earlier one"},
    "store": {"help": "name of the metrics store"},
    "schema": {
        "type": _load_schema_file,
        "help": "JSON Schema file that events must satisfy",
    },
    "video_ids": {"nargs": "+", "help": "only these videos"},
    "limit": {"type": int},
    "retention_days": {"type": int},
    "latency_ms": {"type": float, "help": "alert above this mean latency"},
    "error_percent": {"type": float, "help": "alert above this error rate"},
    "start": {
        "type": _parse_timestamp,
        "help": "ISO time, UTC unless it says otherwise",
    },
    "end": {"type": _parse_timestamp, "help": "ISO time, included"},
    "as_of": {"type": _parse_timestamp, "help": "ISO time to use instead of the clock"},
    "every": {
        "type": _parse_seconds,
        "help": "seconds between micro-batches or checks",
    },
    "size": {"type": _parse_seconds, "help": "window length in seconds"},
    "ttl": {"type": _parse_seconds, "help": "lifetime of stored metrics in seconds"},
}


class Commands:
    """CLI commands. Each public method defines a subcommand and its parameters define the arguments."""

    def __init__(self, spark: SparkSession, root: str | None, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix

    @property
    def _warehouse(self) -> Warehouse:
        if not self._root:
            raise SystemExit("this command needs --warehouse")
        return Warehouse(self._spark, self._root, self._prefix)

    def queries(self) -> None:
        """List the built-in queries."""
        for name, query in all_queries().items():
            print(f"{name:30}{_get_doc_summary(query)}")

    def query(self, name: str, data_dir: str) -> DataFrame:
        """Run a built-in query against a directory of input tables."""
        return all_queries()[name](self._spark, data_dir)

    def setup(self) -> None:
        """Create the events and hourly metrics tables if they do not exist."""
        event_tables.setup_tables(self._warehouse)

    def load_events(self, source: str, load_id: str | None = None) -> None:
        """Append already decoded events to the events table."""
        events = read_files(self._spark, source, schemas.RAW_EVENTS)
        event_tables.append_events(self._warehouse.events(), events, load_id)

    def load_batches(self, source: str, schema: dict = schemas.EVENT_SCHEMA) -> None:
        """Validate and load new or corrected bulk batches."""
        warehouse = self._warehouse
        tables = warehouse.events(), warehouse.batch_rejects(), warehouse.batch_ledger()
        ingest.load_batches(
            read_files(self._spark, source, schemas.EVENT_BATCHES), *tables, schema
        )

    def replay(self, source: str, schema: dict = schemas.EVENT_SCHEMA) -> DataFrame:
        """Replay archived messages to backfill events missing from the events table."""
        messages = read_files(self._spark, source, schemas.EVENT_MESSAGES)
        return ingest.replay_messages(messages, self._warehouse.events(), schema)

    def repair(self, schema: dict = schemas.EVENT_SCHEMA) -> DataFrame:
        """Repair recoverable quarantined messages and move them to the events table."""
        warehouse = self._warehouse
        return ingest.repair_quarantine(
            warehouse.quarantine(), warehouse.events(), schema
        )

    def cleanup(self, retention_days: int, as_of: datetime | None = None) -> None:
        """Delete events older than the retention period."""
        events_table = self._warehouse.events()
        deleted_count = event_tables.delete_expired(
            events_table, as_of or utc_now(), retention_days
        )
        print(f"deleted {deleted_count} events")

    def archive(self, retention_days: int, as_of: datetime | None = None) -> DataFrame:
        """Backfill missing hourly history for expiring events, then delete those events."""
        tables = self._warehouse.events(), self._warehouse.hourly_history()
        return restatements.archive_expiring(
            *tables, as_of or utc_now(), retention_days
        )

    def erase(self, source: str) -> DataFrame:
        """Delete events for the listed user IDs and restate the affected hourly metrics."""
        tables = self._warehouse.events(), self._warehouse.hourly_metrics()
        return restatements.erase_users(*tables, self._spark.read.parquet(source))

    def correct(self, size: timedelta = defaults.WINDOW_SIZE) -> DataFrame:
        """Recompute the sliding windows that missed late events."""
        events = self._warehouse.events().read()
        metrics_table = self._warehouse.window_metrics()
        return restatements.correct_windows(events, metrics_table, SlidingWindows(size))

    def trim(
        self, job: str, retention_days: int, as_of: datetime | None = None
    ) -> None:
        """Delete expired rows from a streaming job's journal."""
        if job not in TRIMMABLE_JOBS:
            raise SystemExit(
                f"only these jobs have a journal to trim: {', '.join(TRIMMABLE_JOBS)}"
            )
        deleted_count = STREAM_JOBS[job][0](self._warehouse).journal.trim(
            as_of or utc_now(), retention_days
        )
        print(f"deleted {deleted_count} journal rows")

    def consolidate(self, as_of: datetime | None = None) -> None:
        """Compact small files in past day partitions of the events table."""
        compacted_days = event_tables.compact_daily_loads(
            self._warehouse.events(), (as_of or utc_now()).date()
        )
        print(f"consolidated {len(compacted_days)} days")

    def rollup(self, start: datetime, end: datetime | None = None) -> None:
        """Compute and write metrics for one clock hour or a range of hours."""
        warehouse = self._warehouse
        rollups.roll_up_hours(
            warehouse.events(), warehouse.hourly_metrics(), start, end
        )

    def refresh(self, start: datetime) -> None:
        """Recompute the hourly metrics affected by events received at or after a given time."""
        events_table = self._warehouse.events()
        new_events = events_table.read().filter(
            col("received_at") >= timestamp_lit(start)
        )
        refreshed_hours = rollups.refresh_hours(
            events_table, self._warehouse.hourly_metrics(), new_events
        )
        print(f"refreshed {len(refreshed_hours)} hours")

    def trailing(self, start: datetime, end: datetime | None = None) -> None:
        """Write nested trailing-hour metrics for one timestamp or each hour boundary in a range."""
        warehouse = self._warehouse
        rollups.run_trailing_hour(
            warehouse.events(), warehouse.trailing_metrics(), start, end
        )

    def compact(self) -> DataFrame:
        """Deduplicate the hourly history, keeping the latest run per video and hour."""
        return rollups.compact_history(self._warehouse.hourly_history())

    def history(
        self, start: datetime, end: datetime, video_ids: list[str] | None = None
    ) -> DataFrame:
        """Aggregate the stored hourly metrics over a time range."""
        hourly_metrics = self._warehouse.hourly_metrics().read_between(start, end)
        return historical_metrics(hourly_metrics, start, end, video_ids)

    def recent(
        self,
        size: timedelta = defaults.WINDOW_SIZE,
        video_ids: list[str] | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Aggregate the stored events in a trailing window."""
        end = as_of or utc_now()
        events = self._warehouse.events().read_between(end - size, end)
        return recent_metrics(events, end, size, video_ids)

    def current(
        self,
        store: str = "metrics_store",
        video_ids: list[str] | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Read unexpired video metrics from the metrics store."""
        stored_metrics = self._warehouse.metrics_store(store).read()
        return current_metrics(stored_metrics, as_of or utc_now(), video_ids)

    def lookup(
        self, video_ids: list[str] | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read current metrics, computing and storing those that are missing."""
        return MetricsStoreJob(self._warehouse).lookup(
            self._warehouse.events(), as_of or utc_now(), video_ids
        )

    def apply(
        self,
        source: str,
        load_id: str,
        store: str = "metrics_store",
        ttl: timedelta = defaults.METRICS_TTL,
    ) -> DataFrame:
        """Apply a batch of set and increment operations to the metrics store."""
        changes = read_files(self._spark, source, schemas.METRIC_CHANGES)
        return MetricsStoreJob(self._warehouse, ttl, name=store).apply(changes, load_id)

    def buffered(
        self, video_ids: list[str], as_of: datetime | None = None
    ) -> DataFrame:
        """Read recent buffered events for the given videos, ordered by time."""
        return intake.RecentEventBufferJob(self._warehouse).events_of(
            video_ids, as_of or utc_now()
        )

    def realtime(
        self,
        source: str,
        changes: str,
        store: str = "metrics_store",
        every: timedelta | None = None,
        size: timedelta = defaults.WINDOW_SIZE,
        ttl: timedelta = defaults.METRICS_TTL,
    ) -> None:
        """Stream windowed message metrics and set/increment operations into one metrics store."""
        messages = stream_files(self._spark, source, schemas.EVENT_MESSAGES)
        input_stream = union_messages_and_changes(
            messages, stream_files(self._spark, changes, schemas.METRIC_CHANGES)
        )
        RealtimeServingJob(self._warehouse, SlidingWindows(size), ttl, store=store).run(
            input_stream, every
        )

    def trending(
        self,
        store: str = "metrics_store",
        limit: int = defaults.TRENDING_LIMIT,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """List the top videos by engagement rate, excluding expired metrics."""
        stored_metrics = self._warehouse.metrics_store(store).read()
        return trending_videos(stored_metrics, as_of or utc_now(), limit)

    def purge(self, as_of: datetime | None = None) -> DataFrame:
        """Remove expired rows from the metrics store."""
        return purge_expired(self._warehouse.metrics_store(), as_of or utc_now())

    def superseded(self, store: str = "metrics_store") -> None:
        """List superseded metrics store directories that can be deleted."""
        for path in MetricsStoreJob(self._warehouse, name=store).superseded():
            print(path)

    def monitor(
        self,
        source: str,
        start: datetime,
        end: datetime,
        every: timedelta = defaults.CHECK_INTERVAL,
        latency_ms: float = defaults.LATENCY_THRESHOLD_MS,
        error_percent: float = defaults.ERROR_THRESHOLD_PERCENT,
    ) -> DataFrame:
        """Run health checks on a request log and store the latency data points and alerts."""
        requests = read_files(self._spark, source, schemas.REQUEST_LOG)
        policy = AlertPolicy(every, latency_ms=latency_ms, error_percent=error_percent)
        tables = self._warehouse.latency_points(), self._warehouse.alert_log()
        return monitor_service(requests, *tables, start, end, policy)

    def stream(
        self,
        job: str,
        source: str,
        lines: bool = False,
        every: timedelta | None = None,
        schema: dict | None = None,
        size: timedelta | None = None,
        ttl: timedelta | None = None,
    ) -> None:
        """Run a streaming job on all available input, or until stopped if --every is set."""
        job_class, source_schema = STREAM_JOBS[job]
        options = {
            "schema": schema,
            "windows": size and SlidingWindows(size),
            "ttl": ttl,
        }
        job_kwargs = {
            name: value for name, value in options.items() if value is not None
        }
        if (
            unsupported := job_kwargs.keys()
            - inspect.signature(job_class).parameters.keys()
        ):
            raise SystemExit(
                f"the job {job} has no use for: {', '.join(sorted(unsupported))}"
            )
        if lines and source_schema != schemas.EVENT_MESSAGES:
            raise SystemExit(
                f"the job {job} does not read messages, so --lines does not apply"
            )

        spark = self._spark
        input_stream = (
            stream_lines(spark, source)
            if lines
            else stream_files(spark, source, source_schema)
        )
        job_class(self._warehouse, **job_kwargs).run(input_stream, every)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the public methods of :class:`Commands`."""
    parser = argparse.ArgumentParser(
        "viewtally", description="Video engagement analytics."
    )
    parser.add_argument("--warehouse", help="root folder of the tables")
    parser.add_argument(
        "--prefix", default="", help="put before table names, e.g. 'analytics.'"
    )
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=_get_doc_summary(method)
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            options = _PARAMETERS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    method = arguments.pop("method")
    output = arguments.pop("output")
    commands = Commands(
        build_session(), arguments.pop("warehouse"), arguments.pop("prefix")
    )
    result = method(commands, **arguments)
    if result is not None and output:
        result.write.mode("errorifexists").parquet(output)
    elif result is not None:
        result.show(truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
