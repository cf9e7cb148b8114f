"""Sliding windows over events, and the buffer of recent events.

Lateness is determined by each event's own event time and arrival time, not by a watermark derived
from other events. Results therefore do not depend on row order or batch boundaries, and one device
with a clock far in the future cannot close windows for all other events.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewtally.defaults import METRICS_TTL, WINDOW_GRACE, WINDOW_SIZE, WINDOW_SLIDE
from viewtally.functions.events import flat_event_columns, total
from viewtally.functions.times import (
    floor_datetime,
    floor_to,
    timestamp_lit,
    seconds_between,
    timestamp_sequence,
)
from viewtally.operators.messages import validate_messages
from viewtally.operators.metrics import (
    PARTIAL_AGGREGATE_COLUMNS,
    to_partial_aggregates,
    compute_standard_metrics,
    with_rates,
    with_store_names,
)
from viewtally.plans.joins import join_summary
from viewtally.plans.ordered import OrderedScan
from viewtally.plans.reuse import materialize
from viewtally.plans.sizing import task_count
from viewtally.schemas import EVENT_SCHEMA, METRICS, TIMESTAMP

# A span is the range of consecutive windows a row belongs to, given by the first and last window start.
SPAN_COLUMNS = {"first_start": TIMESTAMP, "last_start": TIMESTAMP}
# A bucket (the "stretch" column) groups consecutive windows of one video for aggregation in one task.
WINDOW_BUCKET_KEYS = ["video_id", "stretch"]
_WINDOWS_PER_BUCKET = 60
# Target number of rows per task, before they are exploded into their windows.
_TASK_ROWS = 200_000


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of length ``size`` that start at every multiple of ``slide``.

    A window closes ``grace`` after its end and accepts only rows that arrive before then.
    """

    size: timedelta = WINDOW_SIZE
    slide: timedelta = WINDOW_SLIDE
    grace: timedelta = WINDOW_GRACE

    def __post_init__(self):
        if min(self.size, self.slide) <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError(
                f"size and slide must be positive and grace not negative: {self}"
            )

    def assign(self, events: DataFrame) -> DataFrame:
        """Add the span of each event's windows that were open on arrival; drop events with none.

        Rows with the same span can be pre-aggregated before they are exploded into their windows.
        """
        span_bounds = {"first_start": self._first_open(), "last_start": self._last()}
        return events.withColumns(span_bounds).filter(
            col("first_start") <= col("last_start")
        )

    def assign_all(self, events: DataFrame) -> DataFrame:
        """Add the span of all windows that contain each event's timestamp, ignoring lateness."""
        first_start = self._first_after(col("event_timestamp"))
        return events.withColumns(
            {"first_start": first_start, "last_start": self._last()}
        ).filter("first_start <= last_start")

    def is_missed(self) -> Column:
        """Return whether an event arrived after the window ending at ``window_end`` had closed."""
        return col("received_at") >= col("window_end") + self.grace

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each row into one row per window in its span, adding ``window_end``."""
        window_starts = timestamp_sequence(
            col("first_start"), col("last_start"), self.slide
        )
        return (
            spans.withColumn("window_end", explode(window_starts))
            .withColumn("window_end", col("window_end") + self.size)
            .drop(*SPAN_COLUMNS)
        )

    def gather(self, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split spans at bucket boundaries and return the rows of regular and skewed buckets separately.

        Regular rows are partitioned by ``WINDOW_BUCKET_KEYS``, so they can be expanded and grouped by
        those keys and the window without another shuffle. Skewed buckets are too large for one task.
        """
        bucket_width = self.slide * _WINDOWS_PER_BUCKET
        bucket_start = col("stretch")
        buckets = timestamp_sequence(
            self.stretch_of(col("first_start")), col("last_start"), bucket_width
        )
        bucketed = _clip_spans(
            spans.withColumn("stretch", explode(buckets)),
            bucket_start,
            bucket_start + (bucket_width - self.slide),
        )
        key_hash = xxhash64(*WINDOW_BUCKET_KEYS)
        bucket_counts = bucketed.groupBy(key_hash.alias("key")).count()
        row_count, hot_keys = bucket_counts.agg(
            total("count"), collect_list(when(col("count") > _TASK_ROWS, col("key")))
        ).first()
        num_partitions = task_count(spans.sparkSession, row_count, _TASK_ROWS)
        return bucketed.filter(~key_hash.isin(hot_keys)).repartition(
            num_partitions, *WINDOW_BUCKET_KEYS
        ), bucketed.filter(key_hash.isin(hot_keys))

    def stretch_of(self, window_start: Column) -> Column:
        """Return the start of the bucket that contains ``window_start``."""
        return floor_to(window_start, self.slide * _WINDOWS_PER_BUCKET)

    def without_overlap(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Trim overlapping spans so that each combination of ``keys`` appears at most once per window.

        A row count then equals a distinct key count, and can be computed before rows are exploded.
        """
        window_spec = Window.partitionBy(*keys).orderBy("first_start", "last_start")
        covered_until = F.max("last_start").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        trimmed = spans.withColumn(
            "first_start", greatest("first_start", covered_until + self.slide)
        )
        return trimmed.filter(col("first_start") <= col("last_start"))

    def missed(self) -> Column:
        """Return the number of an event's windows that had already closed when it arrived."""
        missed_until = least(self._first_open(), self._last() + self.slide)
        missed_seconds = seconds_between(
            self._first_after(col("event_timestamp")), missed_until
        )
        return rint(missed_seconds / self.slide.total_seconds()).cast("int")

    def last_closed_start(self, as_of: datetime) -> datetime:
        """Return the start of the latest window that is closed at ``as_of``."""
        return floor_datetime(as_of - self.grace - self.size, self.slide)

    def _last(self) -> Column:
        return floor_to("event_timestamp", self.slide)

    def _first_open(self) -> Column:
        return self._first_after(
            greatest("event_timestamp", col("received_at") - self.grace)
        )

    def _first_after(self, timestamp: Column) -> Column:
        """Return the start of the first window that ends after ``timestamp``."""
        return floor_to(timestamp - self.size, self.slide) + self.slide


DEFAULT_WINDOWS = SlidingWindows()


def window_metrics(
    spans: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events with spans into standard metrics per video and window, using store column names.

    If ``wanted`` provides ``video_id`` and ``window_end`` rows, only those windows and some between
    them are computed.
    """
    regular, skewed = windows.gather(
        to_partial_aggregates(spans).select(
            "video_id", *SPAN_COLUMNS, *PARTIAL_AGGREGATE_COLUMNS
        )
    )
    if wanted is not None:
        window_start = col("window_end") - windows.size
        requested_ranges = wanted.groupBy(
            "video_id", windows.stretch_of(window_start).alias("stretch")
        ).agg(
            F.min(window_start).alias("first_wanted"),
            F.max(window_start).alias("last_wanted"),
        )
        regular, skewed = (
            _clip_spans(
                join_summary(df, requested_ranges, WINDOW_BUCKET_KEYS),
                col("first_wanted"),
                col("last_wanted"),
            )
            for df in (regular, skewed)
        )

    def first_uncovered_window_end(column: str, condition: Column) -> Column:
        """Return the end of the first window where no earlier row contributes this row's value."""
        window_spec = Window.partitionBy(*WINDOW_BUCKET_KEYS, column).orderBy(
            *SPAN_COLUMNS
        )
        covered_until = F.max(when(condition, col("last_start"))).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        first_start = greatest("first_start", covered_until + windows.slide)
        return when(condition & col(column).isNotNull(), first_start + windows.size)

    def count_distinct(name: str) -> Column:
        return count_if(col("window_end") >= col(name)).alias(name)

    first_window_ends = {
        "unique_views": first_uncovered_window_end("user_id", col("viewed")),
        "unique_users": first_uncovered_window_end("user_id", lit(True)),
        "countries_reached": first_uncovered_window_end("country_code", lit(True)),
    }
    regular_totals = (
        windows.expand(regular.withColumns(first_window_ends))
        .groupBy(*WINDOW_BUCKET_KEYS, "window_end")
        .agg(
            count_distinct("unique_views"),
            F.sum("likes").alias("likes"),
            F.sum("watch_time").alias("total_watch_time"),
            count_distinct("unique_users"),
            count_distinct("countries_reached"),
        )
    )
    skewed_metrics = compute_standard_metrics(
        windows.expand(skewed), ["video_id", "window_end"]
    )
    return with_store_names(
        with_rates(regular_totals.drop("stretch")).unionByName(skewed_metrics)
    )


def _clip_spans(spans: DataFrame, min_start: Column, max_start: Column) -> DataFrame:
    """Clip spans to the windows that start between ``min_start`` and ``max_start``, inclusive."""
    span_bounds = {
        "first_start": greatest("first_start", min_start),
        "last_start": least("last_start", max_start),
    }
    return spans.withColumns(span_bounds).filter("first_start <= last_start")


def collect_window_messages(
    windowed_events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Collect the message ids per video and window, sorted by event time, then id.

    The array is the required output, so row size grows with a video's traffic in one window. No other
    operator depends on it: they all aggregate the output of ``SlidingWindows.expand`` directly.
    """
    sorted_messages = sort_array(collect_list(struct("event_timestamp", "message_id")))
    return (
        windowed_events.groupBy("video_id", "window_end")
        .agg(
            count("*").alias("events"),
            sorted_messages["message_id"].alias("message_ids"),
        )
        .withColumn("window_start", col("window_end") - windows.size)
        .select("video_id", "window_start", "window_end", "events", "message_ids")
    )


def assign_messages_to_windows(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return one row per video, window and message. Requires no shuffle, even for hot videos."""
    window_start = (col("window_end") - windows.size).alias("window_start")
    windowed_events = windows.expand(windows.assign(events))
    return windowed_events.select(
        "video_id", window_start, "window_end", "event_timestamp", "message_id"
    )


def compute_latest_closed_metrics(
    partial_aggregates: DataFrame,
    as_of: datetime,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Compute the metrics of each video's latest closed, non-empty window.

    The window is selected from the spans alone, so only one window per video is aggregated.
    ``partial_aggregates`` must have span columns. It is read twice and should be materialized.
    """
    last_closed_start = timestamp_lit(windows.last_closed_start(as_of))
    closed = partial_aggregates.filter(col("first_start") <= last_closed_start)
    latest_windows = closed.groupBy("video_id").agg(
        least(F.max("last_start"), last_closed_start).alias("start")
    )
    latest_window_rows = (
        join_summary(closed, latest_windows, "video_id")
        .filter(col("start").between(col("first_start"), col("last_start")))
        .withColumn("window_end", col("start") + windows.size)
    )
    metrics = with_store_names(
        compute_standard_metrics(latest_window_rows, ["video_id", "window_end"])
    )
    expires_at = (col("window_end") + ttl).alias("expires_at")
    return metrics.select("video_id", "window_end", *METRICS, expires_at)


def live_metrics(
    events: DataFrame,
    as_of: datetime,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Compute in one batch the metrics that the real-time path has published by ``as_of``."""
    partial_aggregates = to_partial_aggregates(windows.assign(events)).select(
        "video_id", *SPAN_COLUMNS, *PARTIAL_AGGREGATE_COLUMNS
    )
    return compute_latest_closed_metrics(
        materialize(partial_aggregates), as_of, windows, ttl
    )


def late_events(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return events that arrived too late for at least one window, with a ``missed_windows`` count."""
    return events.withColumn("missed_windows", windows.missed()).filter(
        col("missed_windows") > 0
    )


def to_buffer_entries(validated_messages: DataFrame) -> DataFrame:
    """Convert the messages that passed validation to recent-event buffer entries."""
    valid = validated_messages.filter(col("error").isNull())
    return valid.select("video_id", "event_timestamp", col("text").alias("payload"))


def filter_recent_entries(
    entries: DataFrame, as_of: datetime, size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return the distinct entries later than ``as_of - size``, including future-dated ones."""
    return entries.filter(
        col("event_timestamp") > timestamp_lit(as_of - size)
    ).distinct()


def collect_buffer_payloads(buffer: DataFrame) -> DataFrame:
    """Collect each video's buffered payloads into an array, sorted by event time, then payload.

    As with :func:`collect_window_messages`, the array is the required output; the buffer itself
    keeps one row per payload.
    """
    sorted_entries = sort_array(collect_list(struct("event_timestamp", "payload")))
    return buffer.groupBy("video_id").agg(
        count("*").alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        sorted_entries["payload"].alias("payloads"),
    )


def decode_entries(
    buffer: DataFrame, videos: DataFrame, schema: Mapping = EVENT_SCHEMA
) -> DataFrame:
    """Decode the buffered events of ``videos``, with a 1-based ``position`` by event time, then payload.

    A video without events gets one row with position 0 and nulls.
    """
    video_ids = videos.select("video_id").dropna().distinct()
    entries = materialize(join_summary(buffer, video_ids, "video_id", "left_semi"))
    scan = OrderedScan(entries, ["video_id"], "event_timestamp", ["payload"])
    numbered = scan.running(entries.withColumn("position", lit(1)), totals=["position"])
    events = validate_messages(numbered, schema).select(
        "position", *flat_event_columns()
    )
    return join_summary(events, video_ids, "video_id", "right").fillna(0, "position")
