"""Streaming jobs over sliding windows.

Input is aggregated once per span of windows rather than once per window, and only the windows
affected by a micro-batch are rewritten.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hll_union_agg, lit, unix_micros
from pyspark.sql.types import DataType

from viewtally.analytics.sketches import estimated_viewers, viewer_sketch
from viewtally.analytics.trends import (
    rank_by_engagement,
    count_likes_per_viewer,
    window_engagement,
)
from viewtally.defaults import METRICS_TTL, TRENDING_LIMIT
from viewtally.functions.events import is_counted_view
from viewtally.functions.times import from_micros, utc_now
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.operators.messages import validate_messages, valid_events
from viewtally.operators.metrics import (
    PARTIAL_AGGREGATE_COLUMNS,
    to_partial_aggregates,
    merge_partial_aggregates,
)
from viewtally.operators.windows import (
    DEFAULT_WINDOWS,
    SPAN_COLUMNS,
    SlidingWindows,
    collect_window_messages,
    compute_latest_closed_metrics,
)
from viewtally.plans.reuse import materialize
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import (
    BIGINT,
    BINARY,
    DOUBLE,
    EVENT_SCHEMA,
    INT,
    METRICS,
    STRING,
    TIMESTAMP,
    record,
)
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import BatchJournal, StreamJob

LIVE_METRICS_SCHEMA = record(
    video_id=STRING, window_end=TIMESTAMP, **METRICS, expires_at=TIMESTAMP
)
TRENDING_SCHEMA = record(
    window_end=TIMESTAMP,
    rank=INT,
    video_id=STRING,
    views=BIGINT,
    likes=BIGINT,
    engagement_rate=DOUBLE,
)
LIVE_VIEWERS_SCHEMA = record(
    video_id=STRING, window_end=TIMESTAMP, viewers=BIGINT, sketch=BINARY
)

_SPAN_KEYS = ["video_id", *SPAN_COLUMNS]


class _WindowJob(StreamJob):
    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        windows: SlidingWindows,
        journal_columns: Mapping[str, DataType],
    ):
        super().__init__(warehouse, name)
        self.windows = windows
        journal_schema = record(video_id=STRING, **SPAN_COLUMNS, **journal_columns)
        self.journal = BatchJournal(
            warehouse, name, journal_schema, "last_start", ["video_id"]
        )


class WindowGroupingJob(_WindowJob):
    """Journal valid messages and expose their ids, grouped by video and window, through :meth:`read`.

    Writes are append-only, so a hot video's message list is never rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        schema: Mapping = EVENT_SCHEMA,
        name: str = "window_groups",
    ):
        journal_columns = {"event_timestamp": TIMESTAMP, "message_id": BIGINT}
        super().__init__(warehouse, name, windows, journal_columns)
        self.schema = schema

    def prepare(self, source: DataFrame) -> DataFrame:
        spans = self.windows.assign(
            valid_events(validate_messages(source, self.schema))
        )
        return spans.select(*_SPAN_KEYS, "event_timestamp", "message_id")

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.journal.table.append(batch, load_id)

    def read(self, video_ids: VideoIds = None) -> DataFrame:
        """Return the stored messages per video and window, optionally filtered to ``video_ids``."""
        windowed_messages = self.windows.expand(
            filter_videos(self.journal.table.read(), video_ids)
        )
        return collect_window_messages(windowed_messages, self.windows)


class LiveMetricsJob(_WindowJob):
    """Aggregate messages into real-time metrics for each video's latest closed window in ``table``.

    ``clock`` determines which windows are closed. The table has the metrics store's columns plus
    ``window_end``, so it is compatible with every reader of the store. To share one store with sets,
    increments and lookups, run ``RealtimeServingJob`` instead.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        ttl: timedelta = METRICS_TTL,
        clock: Callable[[], datetime] = utc_now,
        schema: Mapping = EVENT_SCHEMA,
        name: str = "live_metrics",
    ):
        super().__init__(warehouse, name, windows, PARTIAL_AGGREGATE_COLUMNS)
        self.ttl = ttl
        self.clock = clock
        self.schema = schema
        self.table = warehouse.keyed_table(name, LIVE_METRICS_SCHEMA, ["video_id"])

    def prepare(self, source: DataFrame) -> DataFrame:
        spans = self.windows.assign(
            valid_events(validate_messages(source, self.schema))
        )
        return to_partial_aggregates(spans).select(
            *_SPAN_KEYS, *PARTIAL_AGGREGATE_COLUMNS
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        self._publish(
            self.journal.record(
                merge_partial_aggregates(batch, _SPAN_KEYS), load_id, self.windows.size
            )
        )

    def advance(self) -> None:
        self._publish(self.journal.table.read().limit(0))

    def _publish(self, new_aggregates: DataFrame) -> None:
        now = self.clock()
        latest = compute_latest_closed_metrics(
            self._unsettled(new_aggregates, now), now, self.windows, self.ttl
        )
        published = self.table.read().select(
            "video_id", col("window_end").alias("published")
        )
        is_not_stale = coalesce(col("window_end") >= col("published"), lit(True))
        updates = (
            latest.join(published, "video_id", "left")
            .filter(is_not_stale)
            .drop("published")
        )
        self.table.upsert(updates)

    def _unsettled(self, new_aggregates: DataFrame, now: datetime) -> DataFrame:
        """Read partial aggregates for all windows affected by ``new_aggregates`` or closed since the last batch."""
        journal = self.journal.table
        (max_end_micros,) = (
            self.table.read().select(unix_micros(F.max("window_end"))).first()
        )
        if max_end_micros is None:
            return journal.read()
        window_starts = [
            from_micros(max_end_micros) - self.windows.size,
            self.windows.last_closed_start(now),
        ]
        (min_start_micros,) = new_aggregates.select(
            unix_micros(F.min("first_start"))
        ).first()
        if min_start_micros is not None:
            window_starts.append(from_micros(min_start_micros))
        return journal.read_between(min(window_starts), datetime.max)


class TrendingVideosJob(_WindowJob):
    """Rank videos by engagement in each window and write the top ``limit`` to ``table``."""

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        limit: int = TRENDING_LIMIT,
        name: str = "window_trending",
    ):
        super().__init__(warehouse, name, windows, {"viewer": STRING, "likes": BIGINT})
        self.limit = limit
        self.table = warehouse.keyed_table(
            name, TRENDING_SCHEMA, ["window_end", "rank"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.windows.assign(source).select(*_SPAN_KEYS, "event_type", "user_id")

    def process(self, batch: DataFrame, load_id: str) -> None:
        # A video's rank can drop, so re-rank all videos in each affected window.
        counts = self.journal.record_and_complete(
            count_likes_per_viewer(batch, _SPAN_KEYS),
            load_id,
            group=["window_end"],
            expand=partial(window_engagement, windows=self.windows),
            reach=self.windows.size,
        )
        rankings = rank_by_engagement(counts, "window_end", self.limit)
        self.table.upsert(rankings.withColumnRenamed("unique_views", "views"), load_id)


class LiveViewersJob(StreamJob):
    """Maintain an approximate distinct viewer count per video and window in ``table``.

    The state is one HyperLogLog sketch per row, whose size is bounded regardless of the number of
    viewers. Merging a batch into a sketch is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        name: str = "live_viewers",
    ):
        super().__init__(warehouse, name)
        self.windows = windows
        self.table = warehouse.keyed_table(
            name, LIVE_VIEWERS_SCHEMA, ["window_end", "video_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.windows.assign(source.filter(is_counted_view())).select(
            *_SPAN_KEYS, "user_id"
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        keys = self.table.keys
        span_sketches = materialize(
            batch.groupBy(*_SPAN_KEYS).agg(viewer_sketch().alias("sketch"))
        )
        sketches = self.windows.expand(span_sketches)
        if not self.table.is_unwritten():
            stored = self.table.read(
                TimeSpans.around(sketches, "window_end").may_overlap(
                    "window_end", "window_end"
                )
            )
            sketches = sketches.unionByName(
                stored.join(sketches, keys, "left_semi").drop("viewers")
            )
        merged = sketches.groupBy(*keys).agg(hll_union_agg("sketch").alias("sketch"))
        self.table.upsert(
            merged.withColumn("viewers", estimated_viewers(col("sketch"))), load_id
        )
