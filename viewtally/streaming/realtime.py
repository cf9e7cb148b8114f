"""End-to-end real-time pipeline that writes window metrics, sets and increments to one metrics store."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, unix_micros

from viewtally.defaults import METRICS_TTL
from viewtally.functions.times import from_micros, timestamp_lit, utc_now
from viewtally.operators.change_log import to_set_changes
from viewtally.operators.messages import validate_messages, valid_events
from viewtally.operators.metrics import (
    PARTIAL_AGGREGATE_COLUMNS,
    to_partial_aggregates,
    merge_partial_aggregates,
    compute_standard_metrics,
    with_store_names,
)
from viewtally.operators.windows import DEFAULT_WINDOWS, SPAN_COLUMNS, SlidingWindows
from viewtally.plans.reuse import cached
from viewtally.schemas import EVENT_SCHEMA, STRING, record
from viewtally.sources.day_table import new_load_id
from viewtally.sources.folders import Watermark
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import BatchJournal, StreamJob
from viewtally.streaming.store import MetricsStoreJob

_SPAN_KEYS = ["video_id", *SPAN_COLUMNS]


def union_messages_and_changes(
    messages: DataFrame, changes: DataFrame, schema: Mapping = EVENT_SCHEMA
) -> DataFrame:
    """Union valid messages and metric changes into one stream, so the store has a single writer."""
    events = valid_events(validate_messages(messages, schema))
    return events.unionByName(
        changes.select(struct("*").alias("change")), allowMissingColumns=True
    )


class RealtimeServingJob(StreamJob):
    """Maintains each video's current row in ``store`` from a :func:`union_messages_and_changes` stream.

    Each closed window produces a ``set`` change for all seven metrics, timestamped at the window
    end and ordered before other changes with that timestamp. An out-of-order message causes its
    windows to be recomputed and republished.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        ttl: timedelta = METRICS_TTL,
        clock: Callable[[], datetime] = utc_now,
        store: str = "metrics_store",
    ):
        super().__init__(warehouse, f"{store}_realtime")
        self.windows = windows
        self.store = MetricsStoreJob(warehouse, ttl, clock=clock, name=store)
        journal_schema = record(
            video_id=STRING, **SPAN_COLUMNS, **PARTIAL_AGGREGATE_COLUMNS
        )
        self.journal = BatchJournal(
            warehouse, self.name, journal_schema, "last_start", ["video_id"]
        )
        self._unpublished = Watermark(
            warehouse.spark, f"{warehouse.root}/{self.name}_published"
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            partials = to_partial_aggregates(
                self.windows.assign(batch.filter("change IS NULL"))
            )
            new_rows = self.journal.record(
                merge_partial_aggregates(partials, _SPAN_KEYS),
                load_id,
                self.windows.size,
            )
            earliest_start = least(
                F.min("first_start"), timestamp_lit(self._unpublished.get())
            )
            (start_micros,) = new_rows.select(unix_micros(earliest_start)).first()
            self._publish(
                from_micros(start_micros),
                {load_id: batch.filter("change IS NOT NULL").select("change.*")},
            )

    def advance(self) -> None:
        if (
            self.windows.last_closed_start(self.store.clock())
            >= self._unpublished.get()
        ):
            self._publish(self._unpublished.get(), {})

    def _publish(self, first_start: datetime, changes: Mapping[str, DataFrame]) -> None:
        """Write ``changes`` together with the closed windows that start at or after ``first_start``."""
        last_start = self.windows.last_closed_start(self.store.clock())
        spans = (
            self.journal.table.read_between(first_start, datetime.max)
            .withColumn(
                "first_start", greatest("first_start", timestamp_lit(first_start))
            )
            .withColumn("last_start", least("last_start", timestamp_lit(last_start)))
            .filter("first_start <= last_start")
        )
        metrics = with_store_names(
            compute_standard_metrics(
                self.windows.expand(spans), ["video_id", "window_end"]
            )
        )
        # Republishing a window is safe, and the later write gets the higher sequence number.
        set_changes = to_set_changes(
            metrics,
            col("window_end"),
            self.store.ttl,
            self.store.table.next_version() - 2**63,
        )
        self.store.write({**changes, new_load_id(): set_changes})
        self._unpublished.move_to(last_start + self.windows.slide)
