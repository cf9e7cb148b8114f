"""Sliding-window counts emitted once, when the window closes in processing time."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from viewtally.functions.events import is_like, is_view
from viewtally.functions.times import to_micros, utc_now
from viewtally.operators.windows import (
    DEFAULT_WINDOWS,
    SPAN_COLUMNS,
    WINDOW_BUCKET_KEYS,
    SlidingWindows,
)
from viewtally.plans.reuse import materialize
from viewtally.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from viewtally.sources.day_table import TableLayout
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import StreamJob

_WINDOW_KEYS = ["window_end", "video_id"]
_COUNT_FIELDS = {
    "events": BIGINT,
    "plays": BIGINT,
    "likes": BIGINT,
    "watch_time": DOUBLE,
}
WINDOW_COUNTS_LAYOUT = TableLayout(
    record(video_id=STRING, window_end=TIMESTAMP, **_COUNT_FIELDS),
    time="window_end",
    day="window_date",
    sort_by=("video_id", "window_end"),
)


class ClosedWindowCountsJob(StreamJob):
    """Aggregates events and appends one final row per video and window to ``table``.

    Intended for consumers that cannot handle updates. Counts are buffered in ``pending`` until
    their window closes according to ``clock``. Counts for events that arrive after that, or reach
    the job after the window was emitted, are appended to ``missed``. Together, the three tables
    count every event in each of its windows, regardless of micro-batch boundaries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        clock: Callable[[], datetime] = utc_now,
        name: str = "closed_windows",
    ):
        super().__init__(warehouse, name)
        self.windows = windows
        self.clock = clock
        self.table = warehouse.day_table(name, WINDOW_COUNTS_LAYOUT)
        self.missed = warehouse.day_table(f"{name}_missed", WINDOW_COUNTS_LAYOUT)
        # Each commit id encodes the end of the last emitted window (epoch microseconds) and a load id.
        self.pending = warehouse.keyed_table(
            f"{name}_pending", WINDOW_COUNTS_LAYOUT.schema, _WINDOW_KEYS
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        count_columns = {
            "events": lit(1),
            "plays": when(is_view(), 1).otherwise(0),
            "likes": when(is_like(), 1).otherwise(0),
            "watch_time": coalesce(when(is_view(), col("watch_time")), lit(0.0)),
        }
        spans = self.windows.assign_all(source).withColumns(count_columns)
        return spans.select("video_id", "received_at", *SPAN_COLUMNS, *count_columns)

    def process(self, batch: DataFrame, load_id: str) -> None:
        last_emitted_end, last_load_id = self._progress()
        if last_load_id == load_id:
            return
        window_start = col("window_end") - self.windows.size
        pending = self.pending.read().withColumns(
            {name: window_start for name in ("received_at", *SPAN_COLUMNS)}
        )
        is_missed = self.windows.is_missed() | (
            unix_micros("window_end") <= last_emitted_end
        )
        regular_counts, hot_key_counts = (
            self.windows.expand(spans)
            .groupBy(*WINDOW_BUCKET_KEYS, "window_end", is_missed.alias("missed"))
            .agg(*[F.sum(name).alias(name) for name in _COUNT_FIELDS])
            for spans in self.windows.gather(
                batch.unionByName(pending.drop("window_end"))
            )
        )
        counts = materialize(regular_counts.union(hot_key_counts).drop("stretch"))
        self.missed.append(counts.filter("missed").drop("missed"), load_id)
        self._emit(counts.filter("NOT missed").drop("missed"), load_id)

    def advance(self) -> None:
        last_emitted_end, last_load_id = self._progress()
        if self._last_closed_end() > last_emitted_end:
            self._emit(self.pending.read(), last_load_id)

    def read(self) -> DataFrame:
        """Union all three tables, adding a ``state`` column of ``closed``, ``open`` or ``missed``."""
        closed, pending, missed = (
            table.read().select(
                *WINDOW_COUNTS_LAYOUT.schema.names, lit(state).alias("state")
            )
            for state, table in (
                ("closed", self.table),
                ("open", self.pending),
                ("missed", self.missed),
            )
        )
        return closed.union(pending).union(missed)

    def _progress(self) -> tuple[int, str]:
        last_emitted_end, _, load_id = (
            self.pending.last_commit() or str(to_micros(datetime.min))
        ).partition("_")
        return int(last_emitted_end), load_id

    def _last_closed_end(self) -> int:
        return to_micros(
            self.windows.last_closed_start(self.clock()) + self.windows.size
        )

    def _emit(self, counts: DataFrame, load_id: str) -> None:
        last_emitted_end, _ = self._progress()
        watermark = max(last_emitted_end, self._last_closed_end())
        is_closed = unix_micros("window_end") <= watermark
        # Derive the load id from the previous watermark so a retry overwrites an interrupted attempt.
        self.table.append(counts.filter(is_closed), f"after{last_emitted_end}")
        self.pending.replace(counts.filter(~is_closed), f"{watermark}_{load_id}")
