"""Maintain the current metrics store from a stream of set and increment operations."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from viewtally.defaults import METRICS_TTL
from viewtally.functions.times import (
    MICROSECOND,
    MINUTE,
    as_utc,
    from_micros,
    timestamp_lit,
    to_micros,
    utc_now,
)
from viewtally.jobs.store import read_through
from viewtally.operators.change_log import (
    to_set_changes,
    summarize_changes,
    apply_changes_to_snapshot,
)
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.plans.reuse import materialize
from viewtally.schemas import METRIC_CHANGES
from viewtally.sources.day_table import LOAD_ID_COLUMN, RowSource, new_load_id
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import BatchJournal, StreamJob


class MetricsStoreJob(StreamJob):
    """Apply a change stream on top of the existing rows in ``table``, keeping one current row per video.

    An out-of-order change can affect every later result, so changes are never applied directly
    to the current row. They are journaled, and the rows for the videos in a batch are recomputed
    from a snapshot of the store that lags the stream by about ``settle_after``. In the rare case
    that a change predates the snapshot, the video's full history is replayed. Either way the result
    depends only on the journal, so a replayed batch cannot apply an increment twice.

    ``ttl`` is the default TTL for set operations that do not specify one. The journal must be retained
    in full, and other jobs also write through it, using :meth:`write`, :meth:`apply` and :meth:`lookup`.
    Expired rows may be purged from ``table`` at any time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ttl: timedelta = METRICS_TTL,
        settle_after: timedelta = 15 * MINUTE,
        clock: Callable[[], datetime] = utc_now,
        name: str = "metrics_store",
    ):
        super().__init__(warehouse, name)
        self.ttl = ttl
        self.settle_after = settle_after
        self.clock = clock
        self.table = warehouse.metrics_store(name)
        self.journal = BatchJournal(
            warehouse, name, METRIC_CHANGES, "op_ts", ["video_id"]
        )
        self._origin = warehouse.metrics_store(f"{name}_origin")
        # Snapshot covering all changes before a cutoff. Its commit id is that cutoff in epoch microseconds.
        self._settled = warehouse.metrics_store(f"{name}_settled")

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.write({load_id: batch})

    def apply(self, changes: DataFrame, load_id: str) -> DataFrame:
        """Write a batch of changes and return the written rows with ``action`` and ``changes`` columns."""
        summary = materialize(summarize_changes(self.table.read(), changes))
        self.write({load_id: changes})
        return materialize(summary.join(self.table.read(), "video_id"))

    def lookup(
        self, events: RowSource, as_of: datetime, video_ids: VideoIds = None
    ) -> DataFrame:
        """Return each video's unexpired row. On a miss, compute its metrics from recent events and store them."""

        def write_set_changes(rows: DataFrame) -> None:
            if not rows.isEmpty():
                self.write(
                    {
                        new_load_id(): to_set_changes(
                            rows, timestamp_lit(as_of), self.ttl, seq=-1
                        )
                    }
                )

        return read_through(
            self.table, events, as_of, video_ids, ttl=self.ttl, write=write_set_changes
        )

    def write(self, loads: Mapping[str, DataFrame]) -> None:
        """Apply batches of changes keyed by load id. Reusing a load id overwrites that load."""
        if self._origin.is_unwritten():
            self._origin.replace(self.table.read())
        for load_id, changes in loads.items():
            self.journal.table.append(changes, load_id)
        new_changes = self.journal.table.read().filter(col(LOAD_ID_COLUMN).isin(*loads))
        if self.journal.has_other_loads(*loads):
            self._replay_stragglers(new_changes)
            self._settle(new_changes)
        snapshot, cutoff = self._settled_rows()
        recent_changes = self.journal.table.read_between(cutoff, datetime.max)
        self.table.upsert(self._fold(snapshot, recent_changes, new_changes))

    def superseded(self) -> list[str]:
        """Return the store and snapshot directories that purges and merges have superseded."""
        return self.table.superseded() + self._settled.superseded()

    def _settled_rows(self) -> tuple[DataFrame, datetime]:
        """Return the snapshot and its exclusive cutoff timestamp."""
        commit_id = self._settled.last_commit()
        if commit_id is None:
            return self._origin.read(), as_utc(datetime.min)
        return self._settled.read(), from_micros(int(commit_id))

    def _replay_stragglers(self, new_changes: DataFrame) -> None:
        _, cutoff = self._settled_rows()
        late_changes = new_changes.filter(unix_micros("op_ts") < to_micros(cutoff))
        if not late_changes.isEmpty():
            history = self.journal.table.read_between(
                datetime.min, cutoff - MICROSECOND
            )
            recomputed_rows = self._fold(self._origin.read(), history, late_changes)
            self._settled.upsert(recomputed_rows, str(to_micros(cutoff)))

    def _settle(self, new_changes: DataFrame) -> None:
        snapshot, cutoff = self._settled_rows()
        (max_op_micros,) = new_changes.select(unix_micros(F.max("op_ts"))).first()
        if max_op_micros is None:
            return
        # Cap at the current time so a future-dated change cannot advance the cutoff too far.
        new_cutoff = (
            min(from_micros(max_op_micros), as_utc(self.clock())) - self.settle_after
        )
        if new_cutoff - cutoff > self.settle_after:
            pending_changes = self.journal.table.read_between(
                cutoff, new_cutoff - MICROSECOND
            )
            new_snapshot = apply_changes_to_snapshot(
                snapshot, pending_changes, self.ttl
            )
            self._settled.replace(new_snapshot, str(to_micros(new_cutoff)))

    def _fold(
        self, snapshot: DataFrame, changes: DataFrame, affected_videos: DataFrame
    ) -> DataFrame:
        """Recompute the rows for ``affected_videos``. The inputs are read several times, so filter them once."""
        snapshot, changes = (
            materialize(filter_videos(df, affected_videos))
            for df in (snapshot, changes)
        )
        return apply_changes_to_snapshot(snapshot, changes, self.ttl)
