"""Shared streaming infrastructure: checkpointed micro-batch processing and an input journal."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewtally.functions.times import DAY, as_utc, timestamp_lit, format_interval
from viewtally.jobs.event_tables import delete_expired
from viewtally.plans.joins import join_summary
from viewtally.plans.spans import TimeSpans
from viewtally.sources.day_table import DayPartitionedTable, TableLayout
from viewtally.sources.folders import Watermark
from viewtally.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that write a stream to warehouse tables, one micro-batch at a time.

    After a restart, Spark replays the unfinished micro-batch with the same rows. The replay has
    the same load id, so its writes overwrite those of the first attempt.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.checkpoint = warehouse.checkpoint(name)
        self._writing = threading.Lock()
        self._had_input = False

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, load_id: str) -> None:
        """Process one micro-batch of prepared rows. Implementations must be idempotent."""

    def advance(self) -> None:
        """Perform time-triggered work. :meth:`run` calls this whenever the stream is idle."""

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a streaming DataFrame, resuming from the checkpoint if one exists.

        If ``every`` is set, the query triggers at that interval until stopped. Otherwise it
        processes all available input and terminates.
        """
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=format_interval(every)).start()

    def run(self, source: DataFrame, every: timedelta | None = None) -> Self:
        """Like :meth:`start`, but block until termination, calling :meth:`advance` while idle."""
        query = self.start(source, every)
        terminated = False
        while not terminated:
            terminated = (
                query.awaitTermination(every and every.total_seconds()) is not False
            )
            with self._writing:
                if not self._had_input:
                    self.advance()
                self._had_input = False
        return self

    def catch_up(self, source: DataFrame) -> Self:
        """Process all available input and block until done."""
        return self.run(source)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint never reuses old load ids.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with self._writing:
            self.process(batch, f"{query_id}-{batch_id}")
            self._had_input = True


class BatchJournal:
    """A day-partitioned table of the pre-aggregated input from all micro-batches so far.

    Jobs whose state grows with the audience keep it here instead of in Spark's state store, which
    could only evict it with a watermark and would then drop out-of-order rows. A journal uses no
    executor resources between batches and is read only around the time ranges a batch affects.
    If each group covers a bounded time range, the journal can be trimmed to the days for which
    input may still arrive.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        schema: StructType,
        time: str,
        keys: Sequence[str],
    ):
        layout = TableLayout(
            schema, time=time, day="journal_date", sort_by=(time, *keys)
        )
        self.table = warehouse.day_table(f"{job}_journal", layout)
        self._time = time
        self._warehouse, self._job = warehouse, job
        self._trimmed = Watermark(warehouse.spark, f"{self.table.location}/_trimmed")
        self._had_other_loads = False

    @property
    def overdue(self) -> DayPartitionedTable:
        """The table of late rows that arrived after the rest of their group was trimmed."""
        return self._warehouse.day_table(f"{self._job}_overdue", self.table.layout)

    def trim(self, as_of: datetime, retention_days: int) -> int:
        """Delete rows older than ``retention_days``, finalizing their groups."""
        if retention_days < 0:
            raise ValueError(f"retention must not be negative: {retention_days}")
        self._trimmed.move_to(as_of - retention_days * DAY)
        return delete_expired(self.table, as_of, retention_days)

    def record(
        self, df: DataFrame, load_id: str, reach: timedelta = timedelta(0)
    ) -> DataFrame:
        """Append a micro-batch to the journal and return its rows, read back from storage.

        Rows earlier than the retention watermark plus ``reach`` are routed to :attr:`overdue`
        instead, because their groups could only be partially recomputed.
        """
        if (watermark := self._trimmed.get()) > as_utc(datetime.min):
            is_overdue = col(self._time) < timestamp_lit(watermark + reach)
            self.overdue.append(df.filter(is_overdue), load_id)
            df = df.filter(~is_overdue)
        self.table.append(df, load_id)
        return self.table.read_load(load_id)

    def has_other_loads(self, *load_ids: str) -> bool:
        """Return whether the journal may contain rows from other micro-batches.

        A true result is cached to avoid further catalog lookups.
        """
        if not self._had_other_loads:
            self._had_other_loads = any(
                partition.load_id not in load_ids
                for partition in self.table.partitions()
            )
        return self._had_other_loads

    def record_and_complete(
        self,
        df: DataFrame,
        load_id: str,
        group: Sequence[str],
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
        reach: timedelta = timedelta(0),
    ) -> DataFrame:
        """Append a micro-batch and return all existing and new rows of the groups it affects.

        ``expand`` adds the ``group`` columns to journal rows, emitting one row for each group a row
        belongs to. ``reach`` is the maximum time difference between rows of the same group.
        """
        new_rows = self.record(df, load_id, reach)
        if not self.has_other_loads(load_id):
            return expand(new_rows)
        candidate_rows = self.table.read_spans(
            TimeSpans.around(new_rows, self._time, reach)
        )
        affected_groups = expand(new_rows).select(*group).distinct()
        return join_summary(expand(candidate_rows), affected_groups, group, "left_semi")
