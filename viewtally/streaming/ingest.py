"""Streaming jobs that ingest messages and events and store them without aggregation."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from viewtally.functions.schema_rules import MALFORMED
from viewtally.functions.times import utc_now
from viewtally.jobs.event_tables import append_events
from viewtally.jobs.ingest import require_compatible_schema, store_validated_messages
from viewtally.operators.messages import (
    validate_messages,
    select_rejected_messages,
    with_parsed_document,
)
from viewtally.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    to_buffer_entries,
    decode_entries,
    late_events,
    filter_recent_entries,
)
from viewtally.plans.reuse import cached
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import (
    EVENT_FIELDS,
    EVENT_MESSAGES,
    EVENT_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    record,
)
from viewtally.sources.day_table import LOAD_ID_COLUMN, TableLayout
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import StreamJob

logger = logging.getLogger(__name__)

MESSAGES_LAYOUT = TableLayout(
    EVENT_MESSAGES, time="publish_time", day="publish_date", sort_by=("publish_time",)
)
LATE_EVENTS_LAYOUT = TableLayout(
    record(**EVENT_FIELDS, received_at=TIMESTAMP, missed_windows=INT),
    time="received_at",
    day="received_date",
    sort_by=("video_id", "event_timestamp"),
)
EVENT_BUFFER_SCHEMA = record(video_id=STRING, event_timestamp=TIMESTAMP, payload=STRING)


class MessageArchiveJob(StreamJob):
    """Archives every delivered message unchanged in ``table`` for later replay."""

    def __init__(self, warehouse: Warehouse, name: str = "message_archive"):
        super().__init__(warehouse, name)
        self.table = warehouse.day_table(name, MESSAGES_LAYOUT)

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.table.append(batch, load_id)


class MessageIngestionJob(StreamJob):
    """Writes valid messages to ``events`` and invalid ones, with their error, to ``quarantine``."""

    def __init__(
        self,
        warehouse: Warehouse,
        schema: Mapping = EVENT_SCHEMA,
        events_name: str = "raw_events",
        quarantine_name: str = "rejected_messages",
        name: str = "ingest",
    ):
        super().__init__(warehouse, name)
        require_compatible_schema(schema)
        self.schema = schema
        self.events = warehouse.events(events_name)
        self.quarantine = warehouse.quarantine(quarantine_name)

    def prepare(self, source: DataFrame) -> DataFrame:
        return validate_messages(source, self.schema)

    def process(self, batch: DataFrame, load_id: str) -> None:
        store_validated_messages(batch, self.events, self.quarantine, load_id)


class MessageConsumerJob(StreamJob):
    """Delivers every decodable message to ``handler`` at least once.

    The handler receives a DataFrame of ``message_id``, ``publish_time`` and the parsed ``document``,
    plus the load id, which it can use to make its own writes idempotent. After ``attempts``
    consecutive failures the job stops, and the same messages are redelivered on restart.
    Malformed messages are routed to ``dead_letters`` instead.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        handler: Callable[[DataFrame, str], None],
        attempts: int = 3,
        name: str = "consumer",
    ):
        super().__init__(warehouse, name)
        self.handler = handler
        self.attempts = attempts
        self.dead_letters = warehouse.quarantine(f"{name}_dead_letters")

    def prepare(self, source: DataFrame) -> DataFrame:
        error = when(col("document").isNull(), MALFORMED)
        return with_parsed_document(source).withColumn("error", error).drop("text")

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            self.dead_letters.append(select_rejected_messages(batch), load_id)
            decoded = batch.filter(col("error").isNull())
            self._deliver(
                decoded.select("message_id", "publish_time", "document"), load_id
            )

    def _deliver(self, decoded: DataFrame, load_id: str) -> None:
        for attempt in range(1, self.attempts):
            try:
                self.handler(decoded, load_id)
                return
            except Exception as error:
                logger.warning(
                    "%s: attempt %d failed, delivering again: %s",
                    self.name,
                    attempt,
                    error,
                )
        self.handler(decoded, load_id)


class MessageDeduplicationJob(StreamJob):
    """Appends each message to ``table`` once, no matter how late a duplicate arrives.

    The output table doubles as the deduplication state. Duplicates share a publish time, so each
    batch is compared only with stored message ids from the same time ranges.
    """

    def __init__(self, warehouse: Warehouse, name: str = "unique_messages"):
        super().__init__(warehouse, name)
        self.table = warehouse.day_table(name, MESSAGES_LAYOUT)

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(batch.distinct()) as messages:
            stored_messages = self.table.read_spans(
                TimeSpans.around(messages, "publish_time")
            )
            seen_messages = stored_messages.filter(col(LOAD_ID_COLUMN) != load_id)
            self.table.append(
                messages.join(seen_messages, "message_id", "left_anti"), load_id
            )


class LateEventRoutingJob(StreamJob):
    """Writes every event to ``events``, and copies those too late for a sliding window to ``table``."""

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        events_name: str = "raw_events",
        name: str = "late_events",
    ):
        super().__init__(warehouse, name)
        self.windows = windows
        self.events = warehouse.events(events_name)
        self.table = warehouse.day_table(name, LATE_EVENTS_LAYOUT)

    def process(self, batch: DataFrame, load_id: str) -> None:
        append_events(self.events, batch, load_id)
        self.table.append(late_events(batch, self.windows), load_id)


class RecentEventBufferJob(StreamJob):
    """Buffers distinct valid payloads in ``table`` for one window duration.

    The buffer is rewritten to evict expired entries on every batch and whenever the stream is idle.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        windows: SlidingWindows = DEFAULT_WINDOWS,
        clock: Callable[[], datetime] = utc_now,
        schema: Mapping = EVENT_SCHEMA,
        name: str = "recent_events",
    ):
        super().__init__(warehouse, name)
        self.size = windows.size
        self.clock = clock
        self.schema = schema
        self.table = warehouse.keyed_table(
            name, EVENT_BUFFER_SCHEMA, EVENT_BUFFER_SCHEMA.names
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return to_buffer_entries(validate_messages(source, self.schema))

    def process(self, batch: DataFrame, load_id: str) -> None:
        entries = self.table.read().unionByName(batch)
        self.table.replace(
            filter_recent_entries(entries, self.clock(), self.size), load_id
        )

    def advance(self) -> None:
        if not self.table.read().isEmpty():
            self.table.replace(
                filter_recent_entries(self.table.read(), self.clock(), self.size)
            )

    def events_of(
        self, videos: str | Collection[str] | DataFrame, as_of: datetime
    ) -> DataFrame:
        """Return the decoded events for ``videos`` that have not expired at ``as_of``, in time order."""
        if not isinstance(videos, DataFrame):
            video_ids = lit([videos] if isinstance(videos, str) else list(videos)).cast(
                "array<string>"
            )
            videos = self.table.spark.range(1).select(
                explode(video_ids).alias("video_id")
            )
        return decode_entries(
            filter_recent_entries(self.table.read(), as_of, self.size),
            videos,
            self.schema,
        )
