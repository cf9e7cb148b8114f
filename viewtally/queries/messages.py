"""Queries that decode, validate and ingest messages and bulk batches."""

import copy
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit, md5

from viewtally.functions.events import flat_event_columns
from viewtally.jobs import ingest
from viewtally.operators import messages, quality
from viewtally.queries.events import load_events_table
from viewtally.schemas import BIGINT, EVENT_SCHEMA, TIMESTAMP, record
from viewtally.sources.day_table import TableLayout
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.ingest import (
    MessageArchiveJob,
    MessageConsumerJob,
    MessageDeduplicationJob,
    MessageIngestionJob,
)

_RECEIPTS_LAYOUT = TableLayout(
    record(message_id=BIGINT, publish_time=TIMESTAMP),
    time="publish_time",
    day="publish_date",
    sort_by=("message_id",),
)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's fields into typed columns without validating their values."""
    return messages.parse_events(_read_messages(spark, data_dir))


def validate_events(
    spark: SparkSession, data_dir: str, schema: Mapping = EVENT_SCHEMA
) -> DataFrame:
    """Return each message with its first event schema violation, if any."""
    return messages.validate_events(_read_messages(spark, data_dir), schema)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from messages that pass validation."""
    valid_df = messages.valid_events(
        messages.validate_messages(_read_messages(spark, data_dir))
    )
    return valid_df.select("message_id", *flat_event_columns())


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the events or quarantine table and return its destination."""
    warehouse = Warehouse.scratch(spark)
    events_table = warehouse.events()
    quarantine_table = warehouse.quarantine()
    ingest.store_messages(
        _read_messages(spark, data_dir), events_table, quarantine_table, "messages"
    )
    valid_df = events_table.read().select(
        "message_id", lit("events").alias("stored_in")
    )
    quarantined_df = quarantine_table.read().select(
        "message_id", lit("quarantine").alias("stored_in"), "error"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each decoded message an event time from its payload, falling back to its arrival time."""
    return messages.assign_event_time(_read_messages(spark, data_dir))


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw message stream and list the archived messages."""
    job = MessageArchiveJob(Warehouse.scratch(spark)).catch_up(
        _read_message_stream(spark, data_dir)
    )
    return job.table.read().select(
        "message_id", "publish_time", md5("payload").alias("payload_md5")
    )


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the events and quarantine tables and return the events."""
    job = MessageIngestionJob(Warehouse.scratch(spark)).catch_up(
        _read_message_stream(spark, data_dir)
    )
    return job.events.read().select("message_id", "event_date", *flat_event_columns())


def consume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the handler's first call and report each message's delivery outcome."""
    warehouse = Warehouse.scratch(spark)
    receipts_table = warehouse.day_table("receipts", _RECEIPTS_LAYOUT)
    injected_failures = [RuntimeError("the drill's planned handler failure")]

    def record_receipts(decoded_df: DataFrame, load_id: str) -> None:
        if injected_failures:
            raise injected_failures.pop()
        receipts_table.append(decoded_df.select("message_id", "publish_time"), load_id)

    job = MessageConsumerJob(warehouse, record_receipts).catch_up(
        _read_message_stream(spark, data_dir)
    )
    handled_df = receipts_table.read().select(
        "message_id", lit("handled").alias("outcome")
    )
    dead_letters_df = job.dead_letters.read().select(
        "message_id", lit("dead_letter").alias("outcome")
    )
    return (
        handled_df.union(dead_letters_df)
        .groupBy("message_id", "outcome")
        .agg(count("*").alias("deliveries"))
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream and list the emitted messages."""
    job = MessageDeduplicationJob(Warehouse.scratch(spark)).catch_up(
        _read_message_stream(spark, data_dir)
    )
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    return job.table.read().select("message_id", "publish_time", payload_bytes)


def load_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the bulk batches and return a report for each batch."""
    warehouse = Warehouse.scratch(spark)
    batches_df = read_input(spark, data_dir, "event_batches")
    ledger = warehouse.batch_ledger()
    ingest.load_batches(
        batches_df, warehouse.events(), warehouse.batch_rejects(), ledger
    )
    return ledger.read().select(
        "batch_id", "readable", "valid_events", "rejected_events", "first_error"
    )


def replay_messages_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages into a copy of the events table and return the newly inserted events."""
    events_table = load_events_table(Warehouse.scratch(spark), data_dir)
    inserted_df = ingest.replay_messages(_read_messages(spark, data_dir), events_table)
    return inserted_df.select("message_id", *flat_event_columns(), "received_at")


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violations that cause messages to be quarantined, by hour."""
    return quality.rejection_report(_read_messages(spark, data_dir))


def proposed_schema() -> dict:
    """Return a candidate schema that rejects anonymous and sub-second events and adds a type and a device."""
    schema = copy.deepcopy(EVENT_SCHEMA)
    schema["required"].append("user_id")
    schema["properties"]["event_type"]["enum"].append("subscribe")
    schema["properties"]["device_type"]["enum"].append("console")
    schema["properties"]["watch_time"]["minimum"] = 1
    return schema


def schema_change_impact(
    spark: SparkSession,
    data_dir: str,
    old: Mapping = EVENT_SCHEMA,
    new: Mapping | None = None,
) -> DataFrame:
    """Compare validation results on real traffic under ``old`` and ``new`` (default: the proposed schema)."""
    new = proposed_schema() if new is None else new
    return quality.schema_change_impact(_read_messages(spark, data_dir), old, new)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads and when each was first seen."""
    return quality.payload_field_drift(_read_messages(spark, data_dir))


def repair_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, repair those with recoverable errors, and report each outcome."""
    warehouse = Warehouse.scratch(spark)
    quarantine_table = warehouse.quarantine()
    quarantine_table.append(
        messages.select_rejected_messages(
            messages.validate_messages(_read_messages(spark, data_dir))
        )
    )
    return ingest.repair_quarantine(quarantine_table, warehouse.events()).select(
        "message_id",
        "error_before",
        "error_after",
        "video_id",
        "event_timestamp",
        "event_type",
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_messages")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "event_messages")
