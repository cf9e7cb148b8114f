"""Getting events into the events table: from messages, from bulk batches and from the quarantine."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sha2, when

from viewtally.operators import batches as bulk
from viewtally.operators.events import find_new_events
from viewtally.operators.messages import (
    validate_messages,
    select_rejected_messages,
    valid_events,
)
from viewtally.operators.quality import repair_messages
from viewtally.plans.reuse import cached, materialize
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import EVENT_SCHEMA
from viewtally.sources.day_table import LOAD_ID_COLUMN, DayPartitionedTable
from viewtally.sources.keyed_table import KeyedTable


def require_compatible_schema(schema: Mapping) -> None:
    """Raise if ``schema`` admits events that the events table would refuse."""
    for name in EVENT_SCHEMA["required"]:
        expected = EVENT_SCHEMA["properties"][name]["type"]
        declared = schema.get("properties", {}).get(name, {}).get("type")
        if schema.get("type") != "object" or name not in schema.get("required", ()):
            raise ValueError(
                f"the event schema must describe an object that requires {name}"
            )
        if declared != expected:
            raise ValueError(f"the event schema must give {name} the type {expected}")


def store_validated_messages(
    checked: DataFrame,
    events: DayPartitionedTable,
    quarantine: DayPartitionedTable,
    load_id: str,
) -> None:
    """Put each checked message in exactly one of the two tables, under ``load_id``."""
    payload_if_rejected = when(col("error").isNotNull(), col("payload"))
    with cached(
        checked.withColumn("payload", payload_if_rejected).drop("text")
    ) as rows:
        events.append(valid_events(rows), load_id)
        quarantine.append(select_rejected_messages(rows), load_id)


def store_messages(
    messages: DataFrame,
    events: DayPartitionedTable,
    quarantine: DayPartitionedTable,
    load_id: str,
    schema: Mapping = EVENT_SCHEMA,
) -> None:
    """Validate and store messages. Repeating the call with the same ``load_id`` doubles nothing."""
    require_compatible_schema(schema)
    store_validated_messages(
        validate_messages(messages, schema), events, quarantine, load_id
    )


def replay_messages(
    messages: DataFrame, events: DayPartitionedTable, schema: Mapping = EVENT_SCHEMA
) -> DataFrame:
    """Insert the valid events that the table lacks, once each, and return them.

    Events are recognised by their content, so a repeated or resumed replay adds only what is
    still missing. Of the table, only the times that the messages speak of are read.
    """
    require_compatible_schema(schema)
    with cached(valid_events(validate_messages(messages, schema))) as candidates:
        stored = events.read_spans(TimeSpans.around(candidates, "event_timestamp"))
        load_id = events.append(find_new_events(candidates, stored))
    return events.read_load(load_id)


def load_batches(
    batches: DataFrame,
    events: DayPartitionedTable,
    rejects: DayPartitionedTable,
    ledger: KeyedTable,
    schema: Mapping = EVENT_SCHEMA,
) -> None:
    """Load the batches that are new or have a new body, and enter a report on each in ``ledger``.

    A corrected batch replaces the events and rejects of its earlier body; an older copy is ignored.
    The ledger is written last, and a run is numbered after the ledger's last commit. A run that
    was stopped therefore gets the same number again and overwrites what it left behind.
    """
    require_compatible_schema(schema)
    run = int(ledger.last_commit() or 0) + 1
    load_id = f"batches-{run}"
    offered = (
        bulk.get_latest_batches(batches)
        .withColumn("digest", sha2("body", 256))
        .alias("new")
    )
    is_settled = expr(
        "new.batch_id = old.batch_id AND (new.digest <=> old.digest OR new.stored_at < old.stored_at)"
    )
    pending = materialize(
        offered.join(ledger.read().alias("old"), is_settled, "left_anti")
    )
    if run > 1:
        replaced = materialize(ledger.read().join(pending, "batch_id", "left_semi"))
        _delete_matching_rows(
            events, replaced.select(LOAD_ID_COLUMN, bulk.batch_message_id())
        )
        _delete_matching_rows(rejects, replaced.select(LOAD_ID_COLUMN, "batch_id"))
    with cached(bulk.validate_batches(pending, schema)) as checked:
        events.append(bulk.extract_batch_events(checked), load_id)
        rejects.append(bulk.batch_rejects(checked), load_id)
        reports = bulk.build_batch_report(checked).join(
            pending.drop("body"), "batch_id"
        )
        ledger.upsert(reports.withColumn(LOAD_ID_COLUMN, lit(load_id)), str(run))


def _delete_matching_rows(table: DayPartitionedTable, keys: DataFrame) -> None:
    """Remove the rows that match ``keys``. Only the days that hold some are rewritten."""
    if not keys.isEmpty():
        days = table.days_of(table.read().join(keys, keys.columns, "left_semi"))
        table.rewrite(days, lambda rows: rows.join(keys, keys.columns, "left_anti"))


def repair_quarantine(
    quarantine: DayPartitionedTable,
    events: DayPartitionedTable,
    schema: Mapping = EVENT_SCHEMA,
) -> DataFrame:
    """Move the repairable messages from the quarantine to the events table.

    Returns every quarantined message with ``error_before`` and ``error_after``. Events are added
    before their messages are released, and a message that is stored already is not added again,
    so a stop in between loses and doubles nothing.
    """
    require_compatible_schema(schema)
    quarantine.recover()
    held = quarantine.read().drop(quarantine.layout.day, LOAD_ID_COLUMN)
    outcome = materialize(repair_messages(held, schema).drop("payload", "text"))
    recovered = valid_events(outcome)

    stored = events.read_spans(TimeSpans.around(recovered, "event_timestamp"))
    events.append(
        recovered.join(
            stored.select("message_id").distinct(), "message_id", "left_anti"
        )
    )
    quarantine.rewrite(
        quarantine.days_of(outcome.filter(col("error").isNull())),
        lambda rows: rows.join(recovered, "message_id", "left_anti"),
    )
    return outcome.withColumnRenamed("error", "error_after")
