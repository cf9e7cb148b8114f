"""Convert raw messages to events: parsing, validation and event-time assignment.

Every function supports both batch and streaming DataFrames, and none fails on a bad payload.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    schema_of_variant,
    struct,
    timestamp_seconds,
    when,
)

from viewtally.functions.json_values import (
    has_type,
    get_json_field,
    parse_with_digest,
    unwrap_verified_json,
    decode_utf8,
)
from viewtally.functions.schema_rules import first_violation
from viewtally.plans.reuse import with_pushdown_barrier
from viewtally.schemas import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LAST_EPOCH_SECOND,
    METADATA,
    STRING,
)

_SQL_TYPES = {"string": "string", "number": "double", "integer": "bigint"}


def with_parsed_document(df: DataFrame, payload_column: str = "payload") -> DataFrame:
    """Add the decoded payload as ``text`` and the parsed variant as ``document``.

    ``document`` is null unless the payload is well-formed: UTF-8, exactly one strict JSON value,
    with no duplicate keys in any object and no number outside the double range.
    """
    return (
        df.withColumn("text", decode_utf8(col(payload_column)))
        .withColumn("sealed", _sealed_text_expr())
        .withColumn(
            "document",
            with_pushdown_barrier(unwrap_verified_json(col("sealed"), col("text"))),
        )
        .drop("sealed")
    )


@cache
def _sealed_text_expr() -> Column:
    """Return the parse expression, cached because building it is slower than parsing a small batch."""
    return parse_with_digest(col("text"))


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each payload's fields into typed columns without validating their values.

    A field of the wrong JSON type is null, as are all fields of a payload that is not an object.
    ``event_timestamp`` stays in epoch seconds, since it may be outside the valid timestamp range.
    """
    document = col("document")
    fields = [
        _extract_typed_field(document, name, rules["type"])
        for name, rules in EVENT_SCHEMA["properties"].items()
        if name != "metadata"
    ]
    metadata_fields = [
        _extract_typed_field(col("metadata"), name, "string") for name in METADATA.names
    ]
    return (
        with_parsed_document(messages)
        .withColumn("metadata", get_json_field(document, "metadata"))
        .select(
            "message_id",
            document.isNotNull().alias("well_formed"),
            *fields,
            *metadata_fields
        )
    )


def validate_documents(df: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Replace ``document`` with its first schema violation (``error``) and the event columns.

    The event columns are null for rows with an error.
    """
    document = col("document")
    fields = {
        name: get_json_field(document, name).try_cast(
            "string" if data_type == STRING else "double"
        )
        for name, data_type in EVENT_FIELDS.items()
    }
    metadata = get_json_field(document, "metadata")
    metadata_fields = [
        get_json_field(metadata, name).try_cast("string").alias(name)
        for name in METADATA.names
    ]
    fields["metadata"] = when(metadata.isNotNull(), struct(*metadata_fields))

    is_valid = col("error").isNull()
    validated_fields = {name: when(is_valid, col(name)) for name in EVENT_FIELDS}
    validated_fields["event_timestamp"] = timestamp_seconds(
        validated_fields["event_timestamp"].try_cast("bigint")
    )
    # Use a single projection so that validation and the event columns share the field extraction.
    return (
        df.withColumns({"error": first_violation(document, schema), **fields})
        .drop("document")
        .withColumn("error", with_pushdown_barrier(col("error")))
        .withColumns(validated_fields)
    )


def validate_messages(messages: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Add ``text``, ``error`` and the event columns to every message."""
    return validate_documents(with_parsed_document(messages), schema)


def validate_events(messages: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Label every message with its first violation of ``schema``, or as valid."""
    is_valid = col("error").isNull().alias("is_valid")
    return validate_messages(messages, schema).select("message_id", is_valid, "error")


def valid_events(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, in the events table schema."""
    received_at = col("publish_time").alias("received_at")
    return validated.filter(col("error").isNull()).select(
        *EVENT_FIELDS, received_at, "message_id"
    )


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, in the quarantine table schema."""
    rejected = validated.filter(col("error").isNotNull())
    return rejected.select("message_id", "publish_time", "payload", "error")


def assign_event_time(
    messages: DataFrame, time_field: str = "event_timestamp"
) -> DataFrame:
    """Assign an event time to every message that contains a JSON object, valid or not.

    Uses ``time_field`` if it holds epoch seconds within the valid range, and otherwise falls back
    to the message's arrival time.
    """
    document = col("document")
    epoch_seconds = col(time_field)
    in_range = epoch_seconds.between(0, LAST_EPOCH_SECOND)
    event_time = when(in_range, timestamp_seconds(epoch_seconds)).otherwise(
        col("publish_time")
    )
    return (
        with_parsed_document(messages)
        .filter(has_type(document, "object"))
        .select(
            "message_id",
            "publish_time",
            _extract_typed_field(document, time_field, "integer"),
        )
        .select(
            "message_id",
            event_time.alias("event_time"),
            when(in_range, "payload").otherwise("arrival").alias("time_source"),
        )
    )


def _extract_typed_field(parent: Column, name: str, json_type: str) -> Column:
    value = get_json_field(parent, name)
    matches_type = has_type(value, json_type)
    if json_type == "integer":
        # The cast would clamp the double 2 ** 63 to the maximum bigint instead of rejecting it.
        matches_type &= (value.try_cast("double") < 2.0**63) | (
            schema_of_variant(value) != "DOUBLE"
        )
    return when(matches_type, value.try_cast(_SQL_TYPES[json_type])).alias(name)
