"""Data quality reports for incoming messages, and repair of recoverable validation errors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    struct,
    to_variant_object,
    transform,
    transform_values,
    when,
)

from viewtally.functions.json_values import (
    has_type,
    json_type,
    get_json_field,
    variant_as_map,
)
from viewtally.functions.schema_rules import first_violation
from viewtally.functions.text import lower_ascii, upper_ascii
from viewtally.functions.times import hour_start
from viewtally.operators.messages import (
    validate_documents,
    validate_messages,
    with_parsed_document,
)
from viewtally.plans.reuse import with_pushdown_barrier
from viewtally.schemas import EVENT_SCHEMA, LAST_EPOCH_SECOND


def rejection_report(messages: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Count rejected messages by arrival hour and error, with their share of all messages that hour.

    Redelivered messages are counted once. Payloads are validated before the shuffle, so only ids
    and error codes are shuffled.
    """
    hourly_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return (
        validate_messages(messages, schema)
        .groupBy(hour_start("publish_time"), "error")
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )
        .withColumn("share", col("messages") / hourly_total)
        .filter(col("error").isNotNull())
        .select("hour_start", "error", "messages", "share", "first_message_id")
    )


def schema_change_impact(
    messages: DataFrame, old_schema: Mapping, new_schema: Mapping
) -> DataFrame:
    """Count messages by their validation results under two schemas, parsing each message once."""

    def validate_against(schema: Mapping) -> Column:
        return coalesce(first_violation(col("document"), schema), lit("valid"))

    return (
        with_parsed_document(messages)
        .withColumns(
            {
                "old_verdict": validate_against(old_schema),
                "new_verdict": validate_against(new_schema),
            }
        )
        .groupBy("old_verdict", "new_verdict")
        .agg(count("*").alias("messages"))
    )


def payload_field_drift(
    messages: DataFrame, schema: Mapping = EVENT_SCHEMA
) -> DataFrame:
    """Report each top-level or ``metadata`` field and JSON type, with first and last seen times.

    Unknown fields pass validation, so they surface only in this report. Redelivered messages are
    counted once.
    """
    properties = schema.get("properties", {})
    scopes = {
        "event": (col("document"), properties),
        "metadata": (
            get_json_field(col("document"), "metadata"),
            properties.get("metadata", {}).get("properties", {}),
        ),
    }

    def extract_fields(scope: str, parent: Column, known_fields: Mapping) -> Column:
        def describe_field(entry: Column) -> Column:
            return struct(
                lit(scope).alias("scope"),
                entry.key.alias("field"),
                json_type(entry.value).alias("json_type"),
                entry.key.isin(list(known_fields)).alias("known"),
            )

        return coalesce(
            transform(map_entries(variant_as_map(parent)), describe_field), array()
        )

    # There are few distinct payload shapes, so aggregating by shape first leaves few rows to explode.
    shape = concat(
        *[extract_fields(scope, *source) for scope, source in scopes.items()]
    )
    return (
        with_parsed_document(messages)
        .groupBy(shape.alias("shape"))
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .select("*", inline("shape"))
        .groupBy("scope", "field", "json_type", "known")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def repair_messages(rejected: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Deduplicate quarantined messages, repair their recoverable errors and revalidate them.

    Drops optional fields that are null, normalizes the case of the event type, device type and
    country code, and converts millisecond timestamps to seconds. The output matches that of
    ``validate_messages``, with the original error in ``error_before``. The raw ``payload`` is
    left unchanged.
    """
    document = col("document")
    repaired_document = to_variant_object(
        transform_values(
            _drop_optional_nulls(document, schema),
            lambda key, value: coalesce(_repair_field(key, value, schema), value),
        )
    )
    parsed = with_parsed_document(
        rejected.distinct().withColumnRenamed("error", "error_before")
    )
    repaired = parsed.withColumn(
        "document", with_pushdown_barrier(coalesce(repaired_document, document))
    )
    return validate_documents(repaired, schema)


def _drop_optional_nulls(value: Column, schema: Mapping) -> Column:
    required = list(schema.get("required", ()))
    return map_filter(
        variant_as_map(value),
        lambda key, field: key.isin(required) | ~is_variant_null(field),
    )


def _repair_field(key: Column, value: Column, schema: Mapping) -> Column:
    """Return the repaired value of a top-level field, or null if no repair applies."""
    string_value = when(has_type(value, "string"), value.try_cast("string"))
    int_value = when(has_type(value, "integer"), value.try_cast("bigint"))
    epoch_seconds = when(
        int_value > LAST_EPOCH_SECOND, call_function("div", int_value, lit(1000))
    )
    metadata = _drop_optional_nulls(
        value, schema.get("properties", {}).get("metadata", {})
    )
    return (
        when(
            key.isin("event_type", "device_type"),
            lower_ascii(string_value).cast("variant"),
        )
        .when(key == "country_code", upper_ascii(string_value).cast("variant"))
        .when(key == "event_timestamp", epoch_seconds.cast("variant"))
        .when(key == "metadata", to_variant_object(metadata))
    )
