"""Parse and validate events submitted in bulk as JSON arrays keyed by batch ID."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    posexplode_outer,
    struct,
    to_json,
    when,
    xxhash64,
)

from viewtally.functions.json_values import variant_as_array
from viewtally.operators.messages import validate_documents, with_parsed_document
from viewtally.schemas import EVENT_FIELDS, EVENT_SCHEMA

UNREADABLE_BATCH_ERROR = "unreadable_batch"


def get_latest_batches(batches: DataFrame) -> DataFrame:
    """Return the most recently stored row for each batch ID, breaking ties by the greatest ``body``."""
    latest = F.max(struct("stored_at", "body")).alias("latest")
    return batches.groupBy("batch_id").agg(latest).select("batch_id", "latest.*")


def validate_batches(batches: DataFrame, schema: Mapping = EVENT_SCHEMA) -> DataFrame:
    """Validate batches and return one row per element with its ``position``, ``error`` and event columns.

    A batch without elements produces one row with a null position. Its error is null for an empty
    array, or ``unreadable_batch`` if the body is not a well-formed array.
    ``content`` holds the JSON of a rejected element or the full body of an unreadable batch.
    """
    position = col("position")
    is_readable = col("readable")
    exploded = (
        with_parsed_document(batches, "body")
        .withColumn("elements", variant_as_array(col("document")))
        .withColumn("readable", col("elements").isNotNull())
        .select(
            "batch_id",
            "stored_at",
            "readable",
            "elements",
            when(~is_readable, col("body")).alias("body"),
        )
        .select("*", posexplode_outer("elements").alias("position", "element"))
        .withColumn("document", col("element"))
    )
    error = when(~is_readable, UNREADABLE_BATCH_ERROR).when(
        position.isNotNull(), col("error")
    )
    content = when(error.isNotNull(), coalesce(to_json("element"), "body"))
    return validate_documents(exploded, schema).select(
        "batch_id",
        "stored_at",
        "readable",
        "position",
        error.alias("error"),
        content.alias("content"),
        *EVENT_FIELDS,
    )


def batch_message_id() -> Column:
    """Return the negative ``message_id`` shared by a batch's events so they can be replaced together."""
    return xxhash64("batch_id").bitwiseOR(-(2**63)).alias("message_id")


def extract_batch_events(validated: DataFrame) -> DataFrame:
    """Return the valid elements as rows of the events table."""
    return validated.filter(col("position").isNotNull() & col("error").isNull()).select(
        *EVENT_FIELDS,
        col("stored_at").alias("received_at"),
        batch_message_id(),
    )


def batch_rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected elements and unreadable batch bodies."""
    rejected = validated.filter(col("error").isNotNull())
    return rejected.select("batch_id", "stored_at", "position", "content", "error")


def build_batch_report(validated: DataFrame) -> DataFrame:
    """Return each batch's ``readable`` flag, valid and rejected event counts, and first error."""
    position = col("position")
    error_position = when(col("error").isNotNull(), position)
    return validated.groupBy("batch_id", "readable").agg(
        (count(position) - count(error_position)).alias("valid_events"),
        count(error_position).alias("rejected_events"),
        min_by("error", error_position).alias("first_error"),
    )
