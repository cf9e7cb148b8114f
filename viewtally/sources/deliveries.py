"""Adapters that convert other sources to the ``message_id, publish_time, payload`` message schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    posexplode,
    regexp_replace,
    shiftleft,
    split,
    xxhash64,
)

from viewtally.schemas import STRING, record
from viewtally.sources.inputs import stream_files

_OFFSET_BITS = 48
_BYTE_ENCODING = "ISO-8859-1"


def stream_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from text files with one payload per line.

    The publish time is the file's modification time. The message id is a hash of the file path and
    line number, so identical lines are separate messages. Each file is read in full by a single
    task to assign line numbers.
    """
    files = stream_files(
        spark,
        path,
        record(value=STRING),
        "text",
        {**(options or {}), "wholetext": "true"},
    )
    # A single-byte encoding preserves the raw bytes of lines that are not valid UTF-8.
    content = regexp_replace(
        decode(col("value").cast("binary"), _BYTE_ENCODING), r"\r?\n\z", ""
    )
    numbered_lines = posexplode(split(content, r"\r?\n")).alias("number", "line")
    lines = files.filter("value != ''").select("_metadata", numbered_lines)
    return lines.select(
        xxhash64("_metadata.file_path", "number").alias("message_id"),
        col("_metadata.file_modification_time").alias("publish_time"),
        encode("line", _BYTE_ENCODING).alias("payload"),
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Spark Kafka source records from a single topic to messages."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("value").alias("payload"),
    )
