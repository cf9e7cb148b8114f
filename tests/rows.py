"""Helpers for building test input rows."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from viewtally.sources.inputs import INPUT_SCHEMAS

A = "vid_AAAAAAA"
B = "vid_BBBBBBB"
C = "vid_CCCCCCC"


def at(time_of_day: str, day: str = "2024-01-01") -> datetime:
    """Return the UTC datetime for the given time and day."""
    return datetime.fromisoformat(f"{day} {time_of_day}").replace(tzinfo=UTC)


def make_event(
    video: str, time: datetime, kind: str = "view", user: str | None = None, **overrides
) -> dict:
    """Build a stored event row. ``received_at`` equals the event time unless set in ``overrides``."""
    fields = {
        "video_id": video,
        "event_timestamp": time,
        "event_type": kind,
        "user_id": user,
    }
    return {**fields, "received_at": time, **overrides}


def make_payload(time: datetime = at("10:00:00"), **overrides) -> bytes:
    """Build the JSON payload for a valid view of video A, with ``overrides`` merged in."""
    defaults = {
        "video_id": A,
        "event_timestamp": int(time.timestamp()),
        "event_type": "view",
    }
    return json.dumps(defaults | overrides).encode()


def make_message(
    message_id: int, payload: bytes | None, publish_time: datetime = at("10:00:00")
) -> dict:
    """Build a broker message row."""
    return {"message_id": message_id, "publish_time": publish_time, "payload": payload}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    schema = spark.createDataFrame([], schema_ddl).schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
