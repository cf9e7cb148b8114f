"""Explicit schemas for inputs and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


METADATA = record(browser=STRING, os=STRING, referrer=STRING)

# Event fields supplied by the producer.
EVENT_FIELDS = {
    "video_id": STRING,
    "event_timestamp": TIMESTAMP,
    "event_type": STRING,
    "user_id": STRING,
    "watch_time": DOUBLE,
    "country_code": STRING,
    "device_type": STRING,
    "playback_quality": STRING,
    "metadata": METADATA,
}

# Measure columns of the hourly tables.
HOURLY_MEASURES = {
    "unique_views": BIGINT,
    "likes": BIGINT,
    "total_watch_time": DOUBLE,
    "unique_users": BIGINT,
    "countries_reached": BIGINT,
    "engagement_rate": DOUBLE,
    "avg_watch_time": DOUBLE,
}

# Metrics store columns: counters can be set or incremented, ratios can only be set.
COUNTERS = {
    "views": BIGINT,
    "likes": BIGINT,
    "watch_time": DOUBLE,
    "unique_users": BIGINT,
    "countries_reached": BIGINT,
}
RATIOS = {"engagement_rate": DOUBLE, "avg_watch_time": DOUBLE}
METRICS = COUNTERS | RATIOS

RAW_EVENTS = record(**EVENT_FIELDS, received_at=TIMESTAMP)
EVENT_MESSAGES = record(message_id=BIGINT, publish_time=TIMESTAMP, payload=BINARY)
EVENT_BATCHES = record(batch_id=STRING, stored_at=TIMESTAMP, body=STRING)
HOURLY_METRICS = record(video_id=STRING, hour_start=TIMESTAMP, **HOURLY_MEASURES)
HOURLY_HISTORY = record(
    video_id=STRING, hour_start=TIMESTAMP, **HOURLY_MEASURES, written_at=TIMESTAMP
)
METRICS_SNAPSHOT = record(video_id=STRING, **METRICS, expires_at=TIMESTAMP)
METRIC_CHANGES = record(
    seq=BIGINT, video_id=STRING, op_ts=TIMESTAMP, op=STRING, ttl_seconds=INT, **METRICS
)
REQUEST_LOG = record(
    request_id=BIGINT,
    request_ts=TIMESTAMP,
    endpoint=STRING,
    video_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    latency_ms=DOUBLE,
    is_error=BOOLEAN,
)

# JSON Schema that producers must follow: the wire format's fields, patterns and allowed values.
EVENT_SCHEMA = {
    "type": "object",
    "required": ["video_id", "event_timestamp", "event_type"],
    "properties": {
        "video_id": {"type": "string", "pattern": "^[a-zA-Z0-9_-]{11}$"},
        "event_timestamp": {"type": "integer", "minimum": 0},
        "event_type": {"type": "string", "enum": ["view", "like", "comment", "share"]},
        "user_id": {"type": "string"},
        "watch_time": {"type": "number", "minimum": 0},
        "country_code": {"type": "string", "pattern": "^[A-Z]{2}$"},
        "device_type": {
            "type": "string",
            "enum": ["mobile", "desktop", "tablet", "tv", "other"],
        },
        "playback_quality": {
            "type": "string",
            "enum": ["144p", "240p", "360p", "480p", "720p", "1080p", "1440p", "2160p"],
        },
        "metadata": {
            "type": "object",
            "properties": {
                "browser": {"type": "string"},
                "os": {"type": "string"},
                "referrer": {"type": "string"},
            },
        },
    },
}

# 9999-12-31 23:59:59 UTC, the maximum event timestamp that the tables support.
LAST_EPOCH_SECOND = 253_402_300_799
