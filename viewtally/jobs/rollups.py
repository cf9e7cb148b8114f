"""Jobs that aggregate stored events into hourly rollups and keep them up to date."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_micros

from viewtally.functions.times import (
    HOUR,
    MICROSECOND,
    as_utc,
    between,
    floor_datetime,
    floor_to,
    from_micros,
    timestamp_lit,
)
from viewtally.jobs.ingest import store_messages
from viewtally.operators.history import latest_runs, aggregate_range_metrics
from viewtally.operators.metrics import hourly_metrics, trailing_hour_metrics
from viewtally.plans.reuse import materialize
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import EVENT_SCHEMA
from viewtally.sources.day_table import (
    DayPartitionedTable,
    RowSource,
    filter_time_range,
)
from viewtally.sources.warehouse import Warehouse


def roll_up_hours(
    events: RowSource,
    hourly: DayPartitionedTable,
    first_ts: datetime,
    last_ts: datetime | None = None,
) -> None:
    """Write metrics for the clock hour containing ``first_ts``, or for all hours through ``last_ts``.

    Each run overwrites only the hours in its range, so it is idempotent.
    """
    start, end = _get_hour_bounds(first_ts, last_ts or first_ts)
    metrics = hourly_metrics(filter_time_range(events, "event_timestamp", start, end))
    hourly.replace_between(metrics, start, end)


def append_hourly_run(
    events: RowSource,
    history: DayPartitionedTable,
    written_at: datetime,
    first_ts: datetime,
    last_ts: datetime | None = None,
) -> None:
    """Like :func:`roll_up_hours`, but keep earlier runs and append this one with ``written_at``."""
    start, end = _get_hour_bounds(first_ts, last_ts or first_ts)
    metrics = hourly_metrics(filter_time_range(events, "event_timestamp", start, end))
    load_id = (
        f"run-{as_utc(written_at):%Y%m%dT%H%M%S%f}-{start:%Y%m%d%H}-{end:%Y%m%d%H}"
    )
    history.append(metrics.withColumn("written_at", timestamp_lit(written_at)), load_id)


def refresh_hours(
    events: RowSource, hourly: DayPartitionedTable, new_events: DataFrame
) -> list[datetime]:
    """Recompute only the hours affected by ``new_events`` from ``events`` and return their start times."""
    hour_micros = unix_micros(floor_to("event_timestamp", HOUR))
    affected_hours = sorted(
        micros for (micros,) in new_events.select(hour_micros).distinct().collect()
    )
    spans = TimeSpans(
        tuple((start, start + HOUR // MICROSECOND - 1) for start in affected_hours)
    )
    overlap_filter = spans.may_overlap("event_timestamp", "event_timestamp")
    candidates = (
        events.read_spans(spans)
        if isinstance(events, DayPartitionedTable)
        else events.filter(overlap_filter)
    )
    metrics = hourly_metrics(candidates.filter(hour_micros.isin(affected_hours)))
    hourly.replace(
        metrics, unix_micros("hour_start").isin(affected_hours), spans.days()
    )
    return [from_micros(start) for start in affected_hours]


def run_trailing_hour(
    events: RowSource,
    trailing: DayPartitionedTable,
    first_ts: datetime,
    last_ts: datetime | None = None,
) -> None:
    """Write trailing-hour metrics as of ``first_ts``, or as of each hour boundary through ``last_ts``.

    A run without events writes no rows, and a rerun overwrites its previous output.
    """
    recent_events = filter_time_range(
        events, "event_timestamp", first_ts - HOUR, last_ts or first_ts
    )
    if last_ts is None:
        metrics = trailing_hour_metrics(recent_events, first_ts)
    else:
        metrics = trailing_hour_metrics(recent_events).filter(
            between("run_ts", first_ts, last_ts)
        )
    trailing.replace_between(metrics, first_ts, last_ts or first_ts)


def compact_history(history: DayPartitionedTable) -> DataFrame:
    """Keep only the latest row per video and hour. Day partitions without duplicates are not rewritten.

    Returns the videos and hours that had duplicates, with their ``stored_rows`` count.
    """
    history.recover()
    counts = (
        history.read()
        .groupBy("video_id", "hour_start")
        .agg(count("*").alias("stored_rows"))
    )
    duplicates = materialize(counts.filter(col("stored_rows") > 1))
    history.rewrite(history.days_of(duplicates), latest_runs)
    return duplicates


def run_history_pipeline(
    messages: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    start: datetime,
    end: datetime,
    schema: Mapping = EVENT_SCHEMA,
) -> DataFrame:
    """Ingest the messages, roll up the time range and return its metrics per video.

    Every stage overwrites its own previous output, so a rerun with the same ``load_id`` creates
    no duplicates.
    """
    events = warehouse.events()
    hourly = warehouse.hourly_metrics()
    store_messages(messages, events, warehouse.quarantine(), load_id, schema)
    roll_up_hours(events, hourly, start, end)
    return aggregate_range_metrics(hourly.read_between(start, end), start, end)


def _get_hour_bounds(
    first_ts: datetime, last_ts: datetime
) -> tuple[datetime, datetime]:
    """Return the inclusive bounds of the clock hours from ``first_ts`` through ``last_ts``."""
    return floor_datetime(first_ts, HOUR), floor_datetime(last_ts, HOUR) + (
        HOUR - MICROSECOND
    )
