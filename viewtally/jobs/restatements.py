"""Jobs that keep derived tables consistent when events expire, are erased or arrive late."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date, when

from viewtally.functions.times import DAY, HOUR, as_utc, hour_start, timestamp_lit
from viewtally.jobs.event_tables import delete_expired
from viewtally.operators.history import latest_runs
from viewtally.operators.metrics import hourly_metrics
from viewtally.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    late_events,
    window_metrics,
)
from viewtally.plans.joins import broadcast_if_small, join_summary
from viewtally.plans.reuse import materialize
from viewtally.schemas import HOURLY_METRICS, METRICS
from viewtally.sources.day_table import LOAD_ID_COLUMN, DayPartitionedTable
from viewtally.sources.keyed_table import KeyedTable

_HOUR_KEYS = ["video_id", "hour_start"]
_MEASURES = [name for name in HOURLY_METRICS.names if name not in _HOUR_KEYS]
_WINDOW_KEYS = ["video_id", "window_end"]


def archive_expiring(
    events: DayPartitionedTable,
    history: DayPartitionedTable,
    as_of: datetime,
    retention_days: int,
) -> DataFrame:
    """Backfill missing hourly rows in ``history`` for expiring events, then delete those events.

    Each new row covers its full hour, even if the cutoff falls within it, and existing rows are
    never overwritten. Events are deleted last, so an interrupted or repeated run neither loses nor
    duplicates data. Returns each affected video and hour with its ``action``: ``archived`` or ``kept``.
    """
    if retention_days < 0:
        raise ValueError(f"retention must not be negative: {retention_days}")
    events.recover()
    cutoff = as_utc(as_of) - retention_days * DAY
    candidate_events = events.read_between(datetime.min, cutoff + HOUR).select(
        "*", hour_start()
    )
    expiring_events = candidate_events.filter(
        col("event_timestamp") < timestamp_lit(cutoff)
    )
    affected_hours = materialize(
        expiring_events.groupBy(*_HOUR_KEYS).agg(count("*").alias("deleted_events"))
    )
    stored_runs = history.read_days(history.days_of(affected_hours)).join(
        affected_hours, _HOUR_KEYS, "left_semi"
    )
    existing_rows = materialize(latest_runs(stored_runs).select(*HOURLY_METRICS.names))
    new_rows = materialize(
        hourly_metrics(
            _filter_to_hours(
                candidate_events,
                affected_hours.join(existing_rows, _HOUR_KEYS, "left_anti"),
            )
        )
    )

    history.append(new_rows.withColumn("written_at", timestamp_lit(as_of)))
    delete_expired(events, as_of, retention_days)
    actions = new_rows.withColumn("action", lit("archived")).unionByName(
        existing_rows.withColumn("action", lit("kept"))
    )
    return affected_hours.join(actions, _HOUR_KEYS).select(
        *_HOUR_KEYS, "action", "deleted_events", *_MEASURES
    )


def erase_users(
    events: DayPartitionedTable, hourly: DayPartitionedTable, users: DataFrame
) -> DataFrame:
    """Delete all events for the ``user_id`` values in ``users`` and restate the affected hours.

    Events are deleted last, so retrying an interrupted run finds the same hours. Returns each
    affected video and hour with its ``action``: ``restated``, or ``deleted`` if no events remain.
    """
    events.recover()
    users = broadcast_if_small(materialize(users.select("user_id").distinct()))
    erased_events = events.read().join(users, "user_id", "left_semi")
    affected_hours = materialize(
        erased_events.groupBy("video_id", hour_start()).agg(
            count("*").alias("erased_events")
        )
    )
    days = hourly.days_of(affected_hours)
    affected_keys = broadcast_if_small(affected_hours.select(*_HOUR_KEYS))

    def exclude_users(df: DataFrame) -> DataFrame:
        return df.join(users, "user_id", "left_anti")

    remaining_events = exclude_users(events.read_days(days)).select("*", hour_start())
    restated = materialize(
        hourly_metrics(_filter_to_hours(remaining_events, affected_keys))
    )
    replacement_rows = restated.withColumns(
        {hourly.layout.day: to_date("hour_start"), LOAD_ID_COLUMN: lit("restated")}
    )
    hourly.rewrite(
        days,
        lambda df: df.join(affected_keys, _HOUR_KEYS, "left_anti").unionByName(
            replacement_rows
        ),
    )
    events.rewrite(days, exclude_users)
    action = (
        when(col("likes").isNull(), "deleted").otherwise("restated").alias("action")
    )
    return affected_hours.join(restated, _HOUR_KEYS, "left").select(
        *_HOUR_KEYS, action, "erased_events", *_MEASURES
    )


def publish_windows(
    events: DataFrame, table: KeyedTable, windows: SlidingWindows = DEFAULT_WINDOWS
) -> None:
    """Upsert the metrics of every window, excluding late events to match the real-time path."""
    table.upsert(window_metrics(windows.assign(events), windows))


def correct_windows(
    events: DataFrame, table: KeyedTable, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Fully recompute and upsert the windows that missed late events.

    Rows are overwritten rather than incremented, so the correction is idempotent. Returns the
    corrected windows with ``missed_events`` and their previously published metrics.
    """
    missed_events = windows.expand(
        windows.assign_all(late_events(events, windows))
    ).filter(windows.is_missed())
    stale_windows = materialize(
        missed_events.groupBy(*_WINDOW_KEYS).agg(count("*").alias("missed_events"))
    )
    published_cols = {
        f"published_{name}": col(name) for name in ("views", "likes", "engagement_rate")
    }
    corrected = materialize(
        stale_windows.join(
            table.read().withColumns(published_cols).drop(*METRICS),
            _WINDOW_KEYS,
            "left",
        ).join(
            window_metrics(windows.assign_all(events), windows, wanted=stale_windows),
            _WINDOW_KEYS,
        )
    )
    table.upsert(corrected.select(*_WINDOW_KEYS, *METRICS))
    return corrected.select(*_WINDOW_KEYS, "missed_events", *published_cols, *METRICS)


def _filter_to_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    return join_summary(events, hours, _HOUR_KEYS, "left_semi").drop("hour_start")
