"""Historical queries over stored hourly rollups rather than raw events.

Over a range, counts and watch time are summed, so a user is counted once for each hour they are
active in. The country count is the hourly maximum and the two ratios are unweighted means.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    hour,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from viewtally.functions.events import total
from viewtally.functions.times import (
    HOUR,
    between,
    event_date,
    hour_start,
    timestamp_lit,
    timestamp_sequence,
)
from viewtally.operators.events import VideoIds, filter_videos
from viewtally.operators.metrics import (
    to_partial_aggregates,
    hourly_counts,
    compute_standard_metrics,
)
from viewtally.plans.intervals import join_ranges
from viewtally.schemas import HOURLY_MEASURES, METRICS, RATIOS

# Maps each metric that is summed over a range to its source hourly measure.
_SUMMED_COLUMNS = {
    "views": "unique_views",
    "likes": "likes",
    "watch_time": "total_watch_time",
    "unique_users": "unique_users",
}


def aggregate_range_metrics(
    hourly: DataFrame, start: datetime, end: datetime, video_ids: VideoIds = None
) -> DataFrame:
    """Aggregate metrics and count ``hours`` per video, for hours starting from ``start`` to ``end``."""
    return (
        filter_videos(hourly, video_ids)
        .filter(between("hour_start", start, end))
        .groupBy("video_id")
        .agg(
            count("*").alias("hours"),
            *[F.sum(measure).alias(name) for name, measure in _SUMMED_COLUMNS.items()],
            F.max("countries_reached").alias("countries_reached"),
            *[avg(name).alias(name) for name in RATIOS],
        )
    )


def historical_metrics(
    hourly: DataFrame, start: datetime, end: datetime, video_ids: VideoIds = None
) -> DataFrame:
    """Return :func:`aggregate_range_metrics` in the API response schema, including the requested range."""
    return aggregate_range_metrics(hourly, start, end, video_ids).select(
        "video_id",
        timestamp_lit(start).alias("start_time"),
        timestamp_lit(end).alias("end_time"),
        *METRICS,
    )


def lookup_range_metrics(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute :func:`historical_metrics` for a batch of requests, each with its own video and range.

    A request that matches no hourly row is kept, with ``found`` false and null metrics.
    """
    request_columns = ["request_id", "video_id", "start_time", "end_time"]
    count_columns = {name: f"{name}_rows" for name in RATIOS}
    points = hourly.select(
        "video_id",
        "hour_start",
        *HOURLY_MEASURES,
        *[
            when(col(name).isNotNull(), 1).alias(count_column)
            for name, count_column in count_columns.items()
        ],
    )
    additive_columns = [*_SUMMED_COLUMNS.values(), *RATIOS, *count_columns.values()]
    max_countries = F.max("countries_reached").alias("countries_reached")
    aggregates = [
        *[F.sum(name).alias(name) for name in [*additive_columns, "hours"]],
        max_countries,
    ]
    return (
        join_ranges(
            requests.select(*request_columns),
            points.withColumn("hours", lit(1)),
            "video_id",
            "hour_start",
            aggregates,
        )
        .groupBy(*request_columns)
        .agg(
            F.sum("hours").isNotNull().alias("found"),
            *[F.sum(measure).alias(name) for name, measure in _SUMMED_COLUMNS.items()],
            max_countries,
            *[
                (F.sum(name) / F.sum(count_column)).alias(name)
                for name, count_column in count_columns.items()
            ],
        )
    )


def latest_runs(history: DataFrame) -> DataFrame:
    """Return the full latest row for each video and hour, with the number of ``stored_rows``."""
    keys = ["video_id", "hour_start"]
    row = struct(*[name for name in history.columns if name not in keys])
    return (
        history.groupBy(*keys)
        .agg(max_by(row, "written_at").alias("latest"), count("*").alias("stored_rows"))
        .select(*keys, "latest.*", "stored_rows")
    )


def get_latest_measures(history: DataFrame, *measures: str) -> DataFrame:
    """Return the given measures from the latest row for each video and hour.

    Unlike :func:`latest_runs` this is a hash aggregation. Rows with the same ``written_at`` are
    duplicates, so the measures always come from identical rows.
    """
    latest_measures = [max_by(name, "written_at").alias(name) for name in measures]
    return history.groupBy("video_id", "hour_start").agg(*latest_measures)


def audit_hours(
    history: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Classify every expected or stored hour as ``missing``, ``repeated`` or ``ok``.

    ``surplus_views`` is the amount by which duplicate rows inflate that hour's total views.
    """
    stored_counts = (
        history.groupBy("video_id", "hour_start")
        .agg(
            count("*").alias("stored_rows"),
            (F.sum("unique_views") - max_by("unique_views", "written_at")).alias(
                "surplus_views"
            ),
        )
        .groupBy(hour_start("hour_start"))
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            count_distinct("video_id").alias("videos"),
            F.sum("surplus_views").alias("surplus_views"),
        )
    )
    run_counts = history.groupBy(hour_start("hour_start")).agg(
        count_distinct("written_at").alias("runs")
    )
    expected_hours = history.sparkSession.range(1).select(
        explode(
            timestamp_sequence(
                timestamp_lit(first_hour), timestamp_lit(last_hour), HOUR
            )
        ).alias("hour_start")
    )
    count_columns = ["stored_rows", "videos", "runs", "surplus_views"]
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") > col("videos"), "repeated")
        .otherwise("ok")
    )
    return (
        stored_counts.join(run_counts, "hour_start")
        .join(expected_hours, "hour_start", "full")
        .fillna(0, count_columns)
        .select("hour_start", status.alias("status"), *count_columns)
    )


def build_all_time_daily_series(
    history: DataFrame, events: DataFrame, cutover: datetime
) -> DataFrame:
    """Build a daily series per video, using hourly rows before ``cutover`` and events from then on."""
    measures = ["unique_views", "likes", "total_watch_time"]
    pre_cutover = get_latest_measures(
        history.filter(col("hour_start") < timestamp_lit(cutover)), *measures
    )
    post_cutover = hourly_counts(
        events.filter(col("event_timestamp") >= timestamp_lit(cutover))
    )
    return (
        pre_cutover.withColumn("source", lit("history"))
        .unionByName(
            post_cutover.select(*pre_cutover.columns, lit("events").alias("source"))
        )
        .groupBy("video_id", event_date("hour_start"), "source")
        .agg(
            count("*").alias("hours"),
            F.sum("unique_views").alias("views"),
            F.sum("likes").alias("likes"),
            total("total_watch_time").alias("watch_time"),
        )
    )


def compute_daily_totals(history: DataFrame) -> DataFrame:
    """Sum views and likes per video for each day with data, using the latest run of every hour."""
    return (
        get_latest_measures(history, "unique_views", "likes")
        .groupBy("video_id", event_date("hour_start"))
        .agg(F.sum("unique_views").alias("views"), F.sum("likes").alias("likes"))
    )


def daily_series_filled(history: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per video, with a running total and a 7-day moving average.

    The windows process one row per video and day, so popular videos do not cause skew.
    """
    day = col("event_date")
    video_window = Window.partitionBy("video_id").orderBy("event_date")
    fill_end_date = coalesce(date_sub(lead(day).over(video_window), 1), day)
    filled = (
        compute_daily_totals(history)
        .withColumn("until", fill_end_date)
        .select(
            "*", posexplode(sequence(day, "until")).alias("days_idle", "filled_date")
        )
        .select(
            "video_id",
            col("filled_date").alias("event_date"),
            *[
                when(col("days_idle") == 0, col(name)).otherwise(0).alias(name)
                for name in ("views", "likes")
            ],
        )
    )
    return filled.withColumns(
        {
            "total_views": F.sum("views").over(video_window),
            "avg_views_7d": avg("views").over(video_window.rowsBetween(-6, 0)),
            "views_change": col("views") - lag("views").over(video_window),
        }
    )


def compare_daily_metrics(events: DataFrame) -> DataFrame:
    """Compare exact daily metrics with those rolled up from hourly rows, per video and day."""
    keys = ["video_id", "event_date"]
    # Count each event at both hourly and daily grain; a null hour marks the daily grain.
    periods = explode(array(hour("event_timestamp"), lit(None))).alias("hour")
    # Set the watch time to one second per view so that its total equals the play count.
    partials = to_partial_aggregates(events.withColumn("watch_time", lit(1.0))).select(
        "*", event_date(), periods
    )

    def daily_value(measure: str) -> Column:
        return F.max(when(col("hour").isNull(), col(measure)))

    def hourly_value(measure: str) -> Column:
        return when(col("hour").isNotNull(), col(measure))

    return (
        compute_standard_metrics(partials, [*keys, "hour"])
        .groupBy(*keys)
        .agg(
            daily_value("total_watch_time").cast("bigint").alias("plays"),
            daily_value("unique_views").alias("daily_viewers"),
            F.sum(hourly_value("unique_views")).alias("summed_viewers"),
            daily_value("countries_reached").alias("daily_countries"),
            F.max(hourly_value("countries_reached")).alias("max_countries"),
            daily_value("engagement_rate").alias("daily_engagement"),
            avg(hourly_value("engagement_rate")).alias("mean_engagement"),
        )
    )
