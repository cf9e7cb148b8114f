"""Trending rankings and dashboard metrics by time, country and traffic source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    lag,
    lit,
    sqrt,
    unix_seconds,
    when,
)

from viewtally.defaults import TRENDING_LIMIT
from viewtally.functions.events import (
    is_counted_view,
    is_like,
    is_type,
    is_view,
    safe_divide,
    total,
    total_view_time,
)
from viewtally.functions.text import traffic_source
from viewtally.functions.times import HOUR, SECOND, event_date, hour_start
from viewtally.operators.store import trending_order
from viewtally.operators.windows import SPAN_COLUMNS, SlidingWindows
from viewtally.plans.ranking import top_per_group
from viewtally.plans.sizing import task_count

# Target number of events per task when expanding viewers or videos to all cube levels.
_CUBE_EVENTS_PER_TASK = 200_000


def count_likes_per_viewer(
    events: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Count likes per ``keys`` and ``viewer``, the minimal pre-aggregation for deriving viewer and like totals."""
    viewer = when(is_view(), col("user_id")).alias("viewer")
    return events.groupBy(*keys, viewer).agg(count_if(is_like()).alias("likes"))


def window_engagement(tallies: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute viewers and likes per window from :func:`count_likes_per_viewer` output per video and window span."""
    span_keys = ["video_id", *SPAN_COLUMNS]
    views = tallies.filter(col("viewer").isNotNull())
    viewers = windows.without_overlap(views, ["video_id", "viewer"]).select(
        *span_keys, "viewer"
    )
    likes = tallies.filter(col("viewer").isNull()).select(*span_keys, "likes")
    span_counts = (
        viewers.unionByName(likes, allowMissingColumns=True)
        .groupBy(*span_keys)
        .agg(count("viewer").alias("unique_views"), total("likes").alias("likes"))
    )
    sums = [F.sum(name).alias(name) for name in ("unique_views", "likes")]
    return windows.expand(span_counts).groupBy("window_end", "video_id").agg(*sums)


def rank_by_engagement(
    counts: DataFrame, period: str, limit: int = TRENDING_LIMIT
) -> DataFrame:
    """Return the top ``limit`` videos in each ``period`` by engagement rate (``likes`` / ``unique_views``)."""
    rates = counts.withColumn("engagement_rate", safe_divide("likes", "unique_views"))
    ranked = top_per_group(rates, [period], trending_order(), limit)
    return ranked.select(
        period, "rank", "video_id", "unique_views", "likes", "engagement_rate"
    )


def compute_hourly_trending(
    events: DataFrame, limit: int = TRENDING_LIMIT
) -> DataFrame:
    """Return each hour's top videos by engagement rate, with their rank in the previous hour."""
    counts = (
        count_likes_per_viewer(events, ["video_id", hour_start()])
        .groupBy("video_id", "hour_start")
        .agg(count("viewer").alias("unique_views"), F.sum("likes").alias("likes"))
    )
    rankings = rank_by_engagement(counts, "hour_start", limit)
    video_window = Window.partitionBy("video_id").orderBy("hour_start")
    ranked_previous_hour = (
        lag("hour_start").over(video_window) == col("hour_start") - HOUR
    )
    return rankings.withColumn(
        "previous_rank", when(ranked_previous_hour, lag("rank").over(video_window))
    )


def trending_by_country(events: DataFrame, limit: int = TRENDING_LIMIT) -> DataFrame:
    """Return the top videos by viewer count per day and country, with the share of that market's viewers reached."""
    market_keys = ["event_date", "country_code"]
    views = events.filter(is_counted_view() & col("country_code").isNotNull()).select(
        event_date(), "country_code", "video_id", "user_id"
    )
    viewer_counts = views.groupBy(*market_keys, "video_id").agg(
        count_distinct("user_id").alias("viewers")
    )
    market_totals = views.groupBy(*market_keys).agg(
        count_distinct("user_id").alias("everyone")
    )
    reach = (col("viewers") / col("everyone")).alias("reach")
    return (
        top_per_group(viewer_counts, market_keys, [desc("viewers"), "video_id"], limit)
        .join(market_totals, market_keys)
        .select(*market_keys, "rank", "video_id", "viewers", reach)
    )


def view_spikes(
    events: DataFrame, hours: int = 24, num_stddevs: int = 3, min_plays: int = 10
) -> DataFrame:
    """Find the hours in which a video's play count spikes above its baseline over the preceding ``hours``.

    Hours without plays count as 0. The comparison uses integer arithmetic, so a count exactly equal
    to the mean plus ``num_stddevs`` standard deviations is reliably excluded.
    """
    plays = col("plays").cast("decimal(15,0)")
    baseline_window = (
        Window.partitionBy("video_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-hours * HOUR // SECOND, -1)
    )
    baseline_sum = coalesce(F.sum(plays).over(baseline_window), lit(0))
    baseline_sum_squares = coalesce(F.sum(plays * plays).over(baseline_window), lit(0))
    # The difference from the mean is scaled by ``hours``, and the variance by ``hours`` squared.
    scaled_diff = hours * plays - col("sum")
    scaled_variance = hours * col("squares") - col("sum") * col("sum")
    return (
        events.filter(is_view())
        .groupBy("video_id", hour_start())
        .agg(count("*").alias("plays"))
        .withColumns({"sum": baseline_sum, "squares": baseline_sum_squares})
        .filter(
            (plays >= min_plays)
            & (scaled_diff > 0)
            & (scaled_diff * scaled_diff > num_stddevs**2 * scaled_variance)
        )
        .select(
            "video_id",
            "hour_start",
            "plays",
            (col("sum").cast("double") / hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / hours).alias("baseline_stddev"),
        )
    )


def engagement_cube(events: DataFrame) -> DataFrame:
    """Build a cube of dashboard metrics over day, country and device, with exact distinct counts.

    ``level`` is the grouping id: it adds 4, 2 and 1 when day, country and device are rolled up,
    respectively. Sums, viewers and videos are each pre-aggregated at the finest grain before cubing;
    a single cube with two distinct counts would expand every event into 24 rows. Each viewer's or
    video's rows are expanded and deduplicated within one task.
    """
    dimensions = ["event_date", "country_code", "device_type"]
    level = grouping_id().cast("int").alias("level")
    dated_events = events.withColumn("event_date", event_date())
    event_types = {
        "plays": "view",
        "likes": "like",
        "comments": "comment",
        "shares": "share",
    }
    additive_measures = {
        name: count_if(is_type(event_type)) for name, event_type in event_types.items()
    }
    additive_measures["total_watch_time"] = total_view_time()
    num_partitions = task_count(
        events.sparkSession, events.count(), _CUBE_EVENTS_PER_TASK
    )
    masked_dimensions = {
        name: expr(f"if((level & {bit}) = 0, {name}, NULL)")
        for name, bit in zip(dimensions, (4, 2, 1))
    }

    def count_distinct_per_level(
        df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        finest_grain = (
            df.select(*dimensions, column)
            .distinct()
            .repartition(num_partitions, column)
        )
        cubed = finest_grain.withColumn(
            "level", explode(lit(list(range(8))))
        ).withColumns(masked_dimensions)
        return (
            cubed.distinct()
            .groupBy("level", *dimensions)
            .agg(count(column).alias(output_column))
        )

    sums = (
        dated_events.groupBy(*dimensions)
        .agg(*[aggregate.alias(name) for name, aggregate in additive_measures.items()])
        .cube(*dimensions)
        .agg(level, *[F.sum(name).alias(name) for name in additive_measures])
    )
    viewer_counts = count_distinct_per_level(
        dated_events.filter(is_counted_view()), "user_id", "unique_views"
    )
    video_counts = count_distinct_per_level(dated_events, "video_id", "videos")
    measures = [*event_types, "unique_views", "videos", "total_watch_time"]
    return (
        sums.unionByName(viewer_counts, allowMissingColumns=True)
        .unionByName(video_counts, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(*[total(name).alias(name) for name in measures])
        .withColumn("engagement_rate", safe_divide("likes", "unique_views"))
    )


def referrer_traffic(events: DataFrame) -> DataFrame:
    """Aggregate plays, viewers, videos and watch time per traffic source, with its share of all plays."""
    views = events.filter(is_view())
    return (
        views.groupBy(traffic_source(col("metadata.referrer")).alias("source"))
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            count_distinct("video_id").alias("videos"),
            total("watch_time").alias("watch_time"),
        )
        .withColumn("share", col("plays") / views.select(count("*")).scalar())
    )
