"""Predict the watch time of a view, for imputing missing values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log2,
    rint,
    struct,
)

from viewtally.functions.events import is_view, log_watch_time
from viewtally.functions.times import timestamp_lit
from viewtally.plans.reuse import materialize

# Bucket watch times into 1%-wide bins so medians can be computed without sorting individual views.
_BINS_PER_LOG_UNIT = 100
# View count at which a device's or video's median has the same weight as the global median.
_PRIOR_VIEWS = {"device": 20.0, "video_id": 0.7}


def predict_watch_time(events: DataFrame, split: datetime) -> DataFrame:
    """Train on views before ``split`` and predict watch time per video and device for the remaining views.

    The model is a median polish on log watch time: a global level multiplied by a device factor
    and a video factor. Medians minimise absolute error and are robust to outliers such as views
    left running for hours. Factors estimated from few views are shrunk towards 1.
    """
    # Wrap the device type in a struct to make the join key null-safe.
    views = events.filter(is_view()).withColumn("device", struct("device_type"))
    is_before_split = col("event_timestamp") < timestamp_lit(split)
    counts = materialize(
        views.filter(is_before_split & log_watch_time().isNotNull())
        .groupBy(
            "video_id",
            "device",
            rint(log_watch_time() * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        .count()
    )
    # Log-scale the counts so a viral video or heavily duplicated row cannot dominate the shared estimates.
    log_counts = counts.withColumn("count", ceil(log2(col("count") + 1)))
    global_median = (
        _compute_histogram_medians(log_counts, [], col("bin")).first().median or 0.0
    )
    residual = col("bin") - global_median
    # Broadcast because device has low cardinality: shuffling on it would send all rows to a few tasks.
    device_effects = broadcast(
        materialize(_estimate_effects(log_counts, "device", residual))
    )
    video_effects = _estimate_effects(
        counts.join(device_effects, "device"),
        "video_id",
        residual - col("device_effect"),
    )

    log_prediction = (
        global_median + col("device_effect") + col("video_id_effect")
    ) / _BINS_PER_LOG_UNIT
    clipped_log_prediction = least(greatest(log_prediction, lit(0.0)), lit(700.0))
    return (
        views.filter(~is_before_split)
        .groupBy("video_id", "device")
        .agg(
            count("*").alias("plays"),
            count_if(col("watch_time").isNull()).alias("missing"),
        )
        .join(device_effects, "device", "left")
        .join(video_effects, "video_id", "left")
        .fillna(0.0, ["device_effect", "video_id_effect"])
        .withColumn("predicted_watch_time", expm1(clipped_log_prediction))
        .select(
            "video_id", "device.device_type", "plays", "missing", "predicted_watch_time"
        )
    )


def _estimate_effects(counts: DataFrame, key: str, residual: Column) -> DataFrame:
    shrinkage_factor = col("views") / (col("views") + _PRIOR_VIEWS[key])
    effect = rint(col("median") * shrinkage_factor).alias(f"{key}_effect")
    return _compute_histogram_medians(counts, [key], residual).select(key, effect)


def _compute_histogram_medians(
    counts: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute the ``median`` and total ``views`` per key from a histogram of at most a few thousand bins."""
    key_window = Window.partitionBy(*keys)
    cumulative_count = col("upto")
    views = col("views")
    return (
        counts.groupBy(*keys, value.alias("value"))
        .agg(F.sum("count").alias("count"))
        .withColumn("upto", F.sum("count").over(key_window.orderBy("value")))
        .withColumn("views", F.sum("count").over(key_window))
        .filter(
            views.between(2 * (cumulative_count - col("count")), 2 * cumulative_count)
        )
        .groupBy(*keys)
        .agg(avg("value").alias("median"), F.max(views).alias("views"))
    )
