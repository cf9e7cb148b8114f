"""Forecast daily views per video."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    weekday,
)

from viewtally.functions.times import DAY
from viewtally.operators.history import compute_daily_totals
from viewtally.plans.reuse import materialize

# Candidate half-lives, in days, for the exponential decay weights.
HALF_LIVES = (2.0, 5.0, 14.0, 60.0)

_DAYS_PER_WEEK = 7


def forecast_daily_views(
    history: DataFrame, start: date, days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Return predicted and actual views of every known video for ``days`` days from ``start``.

    Each video's level is an exponentially weighted mean of its daily views, and all videos share the
    same weekly seasonality. The half-life is selected by backtesting on the days just before ``start``.
    """
    daily = materialize(compute_daily_totals(history).drop("likes"))
    training = daily.filter(col("event_date") < start)
    error = F.sum(F.abs(col("predicted_views") - col("actual_views"))).alias("error")
    backtest = (
        _compute_forecasts(training, start - days * DAY, days, HALF_LIVES)
        .groupBy("half_life")
        .agg(error)
    )
    best_result = backtest.orderBy("error", desc("half_life")).first()
    half_life = best_result.half_life if best_result else HALF_LIVES[-1]
    return _compute_forecasts(daily, start, days, [half_life]).drop("half_life")


def _compute_forecasts(
    daily: DataFrame, start: date, days: int, half_lives: Sequence[float]
) -> DataFrame:
    training = daily.filter(col("event_date") < start)
    views_by_date = training.groupBy("event_date").agg(F.sum("views").alias("views"))
    weekday_factor = lit(_compute_weekday_factors(views_by_date))[weekday("event_date")]
    half_life = explode(lit(list(half_lives)))
    weight = F.pow(0.5, datediff(lit(start), "event_date") / col("half_life"))

    # Missing dates after a video's first day count as 0 views. Their weights come from
    # views_by_date, so the per-video series need no gap filling.
    running_window = Window.partitionBy("half_life").orderBy(desc("event_date"))
    exposures = views_by_date.withColumn("half_life", half_life).select(
        "half_life",
        col("event_date").alias("first_day"),
        F.sum(weight * weekday_factor).over(running_window).alias("exposure"),
    )
    forecast_date = explode(sequence(lit(start), lit(start + (days - 1) * DAY)))
    mean = coalesce(try_divide("weighted", "exposure"), lit(0.0)) * weekday_factor
    # The median minimises absolute error and, for count data, is slightly below the mean.
    median = floor(mean + 1 / 3).cast("double")
    return (
        training.withColumn("half_life", half_life)
        .groupBy("video_id", "half_life")
        .agg(
            F.sum(weight * col("views")).alias("weighted"),
            F.min("event_date").alias("first_day"),
        )
        .join(exposures, ["half_life", "first_day"])
        .withColumn("event_date", forecast_date)
        .join(daily, ["video_id", "event_date"], "left")
        .select(
            "half_life",
            "video_id",
            "event_date",
            coalesce("views", lit(0)).alias("actual_views"),
            median.alias("predicted_views"),
        )
    )


def _compute_weekday_factors(views_by_date: DataFrame) -> list[float]:
    """Return each weekday's traffic relative to an average day, Monday first, defaulting to 1."""
    means = dict(views_by_date.groupBy(weekday("event_date")).avg("views").collect())
    overall_mean = sum(sorted(means.values())) / len(means) if means else 0.0
    return [
        means[day] / overall_mean if means.get(day) else 1.0
        for day in range(_DAYS_PER_WEEK)
    ]
