"""Predict the probability that a viewer likes the video they are watching."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    tanh,
    when,
)

from viewtally.functions.events import is_identified, is_like, is_view, log_watch_time
from viewtally.functions.times import event_date
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize

# Smoothing strength: a user's or video's like rate outweighs the base rate after this many examples.
_PRIOR_EXAMPLES = 12
_MIN_PROBABILITY = 1e-4


def build_like_examples(events: DataFrame) -> DataFrame:
    """Return viewing features and a ``liked`` label for each user, video and day with a view."""
    return (
        events.filter(is_identified())
        .groupBy("user_id", "video_id", event_date())
        .agg(
            bool_or(is_like()).alias("liked"),
            count_if(is_view()).alias("plays"),
            F.max(when(is_view(), log_watch_time())).alias("log_watch"),
        )
        .filter(col("plays") > 0)
    )


def predict_likes(events: DataFrame, split: date, max_passes: int = 500) -> DataFrame:
    """Train on examples before ``split`` and predict ``like_probability`` for those on or after it.

    Fits a logistic regression on historical user and video like rates, play count, and watch time,
    both absolute and relative to the video's average. Raises ``RuntimeError`` if the fit does not
    converge within ``max_passes``.
    """
    examples = materialize(build_like_examples(events))
    training = examples.filter(col("event_date") < split)
    n_examples, n_liked = training.select(count("*"), count_if("liked")).first()
    base_rate = (n_liked + 1) / (n_examples + 2)

    def aggregate_history(entity: str) -> DataFrame:
        summary = struct(
            count("*").alias("examples"),
            count_if("liked").alias("liked"),
            avg("log_watch").alias("log_watch"),
        )
        return training.groupBy(f"{entity}_id").agg(summary.alias(entity))

    def join_history(df: DataFrame) -> DataFrame:
        df = join_summary(df, aggregate_history("user"), "user_id", "left")
        return join_summary(df, aggregate_history("video"), "video_id", "left")

    probability = lit(base_rate)
    if 0 < n_liked < n_examples:
        labelled = join_history(training).select(
            array_to_vector(array(*_build_features(base_rate, in_training=True))).alias(
                "features"
            ),
            col("liked").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-4, maxIter=max_passes + 1).fit(
            materialize(labelled)
        )
        if model.summary.totalIterations > max_passes:
            raise RuntimeError(f"no convergence within {max_passes} passes")
        terms = zip(
            model.coefficients.toArray().tolist(),
            _build_features(base_rate, in_training=False),
        )
        log_odds = sum(
            (weight * feature for weight, feature in terms), lit(model.intercept)
        )
        probability = 1 / (1 + exp(-log_odds))

    clipped_probability = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return join_history(examples.filter(col("event_date") >= split)).select(
        "user_id",
        "video_id",
        "event_date",
        "liked",
        clipped_probability.alias("like_probability"),
    )


def _build_features(base_rate: float, in_training: bool) -> list[Column]:
    def like_log_odds(entity: str) -> Column:
        n_examples, n_liked = (
            coalesce(f"{entity}.{name}", lit(0)) for name in ("examples", "liked")
        )
        if in_training:
            # Exclude the example's own label from the rates to prevent target leakage.
            n_examples = n_examples - 1
            n_liked = n_liked - col("liked").cast("int")
        prior_likes = _PRIOR_EXAMPLES * base_rate
        return log(
            (n_liked + prior_likes)
            / (n_examples - n_liked + _PRIOR_EXAMPLES - prior_likes)
        )

    log_watch = col("log_watch")
    return [
        like_log_odds("user"),
        like_log_odds("video"),
        log("plays"),
        log_watch.isNull().cast("double"),
        coalesce(log_watch, lit(0.0)),
        coalesce(tanh(log_watch - col("video.log_watch")), lit(0.0)),
    ]
