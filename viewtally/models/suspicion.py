"""Score users for bot-like activity so crawlers and paid likes can be excluded from metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from viewtally.functions.events import is_identified, is_like, is_view
from viewtally.functions.times import hour_start
from viewtally.plans.reuse import materialize

SHORT_VIEW_SECONDS = 3.0

# Behaviours that are rare in human users, mapped to the (numerator, denominator) columns of their rates.
_RATE_SIGNALS = {
    "skims_videos": ("skimmed_views", "views"),
    "likes_unseen_videos": ("unseen_liked_videos", "liked_videos"),
    "repeats_likes": ("surplus_likes", "likes"),
}
# A user's actions are not independent. This correlation caps the effective sample size, so high
# activity alone does not make a user suspicious.
_CORRELATION = 0.05


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate the activity counts used to score each identified user."""
    identified_events = events.filter(is_identified())
    views, likes = col("views"), col("likes")
    user_counts = (
        identified_events.groupBy("user_id", "video_id")
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_view() & (col("watch_time") < SHORT_VIEW_SECONDS)).alias(
                "skimmed"
            ),
            count_if(is_like()).alias("likes"),
        )
        .groupBy("user_id")
        .agg(
            F.sum(views).alias("views"),
            F.sum("skimmed").alias("skimmed_views"),
            F.sum(likes).alias("likes"),
            F.sum(greatest(likes - greatest(views, lit(1)), lit(0))).alias(
                "surplus_likes"
            ),
            count_if(likes > 0).alias("liked_videos"),
            count_if((likes > 0) & (views == 0)).alias("unseen_liked_videos"),
        )
    )
    hourly_counts = identified_events.groupBy("user_id", hour_start()).count()
    return user_counts.join(
        hourly_counts.groupBy("user_id").agg(F.max("count").alias("busiest_hour")),
        "user_id",
    )


def compute_suspicion_scores(events: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return each identified user's activity with a ``score``, ``main_signal`` and ``suspicious`` flag.

    The baseline weights all users equally, so a high-volume bot cannot skew it. Each signal is a
    log-likelihood ratio against that baseline, and the score is their sum. The probability of a
    human user reaching a score of s is very roughly exp(-s).
    """
    users = materialize(aggregate_user_activity(events))
    log_peak_rate = log("busiest_hour")
    baseline = users.select(
        *[
            avg(try_divide(*cols)).alias(signal)
            for signal, cols in _RATE_SIGNALS.items()
        ],
        avg(log_peak_rate).alias("pace_mean"),
        stddev_pop(log_peak_rate).alias("pace_spread"),
    ).first()

    signals = {
        name: _log_likelihood_ratio(*cols, baseline[name] or 0.0)
        for name, cols in _RATE_SIGNALS.items()
    }
    z_score = (log_peak_rate - (baseline.pace_mean or 0.0)) / (
        baseline.pace_spread or 1.0
    )
    signals["acts_too_fast"] = greatest(z_score, lit(0.0)) ** 2 / 2

    top_signal = greatest(
        *[
            struct(s.alias("strength"), lit(name).alias("name"))
            for name, s in signals.items()
        ]
    )
    return users.withColumns(
        {
            "score": sum(signals.values()),
            "main_signal": when(top_signal["strength"] > 0, top_signal["name"]),
        }
    ).withColumn("suspicious", col("score") > threshold)


def _log_likelihood_ratio(
    occurrences_col: str, trials_col: str, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio if the rate exceeds the baseline, otherwise 0."""
    baseline_rate = min(max(baseline_rate, 1e-4), 1 - 1e-4)
    rate = try_divide(occurrences_col, trials_col)
    trials = col(trials_col)
    complement_term = coalesce(
        (1 - rate) * log((1 - rate) / (1 - baseline_rate)), lit(0.0)
    )
    kl_divergence = rate * log(rate / baseline_rate) + complement_term
    effective_trials = trials / (1 + (trials - 1) * _CORRELATION)
    return when(rate > baseline_rate, effective_trials * kl_divergence).otherwise(0.0)
