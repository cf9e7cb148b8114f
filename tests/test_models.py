"""Tests that models outperform naive baselines on held-out data without leaking future data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, to_date, when

from tests.comparing import assert_same_rows
from tests.rows import at, make_event, make_input_df
from viewtally.functions.times import DAY, HOUR, SECOND, timestamp_lit
from viewtally.models import (
    communities,
    forecast,
    likes,
    segments,
    suspicion,
    watch_time,
)
from viewtally.operators.history import compute_daily_totals
from viewtally.queries.instants import FORECAST_START, MODEL_SPLIT
from viewtally.sources.inputs import read_input


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def is_after_split():
    return col("event_timestamp") >= timestamp_lit(MODEL_SPLIT)


@pytest.fixture(scope="module")
def events(spark, medium_dir):
    return read_input(spark, medium_dir, "raw_events")


@pytest.fixture(scope="module")
def views(events):
    return to_pandas(
        events.where("event_type = 'view'")
        .withColumn("later", is_after_split())
        .drop("metadata")
    )


def test_like_model_beats_base_rate_without_leakage(events):
    split_date = MODEL_SPLIT.date()
    predictions_df = likes.predict_likes(events, split_date)
    pdf = to_pandas(predictions_df)
    base_rate = to_pandas(
        likes.build_like_examples(events).where(col("event_date") < split_date)
    ).liked.mean()

    def log_loss(probability):
        return -np.log(np.where(pdf.liked, probability, 1 - probability)).mean()

    assert pdf.like_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(pdf.like_probability) < 0.98 * log_loss(base_rate)
    leak_free_df = likes.predict_likes(
        events.where(~is_after_split() | (col("event_type") == "view")), split_date
    )
    assert_same_rows(leak_free_df.drop("liked"), predictions_df.drop("liked"))


def test_watch_time_model_beats_median_without_leakage(events, views):
    predictions_df = watch_time.predict_watch_time(events, MODEL_SPLIT)
    held_out = views[views.later].merge(
        to_pandas(predictions_df), on=["video_id", "device_type"]
    )
    assert len(held_out) == views.later.sum()
    mae = (held_out.watch_time - held_out.predicted_watch_time).abs().mean()
    assert (
        mae
        < 0.85
        * (held_out.watch_time - views[~views.later].watch_time.median()).abs().mean()
    )

    perturbed_df = events.withColumn(
        "watch_time", col("watch_time") * when(is_after_split(), 3).otherwise(1)
    )
    assert_same_rows(
        watch_time.predict_watch_time(perturbed_df, MODEL_SPLIT), predictions_df
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    history_df = read_input(spark, medium_dir, "hourly_history")
    predictions_df = forecast.forecast_daily_views(history_df, FORECAST_START)
    previous_week_df = compute_daily_totals(history_df).withColumn(
        "event_date", date_add("event_date", 7)
    )
    pdf = to_pandas(
        predictions_df.join(
            previous_week_df, ["video_id", "event_date"], "left"
        ).fillna(0)
    )
    total_abs_error = (pdf.predicted_views - pdf.actual_views).abs().sum()
    assert total_abs_error < min(
        (pdf.views - pdf.actual_views).abs().sum(), pdf.actual_views.sum()
    )
    assert (pdf.groupby("video_id").size() == 7).all()

    train_df = history_df.where(to_date("hour_start") < FORECAST_START)
    leak_free_df = forecast.forecast_daily_views(train_df, FORECAST_START)
    assert_same_rows(
        leak_free_df.drop("actual_views"), predictions_df.drop("actual_views")
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(events):
    pdf = to_pandas(segments.segment_viewers(events))
    features = np.log1p(pdf[["views", "reactions", "mean_watch"]])
    centroids = features.groupby(pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert list(centroids.index) == list(range(8))
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9


def test_communities_recover_synthetic_topics_despite_crawler(spark):
    rng = random.Random(9)
    videos_by_topic = {topic: [f"{topic}-{i}" for i in range(15)] for topic in "abcd"}
    all_videos = [video for videos in videos_by_topic.values() for video in videos]
    videos_by_user = {
        f"{topic}-fan-{i}": [*rng.sample(videos, 8), rng.choice(all_videos)]
        for topic, videos in videos_by_topic.items()
        for i in range(50)
    }
    videos_by_user |= {"crawler": all_videos, "": ["anonymous-only"]}
    rows = [
        make_event(video, at("10:00"), user=user)
        for user, watched in videos_by_user.items()
        for video in watched
    ]
    pdf = to_pandas(
        communities.detect_audience_communities(
            make_input_df(spark, "raw_events", rows)
        )
    )
    videos_by_community = pdf.groupby("community_id").video_id.agg(frozenset)
    assert set(videos_by_community) == {
        frozenset(videos) for videos in videos_by_topic.values()
    }


def test_suspicion_scores_distinguish_synthetic_bots_from_users(spark, events):
    def make_user_events(user, event_type, videos, interval, **fields):
        return [
            make_event(v, MODEL_SPLIT + i * interval, event_type, user, **fields)
            for i, v in enumerate(videos)
        ]

    video_ids = [f"video-{i}" for i in range(300)]
    rows = make_user_events("crawler", "view", video_ids, 20 * SECOND, watch_time=1.0)
    rows += make_user_events("clicker", "like", video_ids[:1] * 40, 2 * HOUR)
    rows += make_user_events("hired", "like", video_ids[:12], DAY)
    rows += make_user_events("enthusiast", "view", video_ids, HOUR, watch_time=200.0)
    scores_df = suspicion.compute_suspicion_scores(
        events.unionByName(make_input_df(spark, "raw_events", rows))
    )
    scores_pdf = to_pandas(scores_df).set_index("user_id")

    assert scores_pdf.suspicious[["crawler", "clicker", "hired"]].all()
    assert scores_pdf.main_signal[["clicker", "hired"]].tolist() == [
        "repeats_likes",
        "likes_unseen_videos",
    ]
    assert not scores_pdf.suspicious["enthusiast"]
    assert scores_pdf.suspicious.mean() < 0.03


def test_fit_raises_when_not_converged(events):
    with pytest.raises(RuntimeError, match="no convergence"):
        segments.segment_viewers(events, max_passes=1)
    with pytest.raises(RuntimeError, match="no convergence"):
        likes.predict_likes(events, MODEL_SPLIT.date(), max_passes=1)
