"""Traffic flow metrics on the graph of video-to-video transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from viewtally.analytics.sessions import get_views_with_previous_video
from viewtally.defaults import SESSION_GAP
from viewtally.plans.graphs import shorten_chains, solve_flow
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize


def compute_pagerank(
    events: DataFrame, damping: float = 0.85, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the PageRank ``score`` of every viewed video, using transitions as weighted edges.

    Dangling nodes (videos without outgoing transitions) distribute their score uniformly, as the random
    jump does. Both only scale the solution, so they are omitted from the system and the scores are normalised.
    """
    views_by_source = _count_views_by_source(events, gap)
    transitions = views_by_source.filter(col("from_video").isNotNull())
    outgoing_totals = transitions.groupBy("from_video").agg(
        F.sum("count").alias("moves_out")
    )
    edges = join_summary(transitions, outgoing_totals, "from_video").select(
        col("from_video").alias("source"),
        col("video_id").alias("target"),
        (damping * col("count") / col("moves_out")).alias("weight"),
    )
    node_values = solve_flow(
        views_by_source.select(col("video_id").alias("node")).distinct(), edges
    )
    score = col("value") / node_values.select(F.sum("value")).scalar()
    return node_values.select(col("node").alias("video_id"), score.alias("score"))


def compute_follow_on_views(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the expected views in a transition chain starting at each video, including the first view."""
    views_by_source = _count_views_by_source(events, gap)
    views = views_by_source.groupBy(col("video_id").alias("node")).agg(
        F.sum("count").alias("views")
    )
    edges = join_summary(
        views_by_source, views.withColumnRenamed("node", "from_video"), "from_video"
    ).select(
        col("video_id").alias("source"),
        col("from_video").alias("target"),
        (col("count") / col("views")).alias("weight"),
    )
    node_values = solve_flow(
        views.select("node"), shorten_chains(edges)
    ).withColumnRenamed("node", "source")
    # One more iteration on the original edges gives exactly 1 for videos without outgoing transitions.
    follow_on_views = (
        edges.join(node_values, "source")
        .groupBy(col("target").alias("node"))
        .agg(F.sum(col("weight") * col("value")).alias("onward"))
    )
    expected_views = (1 + coalesce("onward", lit(0.0))).alias("expected_views")
    return views.join(follow_on_views, "node", "left").select(
        col("node").alias("video_id"), "views", expected_views
    )


def _count_views_by_source(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count views per video and ``from_video``, which is null for views not reached by a transition."""
    return materialize(
        get_views_with_previous_video(events, gap)
        .groupBy("from_video", "video_id")
        .count()
    )
