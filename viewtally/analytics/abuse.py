"""Detection of automated likes, which inflate engagement rates and distort trending rankings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
)

from viewtally.defaults import WINDOW_SIZE
from viewtally.functions.events import is_identified, is_like
from viewtally.functions.times import MINUTE, floor_to
from viewtally.plans.graphs import connected_components
from viewtally.plans.intervals import compute_peak_overlap
from viewtally.plans.joins import join_summary
from viewtally.plans.overlap import (
    compute_fingerprints,
    symmetrize_pairs,
    find_overlapping_pairs,
)
from viewtally.plans.ranking import numbered
from viewtally.plans.reuse import materialize


def like_bursts(
    events: DataFrame, min_likes: int = 10, within: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Find users who like one video at least ``min_likes`` times in a sliding window of length ``within``.

    ``like_share`` is the user's fraction of all likes on that video, including anonymous likes.
    """
    group_keys = ["user_id", "video_id"]
    event_time = col("event_timestamp")
    likes = events.filter(is_like())
    counts_by_timestamp = (
        likes.filter(is_identified()).groupBy(*group_keys, event_time).count()
    )
    totals = counts_by_timestamp.groupBy(*group_keys).agg(F.sum("count").alias("likes"))
    candidates = totals.filter(col("likes") >= min_likes)
    candidate_counts = materialize(
        join_summary(counts_by_timestamp, candidates, group_keys, "left_semi")
    )
    # Treat each like as an interval of length `within`, so peak overlap is the maximum sliding window count.
    peaks = compute_peak_overlap(
        candidate_counts,
        group_keys,
        event_time,
        event_time + within,
        copies=col("count"),
    )
    return (
        peaks.filter(col("peak") >= min_likes)
        .join(likes.groupBy("video_id").count(), "video_id")
        .select(
            *group_keys,
            col("peak").alias("peak_likes"),
            "peak_at",
            col("intervals").alias("total_likes"),
            (col("intervals") / col("count")).alias("like_share"),
        )
    )


def like_rings(events: DataFrame, min_videos: int = 3) -> DataFrame:
    """Find groups of accounts that like the same videos in the same one-minute buckets.

    Two users share an edge if their likes coincide on at least ``min_videos`` videos. A ring is a
    connected component, identified by its lowest user id. Accounts run by one script have identical
    likes and are collapsed into one vertex (``team``), so even a large bot farm generates no internal
    pairs. Edges between teams are aggregated on the fly, and only enough to preserve connectivity
    are materialized.
    """
    video_minute = struct(
        "video_id", floor_to("event_timestamp", MINUTE).alias("minute")
    )
    likes = (
        events.filter(is_like() & is_identified())
        .select(col("user_id").alias("owner"), video_minute.alias("token"))
        .distinct()
    )
    cooccurring_likes = join_summary(
        likes, likes.groupBy("token").count().filter("count > 1"), "token", "left_semi"
    )
    video_counts = cooccurring_likes.groupBy("owner").agg(
        count_distinct("token.video_id").alias("videos")
    )
    candidate_likes = materialize(
        join_summary(
            cooccurring_likes,
            video_counts.filter(col("videos") >= min_videos),
            "owner",
            "left_semi",
        )
    )

    user_fingerprints = materialize(compute_fingerprints(candidate_likes))
    teams = user_fingerprints.groupBy("fingerprint").agg(
        F.min("owner").alias("owner"), count("*").alias("size")
    )
    teams = numbered(teams, "fingerprint").withColumnRenamed("number", "team")
    team_likes = candidate_likes.join(teams, "owner")
    team_tokens = team_likes.select(struct("team", "size").alias("owner"), "token")
    # A team's hub is the lowest id among itself and its neighbors. Ids are pseudorandom, so dense rings have few hubs.
    team_hubs = materialize(
        symmetrize_pairs(
            find_overlapping_pairs(team_tokens, min_videos, unit="token.video_id")
        )
        .groupBy("a.team")
        .agg(
            F.sum("b.size").alias("outside_links"),
            F.min(least("a.team", "b.team")).alias("hub"),
        )
    )
    spanning_edges = team_hubs.selectExpr("team AS a", "hub AS b").union(
        _find_hub_edges(team_likes, team_hubs, min_videos)
    )
    team_rings = (
        teams.join(
            connected_components(spanning_edges).toDF("team", "ring"), "team", "left"
        )
        .join(team_hubs, "team", "left")
        .withColumn("ring", coalesce("ring", "team"))
        .withColumn("links", col("size") - 1 + coalesce("outside_links", lit(0)))
        .filter("links > 0")
    )
    rings = team_rings.groupBy("ring").agg(
        F.min("owner").alias("ring_id"), F.sum("size").alias("ring_size")
    )
    members = user_fingerprints.join(
        join_summary(team_rings.drop("owner"), rings, "ring"), "fingerprint"
    )
    return members.select(
        col("owner").alias("user_id"), "ring_id", "ring_size", "links"
    )


def _find_hub_edges(
    likes: DataFrame, team_hubs: DataFrame, min_videos: int
) -> DataFrame:
    """Return the hub pair (``a``, ``b``) for every edge between teams with different hubs.

    Such edges can only come from (video, minute) tokens shared by multiple hubs, so other tokens are filtered out.
    """
    likes = join_summary(likes, team_hubs, "team")
    multi_hub_tokens = (
        likes.groupBy("token")
        .agg((F.min("hub") != F.max("hub")).alias("is_mixed"))
        .filter("is_mixed")
    )
    owner = struct("hub", "team").alias("owner")
    team_tokens = materialize(
        join_summary(likes, multi_hub_tokens, "token", "left_semi").select(
            owner, "token"
        )
    )
    if team_tokens.isEmpty():
        return team_tokens.selectExpr("owner.hub AS a", "owner.hub AS b")
    edges = find_overlapping_pairs(team_tokens, min_videos, unit="token.video_id")
    return edges.filter("a.hub <> b.hub").selectExpr("a.hub AS a", "b.hub AS b")
