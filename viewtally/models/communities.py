"""Detect communities of videos with shared viewers, for trending and reporting by topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from viewtally.analytics.audience import get_video_viewers
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize, materialize_with_stats


def detect_audience_communities(
    events: DataFrame,
    min_gain: float = 5e-4,
    min_merge_gain: float = 0.02,
    max_passes: int = 500,
) -> DataFrame:
    """Assign a community to every video viewed by an identified user.

    Maximises the modularity of the bipartite user-video graph using Barber's method (2007). Each
    video starts in its own community, then users and videos are alternately reassigned to the
    community where their edge count most exceeds the expected count. This is linear in the number
    of views, generates no video pairs, and determines the number of communities automatically.
    When a pass improves modularity by less than ``min_gain``, communities that split a single topic
    are merged; the search stops if none qualify. A merge must gain at least ``min_merge_gain`` of
    the pair's own edges, so the threshold is independent of catalogue size. Raises ``RuntimeError``
    if the search does not converge within ``max_passes``.

    ``community_id`` is the community's most viewed video, and ``loyalty`` is the fraction of a
    video's viewers who belong to its community.
    """
    links = materialize(get_video_viewers(events))
    link_count = max(links.count(), 1)
    video_nodes = _build_nodes(links, "video_id")
    for side, nodes in (
        ("video_id", video_nodes),
        ("user_id", _build_nodes(links, "user_id")),
    ):
        links = (
            links.join(nodes, side)
            .drop(side)
            .withColumnsRenamed({"number": side, "degree": f"{side}_degree"})
        )
    links = materialize(links)
    videos = video_nodes.select(
        col("number").alias("video_id"),
        "degree",
        xxhash64("video_id").alias("community"),
    )

    modularity = float("-inf")
    for _ in range(max_passes):
        users = materialize_with_stats(
            _best_communities(links, "user_id", videos, "video_id", link_count)
        )
        videos = materialize_with_stats(
            _best_communities(links, "video_id", users, "user_id", link_count)
        )
        prev_modularity = modularity
        modularity = (videos.agg(F.sum("gain")).first()[0] or 0.0) / link_count
        if modularity - prev_modularity < min_gain:
            merge_pairs = materialize_with_stats(
                _find_merge_pairs(links, users, videos, link_count, min_merge_gain)
            )
            if merge_pairs.isEmpty():
                break
            videos = videos.join(merge_pairs, "community", "left")
            videos = videos.withColumn(
                "community", coalesce("partner", "community")
            ).drop("partner")
    else:
        raise RuntimeError(f"no convergence within {max_passes} passes")

    videos = videos.withColumnRenamed("video_id", "number").join(
        video_nodes.drop("degree"), "number"
    )
    communities = videos.groupBy("community").agg(
        min_by("video_id", struct(-col("degree"), "video_id")).alias("community_id"),
        count("*").alias("community_size"),
    )
    return videos.join(communities, "community").select(
        "video_id",
        "community_id",
        "community_size",
        col("degree").alias("viewers"),
        (col("inside") / col("degree")).alias("loyalty"),
    )


def _build_nodes(links: DataFrame, side: str) -> DataFrame:
    """Return each ``side`` node with its ``degree`` and a cheaper-to-shuffle surrogate key, ``number``."""
    degrees = links.groupBy(side).agg(count("*").alias("degree"))
    return materialize_with_stats(
        degrees.withColumn("number", monotonically_increasing_id())
    )


def _best_communities(
    links: DataFrame, side: str, others: DataFrame, other_side: str, link_count: int
) -> DataFrame:
    """Select the highest-gain community for each ``side`` node, given the other side's assignments."""
    volumes = others.groupBy("community").agg(
        (F.sum("degree") / link_count).alias("volume")
    )
    gain = (col("inside") - col("degree") * col("volume")).alias("gain")
    candidates = (
        join_summary(links, others.select(other_side, "community"), other_side)
        .groupBy(side, col(f"{side}_degree").alias("degree"), "community")
        .agg(count("*").alias("inside"))
    )
    return (
        join_summary(candidates, volumes, "community")
        .groupBy(side, "degree")
        .agg(F.max(struct(gain, "community", "inside")).alias("best"))
        .select(side, "degree", "best.*")
    )


def _find_merge_pairs(
    links: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    link_count: int,
    min_gain: float,
) -> DataFrame:
    """Return mutual best (``community``, ``partner``) pairs whose relative merge gain meets ``min_gain``."""
    volumes = (
        users.select(
            "community", col("degree").alias("of_users"), lit(0).alias("of_videos")
        )
        .union(videos.select("community", lit(0), "degree"))
        .groupBy("community")
        .agg(*[F.sum(name) / link_count for name in ("of_users", "of_videos")])
    )
    expected = col("users") * col("partner_videos") + col("partner_users") * col(
        "videos"
    )
    candidates = (
        links.join(users.select("user_id", col("community").alias("one")), "user_id")
        .join(videos.select("video_id", col("community").alias("other")), "video_id")
        .filter("one <> other")
        .groupBy(
            least("one", "other").alias("community"),
            greatest("one", "other").alias("partner"),
        )
        .count()
        .join(volumes.toDF("community", "users", "videos"), "community")
        .join(volumes.toDF("partner", "partner_users", "partner_videos"), "partner")
        .withColumn("gain", col("count") / link_count - expected)
        .filter(col("gain") >= min_gain * (col("videos") + col("partner_videos")))
        .filter("videos > 0 AND partner_videos > 0")
    )
    best_matches = (
        candidates.withColumn("chooser", explode(array("community", "partner")))
        .groupBy("chooser")
        .agg(F.max(struct("gain", "community", "partner")).alias("best"))
    )
    return (
        best_matches.groupBy("best.community", "best.partner")
        .count()
        .filter("count = 2")
        .drop("count")
    )
