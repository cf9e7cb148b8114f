"""Audience similarity between videos. All counts are exact and include every viewer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from viewtally.analytics.audience import get_video_viewers
from viewtally.functions.events import total
from viewtally.plans.joins import join_summary
from viewtally.plans.overlap import (
    compute_fingerprints,
    symmetrize_pairs,
    find_overlapping_pairs,
    find_similar_pairs,
)
from viewtally.plans.ranking import numbered, top_per_group
from viewtally.plans.reuse import materialize
from viewtally.plans.sizing import task_count

# Users who viewed more videos than this are "heavy": their videos are never expanded into all pairs.
HEAVY_USER_VIDEOS = 300
MIN_SHARED_VIEWERS = 2

_PAIR_COLUMNS = ["video_id", "viewers", "other_video_id", "other_viewers"]
# Target number of candidate pairs to aggregate per task.
_PAIRS_PER_TASK = 1_000_000


def find_similar_audiences(
    events: DataFrame,
    threshold: float = 0.3,
    min_viewers: int = 10,
    heavy_user_videos: int | None = HEAVY_USER_VIDEOS,
) -> DataFrame:
    """Find pairs of videos with at least ``min_viewers`` whose audiences meet a Jaccard ``threshold``.

    Pairs that share only heavy users are found with MinHash, which has a false negative rate of up to 1%.
    With ``heavy_user_videos=None`` no pairs are missed, at the cost of generating all pairs for heavy users.
    """
    pairs = find_similar_pairs(
        get_video_viewers(events).toDF("owner", "token"),
        threshold,
        min_viewers,
        heavy_user_videos,
    )
    return pairs.toDF("video_a", "video_b", "shared_viewers", "similarity")


def co_viewed_videos(
    events: DataFrame, limit: int = 10, heavy_user_videos: int = HEAVY_USER_VIDEOS
) -> DataFrame:
    """Return the top ``limit`` videos for each video, ranked by Jaccard similarity of their audiences.

    A pair needs at least two shared viewers. Candidate pairs are generated from regular users, at a
    bounded cost per view. A crawler that viewed the whole catalogue would generate every possible
    pair, so heavy users are only added to the counts of existing candidates, using bitmaps. Pairs
    that share only heavy users are searched separately and pruned early unless they could enter a
    video's top ``limit``. ``heavy_user_videos`` shifts work between the two paths and never changes
    the result.
    """
    video_viewers = materialize(get_video_viewers(events))
    activity = video_viewers.groupBy("user_id").agg(count("*").alias("activity"))
    video_viewers = join_summary(video_viewers, activity, "user_id").withColumn(
        "is_heavy", col("activity") > heavy_user_videos
    )
    video_stats = materialize(
        video_viewers.groupBy("video_id").agg(
            count("*").alias("viewers"),
            count_if("is_heavy").alias("heavy_viewers"),
            # Videos whose masks have no bit in common share no heavy viewer.
            expr(
                "bit_or(if(is_heavy, shiftleft(1L, pmod(hash(user_id), 64)), 0L)) AS mask"
            ),
            expr("sum(if(is_heavy, 0, activity - 1)) AS meetings"),
        )
    )
    heavy_viewers = materialize(
        video_viewers.filter("is_heavy").select("video_id", "user_id", "activity")
    )
    bitmaps = materialize(_build_viewer_bitmaps(heavy_viewers))
    crawled_videos = video_stats.filter(col("heavy_viewers") >= MIN_SHARED_VIEWERS)
    has_crawled_videos = not crawled_videos.isEmpty()

    candidates = _find_co_viewed_partners(
        join_summary(video_viewers.filter("NOT is_heavy"), video_stats, "video_id")
    )
    if has_crawled_videos:
        candidates = candidates.union(
            _find_bitmap_neighbours(crawled_videos, bitmaps, 2 * limit)
        )
    num_partitions = task_count(
        events.sparkSession,
        video_stats.agg(total("meetings")).first()[0] // 2,
        _PAIRS_PER_TASK,
    )
    top_pairs = _select_most_similar(
        _symmetrize_pairs(_shared_viewers(candidates, bitmaps, num_partitions)), limit
    )
    if has_crawled_videos:
        top_pairs = materialize(top_pairs)
        thresholds = top_pairs.filter(col("rank") == limit).select(
            "video_id", col("similarity").alias("bar")
        )
        crawled_videos = crawled_videos.join(thresholds, "video_id", "left").fillna(
            0.0, "bar"
        )
        heavy_pairs = _find_heavy_only_pairs(
            crawled_videos, heavy_viewers.drop("activity"), limit
        )
        # Heavy-only counts exclude regular viewers, so if a pair has both counts, the higher one is correct.
        merged = heavy_pairs.unionByName(
            top_pairs.select(*heavy_pairs.columns)
        ).groupBy(*_PAIR_COLUMNS)
        top_pairs = _select_most_similar(
            merged.agg(F.max("shared_viewers").alias("shared_viewers")), limit
        )
    return top_pairs.select(
        "video_id", "rank", "other_video_id", "shared_viewers", "similarity"
    )


def _select_most_similar(pairs: DataFrame, limit: int) -> DataFrame:
    shared_viewers = col("shared_viewers")
    scored = pairs.filter(shared_viewers >= MIN_SHARED_VIEWERS).withColumn(
        "similarity",
        shared_viewers / (col("viewers") + col("other_viewers") - shared_viewers),
    )
    return top_per_group(
        scored, ["video_id"], [desc("similarity"), "other_video_id"], limit
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_columns = [
        col(old).alias(new)
        for old, new in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    ]
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), struct(*swapped_columns))),
        "shared_viewers",
    )


def _build_viewer_bitmaps(heavy_viewers: DataFrame) -> DataFrame:
    """Encode each video's heavy viewers as a bitmap (``bits``), 64 users per ``word``, most active first."""
    indexed_users = numbered(
        heavy_viewers.select("user_id", "activity").distinct(),
        desc("activity"),
        "user_id",
    )
    return (
        join_summary(heavy_viewers, indexed_users.drop("activity"), "user_id")
        .groupBy("video_id", shiftright("number", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
    )


def _video_sort_key() -> Column:
    """Return a key that sorts by ascending viewer count. Pairs are partitioned by their first video to limit skew."""
    return struct("viewers", "video_id", "mask")


def _find_co_viewed_partners(regular_viewers: DataFrame) -> DataFrame:
    """For each regular user and video ``a``, list their videos sorting after it as ``partners``, with ``votes`` = 1."""
    return (
        regular_viewers.groupBy("user_id")
        .agg(sort_array(collect_list(_video_sort_key())).alias("seen"))
        .select("seen", posexplode("seen").alias("place", "a"))
        .filter("place + 1 < size(seen)")
        .selectExpr("a", "slice(seen, place + 2, size(seen)) AS partners", "1 AS votes")
    )


def _find_bitmap_neighbours(
    crawled_videos: DataFrame, bitmaps: DataFrame, reach: int
) -> DataFrame:
    """Pair each crawled video with the next ``reach`` videos in bitmap order, with ``votes`` = 0.

    These likely matches seed the top-k lists, which raises the pruning threshold for all other pairs.
    """
    leading_words = bitmaps.groupBy("video_id").agg(
        F.min(struct("word", "bits")).alias("leading")
    )
    indexed_videos = numbered(
        crawled_videos.join(leading_words, "video_id"), "leading", "viewers", "video_id"
    )
    neighbour_index = explode(sequence(col("number") + 1, col("number") + reach)).alias(
        "number"
    )
    return (
        indexed_videos.select(_video_sort_key().alias("x"), neighbour_index)
        .join(indexed_videos.select(_video_sort_key().alias("y"), "number"), "number")
        .selectExpr(
            "least(x, y) AS a", "array(greatest(x, y)) AS partners", "0 AS votes"
        )
    )


def _shared_viewers(proposals: DataFrame, bitmaps: DataFrame, tasks: int) -> DataFrame:
    """Count the ``shared_viewers``, both regular and heavy, of each candidate pair in one direction.

    Partners are shuffled as arrays and exploded into pairs only in the task that aggregates them.
    """
    partner_arrays = {
        f"other_{name}": col(f"partners.{name}")
        for name in ("video_id", "viewers", "mask")
    }
    pairs = (
        proposals.withColumns(partner_arrays)
        .select("a.*", "votes", *partner_arrays)
        .repartition(tasks, "video_id")
        .select(
            "video_id", "viewers", "mask", "votes", inline(arrays_zip(*partner_arrays))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("votes").alias("votes"),
            expr("bool_or((mask & other_mask) != 0) AS may_share_heavy"),
        )
        .filter((col("votes") >= MIN_SHARED_VIEWERS) | col("may_share_heavy"))
    )
    return (
        pairs.join(bitmaps, "video_id", "left")
        .join(
            bitmaps.toDF("other_video_id", "word", "other_bits"),
            ["other_video_id", "word"],
            "left",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr(
                "max(votes) + coalesce(sum(bit_count(bits & other_bits)), 0) AS shared_viewers"
            )
        )
    )


def _find_heavy_only_pairs(
    crawled_videos: DataFrame, heavy_viewers: DataFrame, limit: int
) -> DataFrame:
    """Find pairs that could meet a video's threshold (``bar``) and enter its top ``limit`` on heavy viewers alone.

    Videos with the same heavy viewers form an equivalence class. Among partners with the same number
    of shared viewers, the smallest audiences are the most similar, so only the smallest ``limit``
    are needed, plus one in case the video itself is among them.
    """
    members = heavy_viewers.join(crawled_videos, "video_id", "left_semi").toDF(
        "owner", "token"
    )
    video_classes = compute_fingerprints(members).toDF("video_id", "class")
    classified_videos = materialize(crawled_videos.join(video_classes, "video_id"))
    smallest_per_class = top_per_group(
        classified_videos, ["class"], ["viewers", "video_id"], limit + 1
    )
    class_pairs = _find_candidate_class_pairs(classified_videos, heavy_viewers)
    partners = smallest_per_class.select("class", "video_id", "viewers").toDF(
        "other_class", "other_video_id", "other_viewers"
    )
    class_candidates = top_per_group(
        class_pairs.join(partners, "other_class"),
        ["class", "shared_viewers"],
        ["other_viewers", "other_video_id"],
        limit + 1,
    )
    candidate_pairs = classified_videos.join(class_candidates, "class").filter(
        "video_id <> other_video_id"
    )
    return candidate_pairs.select(*_PAIR_COLUMNS, "shared_viewers")


def _find_candidate_class_pairs(
    classified_videos: DataFrame, heavy_viewers: DataFrame
) -> DataFrame:
    """Pair each class with itself and with every other class that may contain a match for one of its videos.

    Two audiences meet a Jaccard threshold ``t`` if their overlap is at least ``t / (1 + t)`` of their
    summed sizes. Each class uses its videos' lowest required overlap and smallest audience as lower bounds.
    """
    # The tolerance keeps pairs that tie with the threshold, regardless of floating-point rounding.
    min_overlap_ratio = col("bar") / (1 + col("bar")) * (1 - 1e-9)
    class_bounds = classified_videos.groupBy("class", "heavy_viewers").agg(
        F.min("video_id").alias("video_id"),
        F.min("viewers").alias("viewers"),
        F.min(min_overlap_ratio).alias("share"),
        F.min(min_overlap_ratio * col("viewers")).alias("own_part"),
    )
    owner = struct("class", "viewers", "share", "own_part").alias("owner")
    members = class_bounds.join(heavy_viewers, "video_id").select(
        owner, col("user_id").alias("token")
    )
    return (
        symmetrize_pairs(find_overlapping_pairs(members, MIN_SHARED_VIEWERS))
        .filter("shared >= a.own_part + a.share * b.viewers")
        .select("a.class", "b.class", "shared")
        .union(class_bounds.select("class", "class", "heavy_viewers"))
        .toDF("class", "other_class", "shared_viewers")
    )
