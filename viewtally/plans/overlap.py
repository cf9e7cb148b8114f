"""Set overlap and similarity joins that avoid generating every pair with a common element.

The input is always a table of distinct memberships: an ``owner`` (e.g. a video) and a ``token``
(e.g. one of its viewers). The plans use prefix filtering (Chaudhuri, Ganti and
Kaushik 2006; Bayardo, Ma and Srikant 2007): with tokens sorted by ascending frequency, two sets
that share n tokens must match before the last n - 1 of either. Rare tokens generate the candidate
pairs. Frequent tokens, which would produce most pairs, are only used to verify those candidates.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.plans.joins import join_summary
from viewtally.plans.ranking import top_per_group
from viewtally.plans.reuse import materialize

# Tokens that are still frequent after filtering are salted into tiles of about this many owners.
_TILE_SIZE = 500
# MinHash values per LSH band, and the false negative rate for a pair exactly at the threshold.
_BAND_ROWS, _BAND_MISSES = 3, 0.01


def compute_fingerprints(members_df: DataFrame) -> DataFrame:
    """Compute a 128-bit ``fingerprint`` of each owner's token set without collecting the set."""
    hash_halves = [
        bit_xor(xxhash64(lit(seed), "token")).alias(f"half{seed}") for seed in (1, 2)
    ]
    return members_df.groupBy("owner").agg(struct(*hash_halves).alias("fingerprint"))


def find_overlapping_pairs(
    members_df: DataFrame, min_overlap: int, unit: str = "token", small_set: int = 128
) -> DataFrame:
    """Return owner pairs ``a < b`` with at least ``min_overlap`` common units, and their ``shared`` count.

    ``unit`` is the column to count: the token itself, or one of its fields such as ``token.video_id``.
    Two owners have a unit in common if they share any of its tokens.

    Sets of up to ``small_set`` tokens are carried through the join as arrays, so their overlap is
    computed in the join stage. A caller can filter or aggregate these pairs without storing or
    shuffling them; the owner may be a struct of all the columns needed for that. Larger sets stay
    as one row per token, with the same result.
    """
    members_df = materialize(
        _with_token_frequency(members_df)
        .filter("crowd > 1")
        .withColumn("unit", col(unit))
    )
    weights_df = members_df.groupBy("unit").agg(F.max("crowd").alias("weight"))
    units_df = join_summary(
        members_df.select("owner", "unit").distinct(), weights_df, "unit"
    )
    top_units_df = top_per_group(
        units_df, ["owner"], [desc("weight"), "unit"], min_overlap - 1
    )
    sizes_df = members_df.groupBy("owner").agg(count("*").alias("size"))
    ranked_df = join_summary(
        members_df.join(top_units_df, ["owner", "unit"], "left"), sizes_df, "owner"
    )
    members_df = materialize(
        ranked_df.select(
            *members_df.columns, "size", col("rank").isNull().alias("in_prefix")
        )
    )

    is_small = col("size") <= small_set
    pairs_df = _count_small_set_overlaps(
        members_df.filter(is_small), by_token=unit == "token"
    )
    if not members_df.filter(~is_small).isEmpty():
        pairs_df = pairs_df.union(_count_large_set_overlaps(members_df, ~is_small))
    return pairs_df.filter(col("shared") >= min_overlap)


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return each row of :func:`find_overlapping_pairs` plus a copy with ``a`` and ``b`` swapped."""
    swapped = struct(col("b").alias("a"), col("a").alias("b"))
    return pairs_df.select(inline(array(struct("a", "b"), swapped)), "shared")


def _count_small_set_overlaps(members_df: DataFrame, by_token: bool) -> DataFrame:
    """Count shared units per pair, deduplicating pairs by keeping only their first prefix match."""
    token_hash = xxhash64("token").alias("code")
    sets_df = members_df.groupBy("owner").agg(
        collect_list(struct(token_hash, xxhash64("unit").alias("unit"))).alias("whole"),
        sort_array(
            collect_list(when(col("in_prefix"), struct("crowd", "token", token_hash)))
        ).alias("prefix"),
    )
    array_cols = [
        F.slice("prefix.code", 1, col("place")).alias("earlier"),
        col("whole.code").alias("codes"),
    ]
    overlap = array_intersect("x.codes", "y.codes")
    if not by_token:
        array_cols.append(col("whole.unit").alias("units"))
        overlap = array_distinct(
            transform(
                overlap,
                lambda code: element_at(
                    "x.units", array_position("x.codes", code).cast("int")
                ),
            )
        )
    prefixes_df = sets_df.select("*", posexplode("prefix").alias("place", "at")).select(
        "owner", "at.token", "at.crowd", struct("owner", *array_cols).alias("side")
    )
    first_matches_df = _join_on_token(prefixes_df, prefixes_df).filter(
        ~arrays_overlap("x.earlier", "y.earlier")
    )
    return first_matches_df.select(
        "x.owner", "y.owner", size(overlap).cast("long")
    ).toDF("a", "b", "shared")


def _count_large_set_overlaps(members_df: DataFrame, is_large: Column) -> DataFrame:
    """Count shared units for pairs that include a large set, probing from the smaller set."""
    prefixes_df = members_df.filter("in_prefix").withColumn(
        "side", struct("size", "owner")
    )
    candidates_df = (
        _join_on_token(prefixes_df, prefixes_df.filter(is_large))
        .select("x.owner", "y.owner")
        .toDF("probe", "other")
    )
    return (
        _find_common_tokens(candidates_df.distinct(), members_df)
        .groupBy(
            least("probe", "other").alias("a"), greatest("probe", "other").alias("b")
        )
        .agg(count_distinct("unit").alias("shared"))
    )


def find_similar_pairs(
    members_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    max_crowd: int | None = None,
) -> DataFrame:
    """Return the pairs of sets ``a < b`` with a Jaccard ``similarity`` of at least ``threshold``.

    If ``max_crowd`` is set, tokens that occur in more sets than that do not generate candidates.
    Sets that share only such tokens are matched by MinHash LSH instead, with a false negative rate
    of 1% at the threshold and less above it. All other pairs and all counts remain exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1: {threshold}"
        )
    # Use integer arithmetic so that pairs exactly at the threshold are not lost to rounding.
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (numerator + denominator)
            >= (col("x.size") + col("y.size")) * numerator
        )

    members_df = materialize(_with_token_frequency(members_df))
    # In a qualifying pair, the overlap is a larger fraction of the smaller set, so its prefix is shorter.
    overlap_ratios = {
        "as_smaller": (2 * numerator, numerator + denominator),
        "as_larger": (numerator, denominator),
    }
    cutoffs_df = _compute_prefix_cutoffs(members_df, overlap_ratios, max_crowd).filter(
        col("size") >= min_size
    )
    enriched_df = materialize(
        join_summary(members_df.filter("crowd > 1"), cutoffs_df, "owner")
    )

    def build_side(role: str) -> Column:
        return struct("size", "owner", f"{role}.cut", f"{role}.suffix")

    prefix_dfs = [
        enriched_df.filter(f"crowd <= {role}.cut").withColumn("side", build_side(role))
        for role in overlap_ratios
    ]
    matches_df = _join_on_token(*prefix_dfs).withColumn("shared", lit(1))
    truncated_df = enriched_df.filter("as_larger.is_shortened")
    if max_crowd is not None and not truncated_df.isEmpty():
        summaries_df = truncated_df.select("owner", "size", *overlap_ratios).distinct()
        bands_df = _minhash_bands(
            join_summary(members_df, summaries_df, "owner", "left_semi"), threshold
        )
        bands_df = materialize(
            _with_token_frequency(bands_df)
            .filter("crowd > 1")
            .join(summaries_df, "owner")
        )
        lsh_dfs = [
            bands_df.filter(f"{role}.is_shortened").withColumn("side", build_side(role))
            for role in overlap_ratios
        ]
        matches_df = matches_df.union(
            _join_on_token(*lsh_dfs).withColumn("shared", lit(0))
        )

    # Shared tokens missed by the prefix join are in the suffix of the side with the lower cutoff.
    x_has_lower_cutoff = col("x.cut") <= col("y.cut")
    probe = when(x_has_lower_cutoff, col("x")).otherwise(col("y"))
    other = when(x_has_lower_cutoff, col("y")).otherwise(col("x"))
    candidates_df = materialize(
        matches_df.filter(meets_threshold(col("x.size")))
        .groupBy("x", "y")
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_threshold(col("shared") + probe["suffix"]))
    )
    probes_df = candidates_df.withColumns(
        {"probe": probe["owner"], "other": other["owner"]}
    )
    suffix_matches_df = _find_common_tokens(probes_df, enriched_df).filter(
        col("crowd") > probe["cut"]
    )
    union_size = col("x.size") + col("y.size") - col("shared")
    return (
        candidates_df.unionByName(
            suffix_matches_df.select("x", "y", lit(1).alias("shared"))
        )
        .groupBy("x", "y")
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_threshold(col("shared")))
        .select(
            least("x.owner", "y.owner").alias("a"),
            greatest("x.owner", "y.owner").alias("b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _with_token_frequency(members_df: DataFrame) -> DataFrame:
    """Add the token frequency as ``crowd``: the number of owners that have the row's token."""
    return join_summary(
        members_df, members_df.groupBy("token").agg(count("*").alias("crowd")), "token"
    )


def _minhash_bands(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return memberships with one ``token`` per band of each owner's MinHash signature."""
    band_miss_rate = max(1 - threshold**_BAND_ROWS, _BAND_MISSES)
    num_bands = math.ceil(math.log(_BAND_MISSES) / math.log(band_miss_rate))
    min_hashes = [
        F.min(xxhash64("code", "band", lit(row))) for row in range(_BAND_ROWS)
    ]
    return (
        members_df.select("owner", xxhash64("token").alias("code"))
        .sortWithinPartitions("owner")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("owner", "band")
        .agg(xxhash64(*min_hashes).alias("token"))
        .drop("band")
    )


def _compute_prefix_cutoffs(
    members_df: DataFrame,
    overlap_ratios: Mapping[str, tuple[int, int]],
    max_crowd: int | None,
) -> DataFrame:
    """Compute each owner's set ``size`` and a prefix cutoff for each named overlap ratio.

    Each cutoff is a struct describing the longest suffix shorter than that fraction of the set: its
    length, ``suffix``, and the highest token frequency in the prefix, ``cut``. It is computed from a
    frequency histogram, so no set is ever sorted. A prefix that would extend past ``max_crowd`` is
    truncated there and flagged with ``is_shortened``.
    """
    owner_window = Window.partitionBy("owner")
    suffix_size = F.sum("count").over(owner_window.orderBy(desc("crowd"))) - col(
        "count"
    )
    max_cutoff = lit(max_crowd).cast("long")
    count_above_max = F.sum(when(col("crowd") > max_cutoff, col("count")))

    def find_longest_suffix(numerator: int, denominator: int) -> Column:
        is_below_ratio = col("suffix") * denominator < col("size") * numerator
        cutoff = F.min(when(is_below_ratio, col("crowd")))
        return struct(
            least(cutoff, max_cutoff).alias("cut"),
            greatest(F.max(when(is_below_ratio, col("suffix"))), count_above_max).alias(
                "suffix"
            ),
            (cutoff > max_cutoff).alias("is_shortened"),
        )

    return (
        members_df.groupBy("owner", "crowd")
        .count()
        .withColumns({"size": F.sum("count").over(owner_window), "suffix": suffix_size})
        .groupBy("owner", "size")
        .agg(
            *[
                find_longest_suffix(*ratio).alias(name)
                for name, ratio in overlap_ratios.items()
            ]
        )
    )


def _join_on_token(smaller_df: DataFrame, larger_df: DataFrame) -> DataFrame:
    """Run a salted join on token, returning two owners' ``side`` structs ``x < y`` per shared token."""
    num_tiles = ceil(col("crowd") / _TILE_SIZE)
    left_df = smaller_df.select("token", pmod(xxhash64("owner"), num_tiles), "side")
    right_df = larger_df.select(
        "token", explode(sequence(lit(0), num_tiles - 1)), "side"
    )
    # Tiles are small but expensive to process, so AQE must not coalesce partitions by byte size.
    num_partitions = int(
        smaller_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_df = left_df.toDF("token", "tile", "x").repartition(
        num_partitions, "token", "tile"
    )
    joined_df = left_df.join(
        right_df.toDF("token", "tile", "y").hint("merge"), ["token", "tile"]
    )
    return joined_df.filter("x < y AND x.owner <> y.owner").select("x", "y")


def _find_common_tokens(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return one row per pair for each token shared by its ``probe`` and ``other`` owners."""
    other_tokens_df = members_df.select(col("owner").alias("other"), "token")
    probe_tokens_df = pairs_df.join(
        members_df.withColumnRenamed("owner", "probe"), "probe"
    )
    return probe_tokens_df.join(other_tokens_df, ["other", "token"], "left_semi")
