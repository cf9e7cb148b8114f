"""Detect benchmark contamination in documents using only DataFrame expressions.

* **Similarity.** A passage is a window of the item's length plus some slack, starting at any word. Its
  similarity is the weighted fraction of the item's shingles that it contains. Shingles shared by many
  items, such as a common instruction, get lower weights.
* **Short items.** If a single-word edit could push an item below the threshold, it is also compared using
  the largest smaller shingle width that tolerates the edit, and the higher similarity is used. Shingles
  are never reduced to single words, which would match in any order.
* **Search.** An item's anchors are its highest-weighted shingles, chosen so that the rest cannot reach the
  threshold. Documents are fingerprinted at every word and joined to the anchors. Any passage that meets the
  threshold contains an intact anchor, so there are no false negatives, regardless of edits or position.
* **Verification.** The shingles around each hit are compared with the item's shingles as text, and a single
  running sum over the matches gives the similarity of every passage in the region.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.corpus import row_key, text_or_empty, exclude_keys
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize

_WORD_PATTERN = r"\p{javaLetterOrDigit}+"
_ROUNDING_DIGITS = 9
_MIN_SHINGLE_WIDTH = 2


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    ``slack_words`` extends the verified passage on both sides to allow for inserted words.
    ``index_rows`` limits the broadcast index size; larger benchmarks are searched in several partitions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slack_words: int = 4
    index_rows: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its ``similarity`` and ``first_word``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits.
    ``first_word`` is the zero-based position of the first matching shingle in the best passage; ties go to
    the earliest. Items shorter than one shingle must appear in full, and items with no words never match.
    Duplicate rows produce one match, null ids are passed through, and other columns are ignored.

    With the default config and equal weights, a copy with one substituted, inserted or deleted word is always
    detected for items of 11 words or more. Shorter items match only verbatim or with an edit at either end.
    """
    return _match_benchmark_items(docs, benchmark, config).select(
        "key.doc_id", "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the maximum ``similarity`` (or 0) per row."""
    leaks = _match_benchmark_items(docs, benchmark, config)
    leak_stats = leaks.groupBy("key").agg(
        count("*").alias("n"), F.max("similarity").alias("best")
    )
    return join_summary(
        docs.select(row_key().alias("key")), leak_stats, "key", "left"
    ).select(
        "key.doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    return exclude_keys(
        docs, row_key(), _match_benchmark_items(docs, benchmark, config).select("key")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = prepare_benchmark_items(benchmark, config)
    shingles = items.select(
        "item", "item_id", "width", "span", "total", inline("shingles")
    )
    matched_shingles = (
        find_candidate_regions(docs, items, config)
        .select(
            "key",
            "item",
            "opening",
            posexplode(_build_shingles("region")).alias("at", "text"),
        )
        .join(shingles, ["item", "text"])
        .withColumn("start", col("opening") + col("at"))
        .select(
            "key",
            "item",
            "item_id",
            "width",
            "span",
            "total",
            "offset",
            "weight",
            "start",
        )
        .distinct()
    )
    return (
        _score_passages(matched_shingles)
        .filter(col("similarity") >= config.threshold)
        .groupBy("key", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by("first_word", struct(-col("similarity"), "first_word")).alias(
                "first_word"
            ),
        )
    )


def _score_passages(matched_shingles: DataFrame) -> DataFrame:
    """Score every passage that starts with a matching shingle. No other passage can score higher.

    As the window slides backwards through a document, a shingle contributes its weight from its own start
    position until it falls outside the window or is replaced by an earlier occurrence.
    """
    prev_start = lag("start").over(
        Window.partitionBy("key", "item", "offset").orderBy("start")
    )
    weight_deltas = array(
        struct(col("start").alias("first_word"), col("weight").alias("change")),
        struct(col("gone").alias("first_word"), (-col("weight")).alias("change")),
    )
    running_weight = F.sum("change").over(
        Window.partitionBy("key", "item").orderBy(desc("first_word"))
    )
    return (
        matched_shingles.withColumn(
            "gone", greatest(expr("start + width - span - 1"), prev_start)
        )
        .select("key", "item", "item_id", "total", inline(weight_deltas))
        .withColumn("similarity", _normalize_weight(running_weight))
        .filter("change > 0")
    )


def _extract_words() -> Column:
    # Normalize the sharp s, the only common letter that does not round-trip through uppercase.
    return regexp_extract_all(
        replace(lower(text_or_empty()), lit("ß"), lit("ss")), lit(_WORD_PATTERN), 0
    )


def _build_shingles(words_col: str) -> Column:
    """Build all space-joined shingles of ``width`` words. Requires at least ``width`` words."""
    starts = sequence(lit(1), size(words_col) - col("width") + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, col("width")), " ")
    )


def _normalize_weight(weight: Column) -> Column:
    return F.round(weight.cast("double") / col("total"), _ROUNDING_DIGITS)


def prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return deduplicated items with their words, shingles of ``width`` words and passage length ``span``.

    An item that needs shorter shingles to tolerate an edit gets a second row for that width.
    Meeting the threshold requires a minimum number of shingles, even at the maximum weight, and therefore
    a minimum number of words. Regions missing more than ``spare_words`` of the item's words can be skipped.
    """
    tokenized = materialize(
        benchmark.select("item_id", _extract_words().alias("words"))
        .distinct()
        .withColumns(
            {"length": size("words"), "span": size("words") + 2 * config.slack_words}
        )
        .filter("length > 0")
    )
    max_width = least("length", lit(config.shingle_words))
    items = tokenized.withColumn(
        "width", explode(sequence(least(max_width, lit(_MIN_SHINGLE_WIDTH)), max_width))
    )
    items = items.withColumn("item", xxhash64("item_id", "words", "width"))
    min_shingles = floor(config.threshold * col("total") / array_max("shingles.weight"))
    min_words = when(min_shingles > 0, min_shingles + col("width") - 1).otherwise(0)
    edit_tolerant_width = when(
        _normalize_weight(_min_weight_after_edit()) >= config.threshold, col("width")
    )
    weighted = (
        items.join(
            _compute_shingle_weights(items, tokenized.count(), config.threshold), "item"
        )
        .withColumn(
            "surviving",
            F.max(edit_tolerant_width).over(Window.partitionBy("item_id", "words")),
        )
        .filter(col("width").isin(max_width, col("surviving")))
        .drop("surviving")
    )
    return materialize(
        weighted.withColumn("spare_words", greatest(col("length") - min_words, lit(0)))
    )


def _min_weight_after_edit() -> Column:
    """Return the minimum weight left after a single-word edit, which breaks up to ``width`` consecutive shingles."""

    def compute_lost_weight(_: Column, index: Column) -> Column:
        affected_shingles = F.slice("shingles", index + 1, col("width"))
        return aggregate(
            affected_shingles, lit(0.0), lambda total, shingle: total + shingle.weight
        )

    return col("total") - array_max(transform("shingles", compute_lost_weight))


def _compute_shingle_weights(
    items: DataFrame, n_items: int, threshold: float
) -> DataFrame:
    """Weight each item's distinct shingles by inverse frequency across items, and compute their ``total``."""
    occurrences = items.select(
        "item", posexplode(_build_shingles("words")).alias("offset", "text")
    )
    shingles = occurrences.groupBy("item", "text").agg(F.min("offset").alias("offset"))
    # Use decimals so that sums do not depend on row order.
    weights = shingles.groupBy("text").agg(
        log1p(n_items / count("*")).cast("decimal(18, 15)").alias("weight")
    )
    # On equal weights, prefer longer shingles as anchors because they are less likely to match by chance.
    weight_window = Window.partitionBy("item").orderBy(
        "weight", length("text"), "offset"
    )
    return (
        join_summary(shingles, weights, "text")
        .withColumn(
            "total", F.sum("weight").over(Window.partitionBy("item")).cast("double")
        )
        .withColumn(
            "anchor",
            _normalize_weight(F.sum("weight").over(weight_window)) >= threshold,
        )
        .groupBy("item", "total")
        .agg(
            sort_array(
                collect_list(struct("offset", "text", "weight", "anchor"))
            ).alias("shingles")
        )
    )


def find_candidate_regions(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the document regions around anchor hits that contain enough of the item's words.

    Hits within the same span share a region, which starts at word ``opening``. It extends one span further
    on each side, so it covers every passage containing one of those hits.
    """
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [1]
    probes = _explode_document_windows(docs, widths)
    region_start = expr("greatest(start - start % span - span, 0)")
    region = F.slice("words", region_start + 1, 3 * col("span"))

    def search_partition(anchors: DataFrame) -> DataFrame:
        item_words = items.select(
            "item", "width", "span", "spare_words", col("words").alias("wording")
        )
        item_words = item_words.join(anchors, "item", "left_semi")
        # Materialize each partition's result so that only one broadcast index is in use at a time.
        return materialize(
            probes.join(broadcast(anchors), "fingerprint")
            .join(broadcast(item_words), "item")
            .filter(size(array_except("wording", region)) <= col("spare_words"))
            .select(
                "key",
                "item",
                "width",
                region_start.alias("opening"),
                region.alias("region"),
            )
            .distinct()
        )

    return reduce(
        lambda acc, df: acc.union(df),
        map(search_partition, partition_anchor_index(items, config.index_rows)),
    )


def partition_anchor_index(items: DataFrame, capacity: int) -> list[DataFrame]:
    """Split the anchor index into partitions, each verified to have at most ``capacity`` rows.

    Anchors are hash-partitioned in small contiguous chunks, so a very long item spans several partitions.
    """
    anchors = materialize(_fingerprint_item_windows(items))
    chunk_hash = xxhash64("item", floor(col("offset") / math.ceil(capacity / 64)))

    def get_partition_id(n_partitions: int) -> Column:
        return pmod(chunk_hash, lit(n_partitions))

    n_partitions, max_size = 1, anchors.count()
    while max_size > capacity:
        n_partitions = math.ceil(n_partitions * max_size / capacity)
        (max_size,) = (
            anchors.groupBy(get_partition_id(n_partitions))
            .count()
            .agg(F.max("count"))
            .first()
        )
    return [
        anchors.filter(get_partition_id(n_partitions) == partition_id)
        for partition_id in range(n_partitions)
    ]


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    anchors = items.select("item", inline("shingles")).filter("anchor")
    hashes = transform(split("text", " "), lambda word: xxhash64(word))
    return anchors.select("item", "offset", xxhash64(hashes).alias("fingerprint"))


def _explode_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit one row per word position and width. A document's rows share one array and are never shuffled."""
    hashes = [get("hashes", col("start") + offset) for offset in range(max(widths))]
    # Hashing several values is equivalent to hashing them as an array, which is how anchors are hashed.
    fingerprints = array(*[xxhash64(*hashes[:width]) for width in widths])
    return (
        docs.select(row_key().alias("key"), _extract_words().alias("words"))
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        # An inner explode would add a filter that tokenizes the text again.
        .select("*", posexplode_outer("hashes").alias("start", "hash"))
        .select("key", "words", "start", explode(fingerprints).alias("fingerprint"))
    )
