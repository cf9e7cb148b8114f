"""Group near-duplicate documents using SuperMinHash LSH, verified against full shingle sets.

Buckets are never expanded into all candidate pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in a bucket is compared with the bucket's most central node (the pivot), and union-find
   merges the verified edges. This resolves a group of near-duplicates in linear time.
3. If a bucket still contains several components, an exact overlap bound prunes nodes that cannot
   match another component, such as those that only share boilerplate.
4. The remaining nodes are compared in tiles of bounded size, which emit only spanning edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.batches import (
    binary_array,
    derive_columns,
    list_array,
    flatten_lists,
)
from viewtally.llm.corpus import (
    broadcast_if_small,
    has_duplicate_ids,
    text_or_empty,
    exclude_keys,
)
from viewtally.llm.superminhash import (
    compute_band_keys,
    compute_set_digests,
    hash_shingles,
    compute_signatures,
)
from viewtally.plans.graphs import connected_components
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize

_Counts = TypeVar("_Counts", Column, np.ndarray)
_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The number of bands is chosen so that a pair exactly at the threshold is missed with probability
    at most ``miss_probability``. ``tile_shingles`` and ``links_per_task`` limit the work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_probability: float = 1e-6
    tile_shingles: int = 100_000
    links_per_task: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.bands * self.band_rows >= 2**16:
            raise ValueError("so low a threshold needs fewer rows per band")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_probability = max(
            1 - self.threshold**self.band_rows, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    def is_reached(self, intersection: _Counts, union: _Counts) -> _Counts:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a
    single shingle; a text with no words never matches. ``component_id`` is the minimum id in the
    connected component, and that document is kept. Rows with duplicate ids count as one document,
    using the lexicographically greatest text. Rows with a null id have no component and are kept.
    Other columns are ignored.
    """
    return _assign_groups(_deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept row of each group from :func:`find_near_duplicate_groups`, preserving all columns."""
    docs = _deduplicate_by_id(docs)
    return exclude_keys(
        docs,
        col("doc_id"),
        _assign_groups(docs, config).filter("NOT kept").select("doc_id"),
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if not has_duplicate_ids(docs_with_id):
        return docs
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        max_by(struct("*"), text_or_empty()).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("node"))
    )
    members = materialize(_find_shared_buckets(nodes))
    candidates = broadcast_if_small(
        members.select(col("node").alias("doc_id")).distinct()
    )
    sets = materialize(
        _compute_shingle_sets(texts.join(candidates, "doc_id", "left_semi"), config)
    )

    components = _union_find(_find_pivot_edges(members, sets, config), config)
    unresolved = materialize(_unsettled(members, components))
    if (
        unresolved.count()
        and (
            remaining := materialize(_prune_candidates(unresolved, sets, config))
        ).count()
    ):
        components = _union_find(
            _links_in_tiles(remaining, sets, config).union(components), config
        )

    roots = nodes.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("lowest")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    return (
        join_summary(sketches, roots, "digest", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        hashes, offsets = hash_shingles(batch, config.shingle_words)
        signatures = compute_signatures(
            hashes, offsets, config.bands * config.band_rows
        )
        band_keys = (
            compute_band_keys(signatures, config.band_rows).ravel().view(np.int64)
        )
        row_indices = np.arange(len(offsets))
        digests = binary_array(
            compute_set_digests(hashes, offsets).ravel(), row_indices * 2
        )
        return [
            np.diff(offsets),
            digests,
            list_array(band_keys, row_indices * config.bands),
        ]

    return derive_columns(
        texts,
        ["text"],
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list:
        hashes, offsets = hash_shingles(batch, config.shingle_words)
        return [list_array(hashes.view(np.int64), offsets)]

    return derive_columns(texts, ["text"], shingle_batch, "shingles array<long>").toDF(
        "node", "shingles"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's ``pivot``.

    The pivot is the member with the most collisions across all its bands. For a set of edited copies,
    this is the original.
    """
    entries = nodes.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    members = materialize(join_summary(entries, bucket_sizes, "bucket"))
    pivots = (
        members.groupBy("node")
        .agg(F.sum("crowd").alias("met"), collect_list("bucket").alias("buckets"))
        .select(explode("buckets").alias("bucket"), "node", "met")
        .groupBy("bucket")
        .agg(min_by("node", struct(-col("met"), "node")).alias("pivot"))
    )
    return join_summary(members, pivots, "bucket")


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    overlap = F.size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return (
        pairs.join(sets.toDF("pivot", "pivot_shingles").hint("merge"), "pivot")
        .join(sets.hint("merge"), "node")
        .filter(
            config.is_reached(
                overlap, F.size("shingles") + F.size("pivot_shingles") - overlap
            )
        )
        .select(col("node").alias("a"), col("pivot").alias("b"))
    )


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain several components after excluding the pivot.

    ``outsider`` flags nodes outside the pivot's component. Every pair left to compare includes one.
    """
    component = coalesce("component", "node")
    outside_pivot_component = component != coalesce("home", "pivot")
    labelled = materialize(
        members.filter("crowd > 2 AND node != pivot")
        .join(components.toDF("pivot", "home"), "pivot", "left")
        .join(components, "node", "left")
        .select(
            "bucket",
            "node",
            "n_shingles",
            component.alias("component"),
            outside_pivot_component.alias("outsider"),
        )
    )
    return join_summary(
        labelled, _aggregate_multi_group_keys(labelled, "bucket"), "bucket", "left_semi"
    )


def _aggregate_multi_group_keys(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    has_multiple_components = F.min("component") != F.max("component")
    return (
        df.groupBy(key)
        .agg(has_multiple_components.alias("mixed"), *agg_exprs)
        .filter("mixed")
        .drop("mixed")
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep only the members that overlap enough with other components to possibly match one.

    A node's intersection with a node in another component is at most ``shared``, the number of its
    shingles found in any other component. The union also includes all of the other node's unshared shingles.
    """
    nodes = (
        members.select("node", "component").distinct().join(sets.hint("merge"), "node")
    )
    shingles = nodes.select("node", "component", explode("shingles").alias("shingle"))
    shared_counts = (
        join_summary(
            shingles,
            _aggregate_multi_group_keys(shingles, "shingle"),
            "shingle",
            "left_semi",
        )
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    candidates = materialize(
        members.join(shared_counts, "node").filter(
            config.is_reached(col("shared"), col("n_shingles"))
        )
    )
    min_exprs = [
        F.min("n_shingles").alias("least_size"),
        expr("min(n_shingles - shared) AS least_own"),
    ]
    min_union_size = expr("n_shingles + greatest(least_own, least_size - shared)")
    return (
        join_summary(
            candidates,
            _aggregate_multi_group_keys(candidates, "bucket", *min_exprs),
            "bucket",
        )
        .filter(config.is_reached(col("shared"), min_union_size))
        .select(members.columns)
    )


def _links_in_tiles(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing each block of a bucket's ``outsider`` nodes with each block of all its members."""

    def count_blocks(n_shingles: Column) -> Column:
        return least(ceil(F.sum(n_shingles) / config.tile_shingles), count(n_shingles))

    def get_block_id(n_blocks_col: str) -> Column:
        return pmod(xxhash64("node"), col(n_blocks_col))

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("is_probe")
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    size = col("n_shingles")
    height = count_blocks(when(col("outsider"), size)).alias("height")
    width = count_blocks(size).alias("width")
    probe_tiles = transform(
        expr("sequence(0, width - 1)"),
        lambda i: assign_tile(get_block_id("height"), i, True),
    )
    target_tiles = transform(
        expr("sequence(0, height - 1)"),
        lambda i: assign_tile(i, get_block_id("width"), False),
    )
    tiles = when(col("outsider"), concat(probe_tiles, target_tiles)).otherwise(
        target_tiles
    )
    return (
        join_summary(
            members,
            _aggregate_multi_group_keys(members, "bucket", height, width),
            "bucket",
        )
        .join(sets.hint("merge"), "node")
        .select("bucket", inline(tiles), "component", "shingles")
        .groupBy("bucket", "row", "column")
        .applyInArrow(find_tile_edges, _EDGE_SCHEMA)
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by a tile's similar pairs."""
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    codes = shingles.dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    components = tile["component"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_other_component = components != components[probe]
        if not in_other_component.any():
            break
        in_probe = np.zeros(len(codes), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64)
        matched = np.unique(
            components[
                in_other_component
                & config.is_reached(overlap, sizes + sizes[probe] - overlap)
            ]
        )
        edges += [(components[probe], component) for component in matched]
        components[np.isin(components, matched)] = components[probe]
    return _make_edge_table(edges)


def _make_edge_table(edges: list[tuple[int, int]]) -> pa.Table:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _union_find(edges: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each ``node`` in the edge list to its ``component``, identified by the minimum node id.

    Each task runs union-find in memory on a bounded subset of edges, then joins merge components across tasks.
    """
    edges = materialize(edges)
    n_tasks = edges.count() // config.links_per_task + 1
    return materialize(
        connected_components(
            edges.coalesce(n_tasks).mapInArrow(_link_nodes_to_roots, _EDGE_SCHEMA)
        )
    )


def _link_nodes_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            parents[max_root] = min_root
    yield from _make_edge_table(
        [(node, find(node)) for node in list(parents)]
    ).to_batches()
