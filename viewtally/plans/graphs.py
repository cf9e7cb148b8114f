"""Iterative graph algorithms over edge tables. Each iteration is checkpointed to shared storage."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import materialize, materialize_with_stats

# Number of matrix-vector products per iteration of :func:`solve_flow`.
_STEPS_PER_PASS = 6
# A node's adjacency list is split into rows of about this many edges.
_EDGES_PER_ROW = 5000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so even a long chain
    takes a logarithmic number of iterations. Neighbourhoods are reduced with an aggregation and a
    join, and are never collected in a single task.
    """
    links = materialize(_orient_edges(edges, "a", "b"))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select("low", "low").distinct()
    return links.select("high", "low").union(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame, endpoint: str, other: str) -> DataFrame:
    oriented_cols = [
        greatest(endpoint, other).alias("high"),
        least(endpoint, other).alias("low"),
    ]
    return edges.filter(col(endpoint) != col(other)).select(*oriented_cols).distinct()


def _min_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = join_summary(
        links, _min_neighbours(links, "low"), "low", "left"
    )
    return with_min_neighbour.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = join_summary(links, _min_neighbours(links, "high"), "high")
    rewired = with_min_neighbour.select(
        explode(array("high", "low")).alias("node"), "lowest"
    )
    return _orient_edges(rewired, "node", "lowest")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("n")
    )
    return degrees.filter("down = 1 AND n > 1").isEmpty()


def find_reachable_nodes(start_nodes: DataFrame, successors: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, given at most one ``successor`` per node.

    The graph must be acyclic. Pointer jumping doubles the distance covered in each iteration.
    """
    reached = start_nodes.select("node")
    jumps = materialize(successors.select("node", "successor"))
    while not jumps.isEmpty():
        reached = materialize(
            reached.union(reached.join(jumps, "node").select("successor")).distinct()
        )
        two_hop_paths = jumps.join(jumps.toDF("successor", "further"), "successor")
        jumps = materialize(
            two_hop_paths.select("node", col("further").alias("successor"))
        )
    return reached


def solve_flow(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10, max_passes: int = 5000
) -> DataFrame:
    """Solve ``value[target] = 1 + sum(weight * value[source])`` for every ``node``.

    Weights must be non-negative and damped, so that ``1 + M1 + MM1 + ...`` converges. Each iteration
    propagates the residual along the edges several times, then adds the linear combination of those
    terms that minimizes the residual, as in restarted GMRES. This matters for weakly damped cycles.
    Only the terms' inner products and max norms are collected to the driver. Since the right-hand
    side is at least 1, a residual below ``tolerance`` bounds each value's relative error by it.

    Edges from :func:`shorten_chains` may be passed in place of the original ones.
    """
    edges = (
        edges if "skipped" in edges.columns else edges.withColumn("skipped", lit(0.0))
    )
    node_ids = (
        nodes.select("node")
        .dropna()
        .withColumn("number", monotonically_increasing_id())
    )
    node_ids = materialize_with_stats(node_ids)
    links = materialize(_build_adjacency_lists(edges, node_ids))
    skipped_totals = (
        edges.filter("skipped != 0")
        .groupBy(col("target").alias("node"))
        .agg(F.sum("skipped").alias("skipped"))
    )
    state = node_ids.join(skipped_totals, "node", "left")
    state = materialize(
        state.selectExpr(
            "number AS node", "0d AS value", "1 + coalesce(skipped, 0d) AS term0"
        )
    )
    for _ in range(max_passes):
        terms = materialize_with_stats(_propagate(state, links))
        gram_matrix, max_norms = _inner_products(terms)
        if max_norms[-1] <= tolerance:
            solution = col("value") + _linear_combination(np.ones(_STEPS_PER_PASS + 1))
            labelled_terms = terms.withColumnRenamed("node", "number").join(
                node_ids, "number"
            )
            return labelled_terms.select("node", solution.alias("value"))
        update_weights, residual_weights = _solve_combination_weights(gram_matrix)
        state = terms.select(
            "node",
            (col("value") + _linear_combination(update_weights)).alias("value"),
            _linear_combination(residual_weights).alias("term0"),
        )
    raise RuntimeError(f"no convergence within {max_passes} passes")


def shorten_chains(edges: DataFrame, max_passes: int = 64) -> DataFrame:
    """Compress long, weakly damped chains without changing the :func:`solve_flow` solution.

    A node with in-degree 1 inherits its source's incoming edge if the source also has in-degree 1.
    Bypassed nodes' contributions accumulate in ``skipped``. Each iteration doubles such edges' hop count.
    """
    in_degrees = edges.groupBy("target").agg(count("*").alias("sources"))
    edges = materialize(
        join_summary(edges.withColumn("skipped", lit(0.0)), in_degrees, "target")
    )
    chain_edges = edges.filter("sources = 1").select(
        "target", "source", "weight", "skipped"
    )
    for _ in range(max_passes):
        upstream_edges = chain_edges.filter("source != target").toDF(
            "source", "next_source", "next_weight", "next_skipped"
        )
        joined = materialize(
            join_summary(chain_edges, upstream_edges, "source", "left")
        )
        if joined.filter("weight * next_weight >= 0.5").isEmpty():
            break
        chain_edges = joined.selectExpr(
            "target",
            "coalesce(next_source, source) AS source",
            "weight * coalesce(next_weight, 1) AS weight",
            "skipped + coalesce(weight * (1 + next_skipped), 0) AS skipped",
        )
    return chain_edges.unionByName(edges.filter("sources > 1").drop("sources"))


def _build_adjacency_lists(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Build arrays of ``targets`` and ``weights`` per source ``node``, using numeric node ids."""
    out_degrees = (
        edges.groupBy("source").count().join(node_ids.toDF("source", "node"), "source")
    )
    encoded_edges = join_summary(
        edges.join(node_ids.toDF("target", "number"), "target"), out_degrees, "source"
    )
    return (
        encoded_edges.groupBy(
            "node", pmod(xxhash64("number"), ceil(col("count") / _EDGES_PER_ROW))
        )
        .agg(collect_list(struct("number", "weight")).alias("edges"))
        .selectExpr("node", "edges.number AS targets", "edges.weight AS weights")
    )


def _propagate(state: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``term1``, ``term2`` and so on by repeatedly multiplying ``term0`` by the weight matrix."""
    term = state
    for step in range(_STEPS_PER_PASS):
        term = materialize(
            links.join(term.select("node", f"term{step}").hint("shuffle_hash"), "node")
            .select(inline(arrays_zip("targets", "weights")), f"term{step}")
            .groupBy(col("targets").alias("node"))
            .agg(expr(f"sum(weights * term{step}) AS term{step + 1}"))
        )
        state = state.unionByName(term, allowMissingColumns=True)
    return state.groupBy("node").agg(
        *[expr(f"coalesce(sum({name}), 0d) AS {name}") for name in state.columns[1:]]
    )


def _inner_products(terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of the terms and the max norm of each term."""
    steps = range(_STEPS_PER_PASS + 1)
    products = ", ".join(f"sum(term{i} * term{j})" for i in steps for j in steps)
    max_norms = ", ".join(f"max(abs(term{i}))" for i in steps)
    row = terms.selectExpr(f"array({products})", f"array({max_norms})").first()
    products, max_norms = (
        np.nan_to_num(np.array(values, dtype=float)) for values in row
    )
    return products.reshape(len(steps), -1), max_norms


def _solve_combination_weights(
    gram_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term weights for the solution update and for the new residual."""
    num_steps = _STEPS_PER_PASS
    residual = np.eye(num_steps + 1)[0]
    # Adding term i to the solution subtracts term i from the residual and adds term i + 1.
    difference_matrix = np.eye(num_steps + 1, num_steps) - np.eye(
        num_steps + 1, num_steps, k=-1
    )

    def squared_residual_norm(update_weights: np.ndarray) -> float:
        residual_weights = residual - difference_matrix @ update_weights
        return residual_weights @ gram_matrix @ residual_weights

    normal_factor = difference_matrix.T @ gram_matrix
    lstsq_weights = np.linalg.lstsq(
        normal_factor @ difference_matrix, normal_factor @ residual, rcond=1e-14
    )[0]
    unit_weights = np.ones(num_steps)
    # The least-squares update can stagnate, whereas unit weights always converge eventually.
    makes_progress = squared_residual_norm(lstsq_weights) < min(
        squared_residual_norm(unit_weights), 0.8 * gram_matrix[0, 0]
    )
    update_weights = lstsq_weights if makes_progress else unit_weights
    return update_weights, residual - difference_matrix @ update_weights


def _linear_combination(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"{weight:.17e} * term{i}" for i, weight in enumerate(weights))
    )
