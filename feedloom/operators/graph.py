"""Graph algorithms on edge DataFrames with integer node IDs.

Each iteration is materialized to a scratch table, which truncates the lineage and limits recomputation after an
executor failure. Convergence metrics are collected during that write. No algorithm has an iteration limit.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import salted_join
from feedloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def _find_local_roots(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return (``node``, ``root``) pairs, where ``root`` is the lowest node reachable within one chunk of a partition."""

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(endpoints.shape)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield find_chunk_roots(chunk)
                chunk = []
        if chunk:
            yield find_chunk_roots(chunk)

    return edges.select("node", "to_node").mapInArrow(
        process_partition, "node bigint, root bigint"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Label each ``node`` of the undirected (``node``, ``to_node``) edges with the lowest node in its ``component``.

    Based on Lulli et al., "Fast connected components computation in large graphs by vertex pruning" (2017). In
    each iteration, every task contracts its neighbourhoods to their lowest node, and only the edges between those
    roots are carried forward. The iteration count is logarithmic in the length of the longest chain, and no task
    has to hold a whole component.
    """
    levels = []
    n_edges = None
    while n_edges != 0:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, to_node, to_node, node) AS (node, to_node)"
        )
        # Unlike repartition, the rebalance hint splits partitions skewed by high-degree nodes.
        neighbourhoods = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
            "node"
        )
        roots = materialize(_find_local_roots(neighbourhoods, edges_per_chunk), "roots")
        if levels:
            release(edges)
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        root_edges = (
            roots.join(min_roots, "node")
            .where("root != component")
            .selectExpr("root AS node", "component AS to_node")
        )
        edges, n_edges = materialize_with_count(root_edges.distinct(), "ties")
        levels.append(min_roots)

    components = levels.pop()
    for level in reversed(levels):
        # Salt the join: most nodes of a large component share a root, so the join key is inherently skewed.
        joined = salted_join(
            level,
            components.toDF("component", "root"),
            ["component"],
            F.col("node"),
            "left",
        )
        components = joined.select(
            "node", F.coalesce("root", "component").alias("component")
        )
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. A node absent from ``components`` is its own component."""
    labelled = df.join(components.toDF(node_col, "_label"), node_col, "left")
    return labelled.withColumn("component", F.coalesce("_label", node_col)).drop(
        "_label"
    )


def build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each ``node`` to the lowest node in its group, which avoids generating all pairs."""
    min_nodes = df.groupBy(*keys).agg(F.min("node").alias("to_node"))
    return (
        df.join(min_nodes, list(keys))
        .where("node != to_node")
        .select("node", "to_node")
        .distinct()
    )


def page_rank(
    nodes: DataFrame,
    transitions: Sequence[DataFrame],
    damping: float = 0.85,
    tolerance: float = 1e-3,
    steps_per_iteration: int = 6,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to a mean of 1 and accurate to within ``tolerance``.

    Each step applies the (``node``, ``to_node``, ``share``) tables in ``transitions`` in order; usually there is
    only one. Dangling nodes distribute their score uniformly. Since that only rescales the result, it is left to
    the final normalization and steps need no global sum. ``gain`` is the change in a score over one step: its
    maximum bounds the remaining relative error of any score, and its mean bounds the normalization error.
    """
    restart_scores = nodes.selectExpr("node", "1D AS score")

    def scale_scores(
        ranks: DataFrame, factor: float | str, node_col: str = "node"
    ) -> DataFrame:
        return ranks.selectExpr(f"{node_col} AS node", f"{factor} * score AS score")

    def propagate_scores(
        ranks: DataFrame, edges: DataFrame, factor: float
    ) -> DataFrame:
        # Scores are already partitioned by node and the edge shuffle is reused, so each step needs one shuffle.
        if "previous" not in ranks.columns:
            return scale_scores(
                ranks.hint("shuffle_hash").join(edges, "node"),
                f"{factor} * share",
                "to_node",
            )
        # Intermediate nodes that exist only between two transitions have no previous score and must be dropped.
        stack_expr = f"stack(2, to_node, {factor} * share * score, NULL, nvl2(previous, node, NULL), 0D, previous)"
        contributions = (
            ranks.hint("shuffle_hash")
            .join(edges, "node", "left")
            .selectExpr(stack_expr)
        )
        return contributions.toDF("node", "score", "previous").where("node IS NOT NULL")

    def run_step(ranks: DataFrame, *extra_aggs: Column) -> DataFrame:
        agg_exprs = [F.expr("sum(score) AS score"), *extra_aggs]
        for edges in transitions[:-1]:
            ranks = propagate_scores(ranks, edges, 1.0).groupBy("node").agg(*agg_exprs)
        contributions = propagate_scores(ranks, transitions[-1], damping).unionByName(
            restart_scores, allowMissingColumns=True
        )
        return contributions.groupBy("node").agg(*agg_exprs)

    ranks, checkpoints = restart_scores, []
    for iteration in count(1):
        previous_ranks = ranks
        for _ in range(steps_per_iteration - 1):
            ranks = run_step(ranks)
        # Only the last step's gain is needed, so the earlier steps send a single value along each edge.
        ranks = run_step(
            ranks.withColumn("previous", F.col("score")),
            F.expr("max(previous) AS previous"),
        )
        ranks = ranks.selectExpr(
            "node", "score", "score - zeroifnull(previous) AS gain"
        )
        scale_error = damping / (1 - damping) * F.sum(F.abs("gain")) / F.sum("score")
        error = F.zeroifnull(F.max(F.abs("gain")) + scale_error)
        ranks, metrics = materialize_with_metrics(
            ranks, "ranks", error=error, mean=F.avg("score")
        )
        checkpoints.append(ranks)
        if len(checkpoints) > 2:
            release(checkpoints.pop(0))
        if metrics["error"] <= tolerance / (1 + tolerance):
            return ranks.select(
                "node", (F.col("score") / metrics["mean"]).alias("score")
            )
        ranks = ranks.drop("gain")
        if iteration == 3:
            # By this point most of the error decays at the damping rate, so extrapolate directly to its limit
            # (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
            decay = damping**steps_per_iteration
            ranks = scale_scores(ranks, 1 / (1 - decay)).union(
                scale_scores(previous_ranks, -decay / (1 - decay))
            )
            ranks = ranks.groupBy("node").agg(F.expr("sum(score) AS score"))
