"""Iterative graph algorithms implemented as joins and aggregations.

Each runs until its convergence criterion is met and checkpoints to the shared workspace. A node's neighbours
are never collected in a single task, so high-degree nodes are safe.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.plans.joins import fits_broadcast, find_hot_keys, lookup, salted_join
from tillwise.plans.stages import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    coalesce_if_small,
)

log = logging.getLogger(__name__)

# Number of PageRank and core-peeling iterations that run as one plan between checkpoints.
_RANK_STEPS = 5
_PEEL_STEPS = 3


class _RepeatedJoin:
    """Joins the same materialized `rows` with a series of tables that are each unique on `key`.

    The tables are never broadcast, since that would collect one on the driver in every iteration.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows, self._key = rows, key
        self._hot = (
            None if fits_broadcast(rows) else materialize(find_hot_keys(rows, key))
        )

    def __call__(self, table: DataFrame) -> DataFrame:
        if self._hot is not None:
            return salted_join(
                self._rows, table, self._key, self._hot, hint="shuffle_hash"
            )
        # The input is too small to need salting, and the table is already partitioned by the join key.
        return self._rows.join(table.hint("shuffle_hash"), self._key)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank `rank` of each `node` over weighted edges (`source`, `target`, `weight`). Ranks sum to 1.

    The rank of dangling nodes is redistributed across all nodes. The ranks are then proportional to the
    solution of `score = 1 + damping * inflow(score)`, which needs no global aggregate per iteration.

    If an iteration changes no score by more than `r * (1 + score / walk_length)`, where `walk_length` bounds the
    mean length of the walks ending at a node, each score has a relative error of at most 2r. The loop runs until
    this bounds the relative error of every rank by `tolerance`.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("leaving")
    )
    nodes, counts = materialize_with_metrics(
        nodes.join(out_weights, "node", "left"), nodes=F.count("*")
    )
    if not counts["nodes"]:
        return nodes.selectExpr("node", "0D AS rank")
    walk_length = math.log(counts["nodes"] / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    join_transitions = _RepeatedJoin(
        materialize(_build_transition_weights(nodes, edges, damping)), "node"
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        inflow = join_transitions(scores.select("node", "score")).groupBy(
            F.col("target").alias("node")
        )
        return inflow.agg(
            F.expr("1 + sum(score * share) AS score"),
            F.expr("sum(IF(share = 0, score, 0)) AS before"),
            F.expr("bool_or(passes_on) AS passes_on"),
        )

    checkpointer, scores = IterationCheckpointer(), nodes.selectExpr(
        "node", "1D AS score"
    )
    residual, should_rescale = math.inf, True
    while True:
        for _ in range(_RANK_STEPS):
            scores = propagate_scores(scores)
        scores, metrics = checkpointer.keep_measured(
            scores,
            moved=F.max(
                F.abs(F.col("score") - F.col("before"))
                / (1 + F.col("before") / walk_length)
            ),
            total=F.sum("score"),
            passed_on=F.expr("sum(IF(passes_on, score, 0))"),
        )
        log.info("PageRank scores moved by at most %.2g", metrics["moved"])
        if 2 * metrics["moved"] <= tolerance / (2 + 2 * tolerance):
            return scores.select(
                "node", (F.col("score") / metrics["total"]).alias("rank")
            )
        # The overall scale of the scores converges slowest. While it speeds up convergence, rescale them so that
        # the mass added per iteration equals the mass lost.
        should_rescale = should_rescale and metrics["moved"] < residual * damping
        residual = metrics["moved"]
        if should_rescale:
            scale = counts["nodes"] / (
                metrics["total"] - damping * metrics["passed_on"]
            )
            scores = scores.withColumn("score", F.col("score") * scale)


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped `share` of its score that each `node` sends to each `target`.

    Each node also gets a zero-weight self-loop, which keeps it and its previous score in each iteration's output.
    """
    weighted = lookup(edges.withColumnRenamed("source", "node"), nodes, "node")
    transitions = weighted.select(
        "node", "target", (F.col("weight") / F.col("leaving") * damping).alias("share")
    )
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS share", "leaving IS NOT NULL AS passes_on"
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in edges (`a`, `b`) to the smallest node of its `component`, omitting that node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain.
    """
    # A step only merges edges or moves them to smaller nodes, so unchanged metrics imply unchanged edges.
    convergence_aggs = {
        "edges": F.count("*"),
        "ends": F.sum(F.col("node").cast("decimal(20,0)") + F.col("other")),
    }
    oriented = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    checkpointer = IterationCheckpointer()
    metrics = None
    while True:
        symmetric = oriented.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        large_star = (
            _with_min_neighbour(symmetric)
            .filter("other > node")
            .selectExpr("other AS node", "smallest AS other")
        )
        large_star = coalesce_if_small(checkpointer.keep(large_star.distinct()))
        small_star = _with_min_neighbour(large_star).selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )
        previous_metrics = metrics
        oriented, metrics = checkpointer.keep_measured(
            small_star.distinct(), **convergence_aggs
        )
        if metrics == previous_metrics or not metrics["edges"]:
            return oriented.withColumnRenamed("other", "component")
        oriented = coalesce_if_small(oriented)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `smallest` to each edge: the minimum of its node and that node's neighbours."""
    return lookup(
        edges,
        edges.groupBy("node").agg(F.expr("least(node, min(other)) AS smallest")),
        "node",
    )


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subgraph in which every node meets the minimum degree for its column in `min_degrees`.

    `edges` must be materialized and distinct. Low-degree nodes are peeled from alternating sides until none remain.
    """

    def find_eligible_nodes(rows: DataFrame, column: str) -> DataFrame:
        return (
            rows.groupBy(column)
            .count()
            .filter(F.col("count") >= min_degrees[column])
            .select(column)
        )

    left, right = min_degrees
    checkpointer = IterationCheckpointer()
    metrics = None
    while True:
        join_on_left = _RepeatedJoin(edges, left)
        join_on_right = _RepeatedJoin(edges, right)
        remaining = edges
        for _ in range(_PEEL_STEPS):
            left_pruned = join_on_left(find_eligible_nodes(remaining, left))
            remaining = join_on_right(find_eligible_nodes(left_pruned, right))
        previous_metrics = metrics
        edges, metrics = checkpointer.keep_measured(
            remaining.join(left_pruned, [left, right]), ties=F.count("*")
        )
        log.info("%d ties are left after peeling", metrics["ties"])
        if metrics == previous_metrics or not metrics["ties"]:
            return edges
