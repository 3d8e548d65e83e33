"""Weighted PageRank on an undirected graph, iterated to a guaranteed error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join
from pubweave.workspace import materialize, replace_scratch_table

# Iterations between convergence checks form one query plan and reuse one shuffle of the edges.
_STEPS_PER_CHECK = 6

# Momentum damps the slowest-decaying errors and saves about a third of the iterations.
_MOMENTUM = 0.2


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_partners: int = 100_000,
) -> DataFrame:
    """Return ``partners`` (degree), ``strength`` (total weight) and ``score`` for each ``node``.

    ``edges`` has one row per pair and three columns: two distinct nodes and a positive weight.
    Every score is within the relative ``tolerance`` of the exact solution. An iteration takes one
    shuffle, or two if a node's degree exceeds ``hub_partners`` and requires a skew join.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance positive")
    directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("target")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("target")),
    )
    directed_edges = edges.toDF("a", "b", "weight").select(
        F.inline(directions), "weight"
    )
    # Zero-weight self-loops carry each node's previous values forward, saving a join per iteration.
    self_loops = directed_edges.groupBy("node").agg(
        F.col("node").alias("target"),
        F.lit(0).alias("weight"),
        F.count("*").alias("partners"),
        F.sum("weight").alias("strength"),
    )
    arcs = materialize(
        directed_edges.unionByName(self_loops, allowMissingColumns=True), "arcs"
    )
    nodes = arcs.filter(F.col("weight") == 0).select("node", "partners", "strength")
    num_nodes, max_degree = nodes.agg(F.count("*"), F.max("partners")).first()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))

    join = _join_skewed if max_degree > hub_partners else _join_copartitioned
    arcs = arcs.select("node", "target", "weight")
    teleport = (1 - damping) / num_nodes
    initial_flow = 1 / num_nodes / F.col("strength")
    state = nodes.withColumns({"flow": initial_flow, "last_flow": initial_flow})
    while True:
        previous_state = state
        for _ in range(_STEPS_PER_CHECK):
            state = _power_iteration_step(
                join(arcs, state.select("node", "flow", "last_flow")), damping, teleport
            )
        state = replace_scratch_table(previous_state, state, "scores")
        if _error_bound(state, damping, teleport) < tolerance / (1 + tolerance):
            return state.select("node", "partners", "strength", "score")


def _join_copartitioned(arcs: DataFrame, flows: DataFrame) -> DataFrame:
    """Join arcs to flows, reusing the previous iteration's node partitioning to avoid a shuffle."""
    return arcs.join(flows.hint("merge"), "node")


def _join_skewed(arcs: DataFrame, flows: DataFrame) -> DataFrame:
    return lookup_join(arcs, flows, ["node"], "inner")


def _power_iteration_step(
    arcs_with_flow: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one power iteration. A node's ``flow`` is its score contribution per unit of weight."""
    is_self_loop = F.col("weight") == 0
    scores = arcs_with_flow.groupBy(F.col("target").alias("node")).agg(
        F.count_if(~is_self_loop).alias("partners"),
        F.sum("weight").alias("strength"),
        (teleport + damping * F.sum(F.col("weight") * F.col("flow"))).alias("score"),
        F.max(F.when(is_self_loop, F.col("flow"))).alias("last_flow"),
        F.max(F.when(is_self_loop, F.col("last_flow"))).alias("older_flow"),
    )
    flow = F.col("score") / F.col("strength")
    return scores.withColumn("flow", flow + _MOMENTUM * (flow - F.col("older_flow")))


def _error_bound(state: DataFrame, damping: float, teleport: float) -> float:
    """Return an upper bound on every score's relative error, from the last iteration's residuals.

    The errors are the residuals multiplied by a non-negative matrix. That matrix maps the teleport
    term to the scores, and the strengths to ``strength / (1 - damping)``. Comparing the residuals
    with either one therefore gives a bound.
    """
    flow = F.col("score") / F.col("strength")
    residual = F.abs(flow - F.col("last_flow"))
    teleport_bound = F.max(residual * F.col("strength")) / teleport
    strength_bound = F.when(
        F.min(flow) > 0, F.max(residual) / (1 - damping) / F.min(flow)
    )
    return state.agg(F.least(teleport_bound, strength_bound)).first()[0]
