"""Propagate trust and distrust over the host link graph with personalised PageRank.

Trust propagates from trusted seeds along links (Gyöngyi et al., 2004), since good hosts rarely
link to bad ones. For the same reason, distrust propagates from blocked seeds along reversed links
(Krishnan and Raj, 2006). Both random walks share the same joins and use only built-in functions.

Both scores also propagate between hosts that share text. These connect through a virtual cluster
node (``circle``), so the edge count is linear rather than quadratic in the number of hosts.

Edges are partitioned once, with those of high-degree nodes (hubs) salted into several buckets
(``bundle``). After that, only ranks are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import broadcast_if_small, with_group_stats
from pubweave.operators.records import union_by_name
from pubweave.workspace import checkpoint_by_key, drop_scratch_tables, materialize

_ITERATIONS_PER_CHECKPOINT = 4
_BUCKETS_PER_TASK = 10


@dataclass(frozen=True)
class PropagationSettings:
    """PageRank parameters and the threshold for blocking a host.

    A walk continues with probability ``damping``. A host is blocked if its distrust exceeds its
    trust and is at least the threshold, ``min_distrust / num_hosts``.

    Iteration stops once the L1 error over all hosts is provably below ``tolerance`` times that
    threshold, or ``tolerance / num_hosts`` if the threshold is 0. Hubs are salted into buckets of
    about ``bundle_arcs`` edges, which does not affect the result.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.25
    bundle_arcs: int = 50_000

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0 or self.min_distrust < 0:
            raise ValueError(
                "Need 0 <= damping < 1, tolerance > 0 and min_distrust >= 0"
            )
        if self.bundle_arcs < 1:
            raise ValueError("A bundle needs at least one arc")


@dataclass(frozen=True)
class BucketedEdges:
    """Weighted edges (``arcs``) partitioned by bucket, and the ``hubs`` spanning several buckets."""

    arcs: DataFrame
    hubs: DataFrame

    @classmethod
    def deal(cls, edges_df: DataFrame, bundle_arcs: int) -> BucketedEdges:
        """Bucket and checkpoint edges (``is_trust``, ``node``, ``onward``, ``weight``) for reuse."""
        num_buckets = F.ceil(F.count("*") / bundle_arcs).cast("int").alias("bundles")
        hubs_df = (
            edges_df.groupBy("is_trust", "node").agg(num_buckets).filter("bundles > 1")
        )
        hubs_df = broadcast_if_small(materialize(hubs_df, "hubs"))
        salted_key = _bucket_key(F.pmod(F.hash("onward"), F.col("bundles")))
        bucketed_df = edges_df.join(hubs_df, ["is_trust", "node"], "left").select(
            salted_key, "onward", "weight"
        )
        size_in_buckets = edges_df.count() // bundle_arcs + 1
        parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            size_in_buckets // _BUCKETS_PER_TASK, min(size_in_buckets, parallelism), 2
        )
        return cls(checkpoint_by_key(bucketed_df, "bundle", num_partitions), hubs_df)

    def carry(self, ranks_df: DataFrame) -> DataFrame:
        """Return the target ``node`` and ``rank`` contribution of each out-edge of a ranked node."""
        salts = F.explode_outer(F.sequence(F.lit(0), F.col("bundles") - 1))
        salted_df = ranks_df.join(self.hubs, ["is_trust", "node"], "left").withColumn(
            "number", salts
        )
        salted_df = salted_df.select(_bucket_key(F.col("number")), "rank")
        contribution_cols = F.col("onward").alias("node"), (
            F.col("rank") * F.col("weight")
        ).alias("rank")
        return self.arcs.join(salted_df.hint("merge"), "bundle").select(
            "bundle.is_trust", *contribution_cols
        )


def score_hosts(
    hosts_df: DataFrame,
    links_df: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
    clusters_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``trust``, ``distrust``, ``is_seed`` and ``blocked`` for every ``host``.

    ``hosts_df`` has ``host`` and the seed flags ``trusted`` and ``blocked``. A host with both is
    blocked, and seeds keep their labels. ``links_df`` has ``source`` and ``target``, which may
    include additional hosts. Links are deduplicated so that repeats can't inflate a score. Null
    hosts and self-loops are ignored. Rank that reaches a dangling node is not redistributed.

    ``clusters_df`` has the ``share`` of text that a ``host`` has in common with a cluster
    (``circle``). That share weights its edge to the cluster, while its links together weigh 1.
    """
    edges_df = materialize(_build_weighted_edges(links_df, clusters_df), "arcs")
    flags_df = hosts_df.select("host", "trusted", "blocked")
    is_trust = F.when(F.bool_or("blocked"), False).when(F.bool_or("trusted"), True)
    all_hosts_df = union_by_name(flags_df, edges_df.select("node.host")).dropna(
        subset=["host"]
    )
    nodes_df = materialize(
        all_hosts_df.groupBy("host").agg(is_trust.alias("is_trust")), "hosts"
    )
    host_counts = dict(nodes_df.groupBy("is_trust").count().collect())

    num_seeds = F.when(F.col("is_trust"), host_counts.get(True, 1)).otherwise(
        host_counts.get(False, 1)
    )
    seeds_df = (
        nodes_df.dropna()
        .withColumns({"node": _node_struct("host"), "rank": 1 / num_seeds})
        .drop("host")
    )
    num_hosts = max(sum(host_counts.values()), 1)
    threshold = settings.min_distrust / num_hosts
    graph = BucketedEdges.deal(edges_df, settings.bundle_arcs)
    ranks_df = _propagate_ranks(
        graph,
        seeds_df,
        settings.damping,
        settings.tolerance * (threshold or 1 / num_hosts),
    )
    drop_scratch_tables(edges_df)

    scores_df = ranks_df.groupBy("node.host").agg(
        F.sum(F.when(F.col("is_trust"), F.col("rank"))).alias("trust"),
        F.sum(F.when(~F.col("is_trust"), F.col("rank"))).alias("distrust"),
    )
    is_distrusted = (F.col("distrust") > F.col("trust")) & (
        F.col("distrust") >= threshold
    )
    return (
        nodes_df.join(scores_df, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("is_seed", F.isnotnull("is_trust"))
        .withColumn("blocked", F.coalesce(~F.col("is_trust"), is_distrusted))
        .drop("is_trust")
    )


def _build_weighted_edges(
    links_df: DataFrame, clusters_df: DataFrame | None
) -> DataFrame:
    """Build both walks' edges from ``node`` to ``onward``, with their transition ``weight``."""
    deduped_df = (
        links_df.select("source", "target").filter("source != target").distinct()
    )
    source = _node_struct("source")
    target = _node_struct("target")
    null_share = F.lit(None).cast("double")
    edge_structs = [
        _edge_struct(True, source, target, null_share),
        _edge_struct(False, target, source, null_share),
    ]
    edges_df = deduped_df.select(F.inline(F.array(*edge_structs)))
    if clusters_df is not None:
        null_host = F.lit(None).cast(clusters_df.schema["host"].dataType)
        host_node = _node_struct("host")
        cluster_node = F.struct(null_host.alias("host"), "circle")
        edge_specs = (host_node, cluster_node, F.col("share")), (
            cluster_node,
            host_node,
            null_share,
        )
        edge_structs = [
            _edge_struct(is_trust, *spec)
            for is_trust in (True, False)
            for spec in edge_specs
        ]
        edges_df = union_by_name(
            edges_df, clusters_df.select(F.inline(F.array(*edge_structs)))
        )
    stats = [
        F.count_if(F.isnull("share")).alias("fan_out"),
        F.sum("share").alias("shares"),
    ]
    total_weight = F.greatest(F.signum("fan_out") + F.col("shares"), F.lit(1.0))
    weight = F.coalesce("share", 1 / F.col("fan_out")) / total_weight
    edge_stats_df = with_group_stats(edges_df, ["is_trust", "node"], stats, "onward")
    return edge_stats_df.select("is_trust", "node", "onward", weight.alias("weight"))


def _node_struct(host_col: str) -> Column:
    return F.struct(
        F.col(host_col).alias("host"), F.lit(None).cast("long").alias("circle")
    )


def _edge_struct(
    is_trust: bool, source: Column, target: Column, share: Column
) -> Column:
    trust_flag = F.lit(is_trust).alias("is_trust")
    return F.struct(
        trust_flag, source.alias("node"), target.alias("onward"), share.alias("share")
    )


def _bucket_key(salt: Column) -> Column:
    """Build the salted join key. Non-hub nodes have a null salt and use a single bucket."""
    salt = F.coalesce(salt, F.lit(0)).alias("number")
    return F.struct("is_trust", "node", salt).alias("bundle")


def _propagate_ranks(
    graph: BucketedEdges, seeds_df: DataFrame, damping: float, max_error: float
) -> DataFrame:
    """Run power iteration to convergence. Contributions to a hub are aggregated map-side first.

    Each iteration multiplies the L1 error by at most ``damping``, so the latest change bounds the
    remaining error. Seeds start with the full rank mass, which then only needs to propagate.
    """
    restarts_df = seeds_df.withColumn("rank", F.col("rank") * (1 - damping))
    contraction = damping**_ITERATIONS_PER_CHECKPOINT
    ranks_df, error_bound = seeds_df, math.inf
    while error_bound >= max_error:
        previous_df = ranks_df
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions_df = graph.carry(ranks_df).withColumn(
                "rank", F.col("rank") * damping
            )
            grouped = contributions_df.unionByName(restarts_df).groupBy(
                "is_trust", "node"
            )
            ranks_df = grouped.agg(F.sum("rank").alias("rank"))
        ranks_df = materialize(ranks_df, "ranks")
        error_bound = contraction * min(
            error_bound, _l1_distance(previous_df, ranks_df) / (1 - contraction)
        )
        drop_scratch_tables(previous_df)
    return ranks_df


def _l1_distance(previous_df: DataFrame, current_df: DataFrame) -> float:
    """Sum the absolute changes in trust and distrust over all nodes."""
    signed_ranks_df = current_df.unionByName(
        previous_df.withColumn("rank", -F.col("rank"))
    )
    deltas_df = signed_ranks_df.groupBy("is_trust", "node").agg(
        F.abs(F.sum("rank")).alias("change")
    )
    return deltas_df.agg(F.sum("change")).first()[0] or 0.0
