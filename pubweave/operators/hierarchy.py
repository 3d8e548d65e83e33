"""Transitive closure of parent-child hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join
from pubweave.workspace import replace_scratch_table


def ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return one row per (``member``, ``ancestor``) pair, counting each node as its own ancestor.

    A null or unknown parent ends a chain, and the members of a cycle are each other's ancestors.
    The search depth doubles on every iteration, so a chain of n levels takes log n iterations.
    """
    node_ids = nodes.select(F.col(node_col).alias("ancestor"))
    initial_paths = nodes.select(
        F.col(node_col).alias("member"),
        F.posexplode(F.array_distinct(F.array(node_col, parent_col))).alias(
            "hops", "ancestor"
        ),
    )
    paths = initial_paths.join(node_ids, "ancestor", "left_semi")
    depth = 1
    while not (frontier := paths.filter(F.col("hops") == depth)).isEmpty():
        extensions = paths.select(
            F.col("member").alias("via"),
            "ancestor",
            (F.col("hops") + depth).alias("hops"),
        )
        endpoints = frontier.select("member", F.col("ancestor").alias("via"))
        extended_paths = lookup_join(endpoints, extensions, ["via"])
        grouped = paths.unionByName(extended_paths.drop("via")).groupBy(
            "member", "ancestor"
        )
        paths = replace_scratch_table(
            paths, grouped.agg(F.min("hops").alias("hops")), "paths"
        )
        depth *= 2
    return paths.select("member", "ancestor")
