"""Distributed connected components for graphs of any diameter and component size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join, with_group_stats
from pubweave.session import register_pickle_by_value
from pubweave.workspace import materialize, replace_scratch_table

_BATCHES_PER_CHUNK = 100

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same atomic type. Roots have no output row of their own, and
    edges with a null endpoint are ignored.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). A chain of n nodes
    takes about log n iterations, the edge count never grows, and no step collects a node's
    neighbours in one task. Between iterations, each task contracts its local edges into stars.
    """
    contracted = materialize(_contract_edges(edges), "links")
    while not _is_star_forest(contracted):
        contracted = replace_scratch_table(
            contracted, _contract_edges(_small_star(_large_star(contracted))), "links"
        )
    return contracted


def with_root(
    df: DataFrame, components: DataFrame, scatter_nulls_by: str | None = None
) -> DataFrame:
    """Add the ``root`` of each row's ``node``; an isolated node is its own root."""
    joined = lookup_join(df, components, ["node"], scatter_nulls_by=scatter_nulls_by)
    return joined.withColumn("root", F.coalesce("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that the root points to, if any."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges.withColumnRenamed("root", "via"), min_roots, ["via"])
    return joined.select("node", F.coalesce("least", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    stars = with_group_stats(
        edges, ["node"], [F.min("root").alias("least")], salt_by="root"
    )
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return stars.select(source.alias("node"), "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("end", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.min("end").alias("end"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("uses") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
        .toDF("node", "root")
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    return canonical_edges.mapInArrow(_contract_edge_batches, canonical_edges.schema)


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars one bounded chunk at a time, preserving connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.chunked_array(
            [batch.column(index) for index in (0, 1) for batch in chunk]
        )
        vertices = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, vertices).to_numpy().reshape(2, -1)
        roots = least_connected(src, dst, len(vertices))
        non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
        yield pa.record_batch(
            {"node": vertices.take(non_roots), "root": vertices.take(roots[non_roots])}
        )


def least_connected(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
