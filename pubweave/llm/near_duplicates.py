"""Near-duplicate document clustering using LSH banding over min-max hash signatures.

Identical shingle sets are deduplicated first. Sets that match in a band share a bucket, and no
bucket is ever expanded into all of its pairs:

1. Every member is compared with one pivot from its bucket. This resolves most buckets, however
   large, in linear time.
2. In a bucket that still spans several components, a set is pruned if too few of its shingles
   occur in other components to meet the threshold. This resolves documents that only share a
   passage.
3. The remaining sets are compared exactly, in bounded-size tiles that return only spanning
   edges. Members of the largest component aren't compared with each other.

Every similar pair that shares a bucket thus ends up in one component, and every edge is verified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import to_list_array, apply_text_udf
from pubweave.llm.shingle_sets import link_tile, shingle_sets, compute_text_signatures
from pubweave.operators.components import connected_components, with_root
from pubweave.operators.joins import broadcast_if_small, lookup_join, with_group_stats
from pubweave.session import shuffle_partitions
from pubweave.workspace import drop_scratch_tables, materialize, replace_scratch_table

_BROADCAST_IDS = 1_000_000
_SETS_PER_STRIPE = 1_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``. The signature has ``2 * permutations`` values, in bands of
    ``band_rows``. With the defaults, the probability that a pair shares no band is 5e-6 at the
    threshold and 5e-8 at 80 percent. Each side of a tile has about ``stripe_shingles`` shingles.
    """

    width: int = 5
    percent: int = 75
    permutations: int = 64
    band_rows: int = 4
    stripe_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.permutations % self.band_rows or not 0 < self.percent <= 100:
            raise ValueError(
                "band_rows must divide permutations, and percent be from 1 to 100"
            )

    def allows(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether the intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size.cast("long") >= self.percent * union_size.cast(
            "long"
        )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the minimum ``doc_id``, of any sortable type, in the connected component,
    and that document is the one kept. Texts of any length are processed in full: they are split on
    ASCII whitespace, and A to Z are lowercased.

    A text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Matching uses only the text: rows that share an id each get the
    result for their own text. Other columns are ignored.
    """
    return _assign_representatives(docs, settings).select(
        "own.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("own.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum id in each component of :func:`group_near_duplicates`.

    Rows are keyed by id and text, so a unique text is kept even if another row with its id is
    dropped. Rows with the same key are deduplicated, and a hash of the text breaks other ties
    within a component.

    The keys of dropped or repeated rows are computed first. If they are few enough to broadcast,
    all other rows are kept without a shuffle. Otherwise the rows are shuffled once.
    """
    is_representative = F.bool_and(F.col("own") == F.col("first")).alias("kept")
    key_stats = (
        _assign_representatives(docs, settings)
        .groupBy("own")
        .agg(is_representative, F.count("*").alias("rows"))
    )
    duplicate_keys = materialize(
        key_stats.filter("NOT kept OR rows > 1"), "listed-rows"
    )
    has_repeats = not duplicate_keys.filter("kept").isEmpty()
    duplicate_keys = broadcast_if_small(duplicate_keys, _BROADCAST_IDS)
    join_condition = _document_key(docs) == duplicate_keys["own"]
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    if not has_repeats:
        return unique_docs
    repeated_docs = docs.join(
        duplicate_keys, join_condition & duplicate_keys["kept"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _document_key(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def _assign_representatives(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's key (``own``), shingle count (``size``) and representative (``first``).

    Each distinct shingle set is a ``node``, identified by the row id of one of its rows.
    """
    signature_columns = apply_text_udf(
        docs,
        lambda texts: compute_text_signatures(
            texts, settings.width, settings.permutations, settings.band_rows
        ),
        "size long, digest binary, bands array<long>",
    )
    signatures = (
        docs.select(_document_key(docs).alias("own"), "text")
        .withColumns(signature_columns)
        .drop("text")
    )
    signatures = materialize(
        signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    valid_digest = F.when(
        F.col("own.doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")
    )
    representative_aggs = [F.min("row").alias("node"), F.min("own").alias("first")]
    assignments = with_group_stats(
        signatures.withColumn("digest", valid_digest),
        ["digest"],
        representative_aggs,
        "row",
    )
    assignments = assignments.select(
        "own",
        "size",
        F.coalesce("node", "row").alias("node"),
        F.coalesce("first", "own").alias("first"),
        F.when(F.col("node") == F.col("row"), F.col("bands")).alias("bands"),
    )
    members = replace_scratch_table(signatures, assignments, "members")

    nodes = members.filter(F.col("bands").isNotNull())
    components = _cluster_similar_sets(docs, nodes, settings)
    linked_nodes = components.select(
        "root", F.explode(F.array("node", "root")).alias("node")
    ).distinct()
    linked_nodes = linked_nodes.join(nodes.select("node", "first"), "node")
    groups = with_group_stats(
        linked_nodes, ["root"], [F.min("first").alias("least")], salt_by="node"
    )
    joined = lookup_join(
        members, materialize(groups.select("node", "least"), "groups"), ["node"]
    )
    return joined.select("own", "size", F.coalesce("least", "first").alias("first"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and ``node``, excluding the ``pivot`` (its smallest set)."""
    entries = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    # Break ties on size with a hash fraction, which keeps this a fast, fixed-width aggregate.
    sort_key = F.col("size") + F.pmod(F.xxhash64("node"), 1 << 30) / (1 << 30)
    pivots = entries.groupBy("bucket").agg(
        F.min_by("node", sort_key).alias("pivot"),
        F.min("size").alias("pivot_size"),
        F.count("*").alias("entries"),
    )
    shared_buckets = lookup_join(
        entries, pivots.filter("entries > 1").drop("entries"), ["bucket"], "inner"
    )
    return materialize(shared_buckets.filter("node != pivot"), "buckets")


def _cluster_similar_sets(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    buckets = _find_shared_buckets(nodes)
    sets = _fetch_shingle_sets(docs, nodes, buckets, settings.width)
    components = connected_components(_find_pivot_links(buckets, sets, settings))
    entries = with_root(buckets.select("bucket", "node"), components)
    unresolved = materialize(_filter_multi_root_buckets(entries), "unsettled")
    if not unresolved.isEmpty():
        edges = _find_tile_links(
            _find_link_candidates(unresolved, sets, settings), sets, settings
        )
        components = connected_components(components.unionByName(edges))
    drop_scratch_tables(buckets, sets, unresolved)
    return components


def _fetch_shingle_sets(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` in a shared bucket; no other set is materialized."""

    def compute_shingles(texts: pa.Array) -> tuple[pa.Array]:
        hashes, offsets = shingle_sets(texts, width)
        return (to_list_array(hashes.view(np.int64), offsets),)

    candidate_nodes = buckets.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.select("node", "own").join(candidate_nodes, "node"), "candidates"
    )
    texts = docs.select(_document_key(docs).alias("own"), "text")
    shingle_columns = apply_text_udf(docs, compute_shingles, "shingles array<long>")
    sets = texts.join(
        broadcast_if_small(candidate_keys, _BROADCAST_IDS), "own"
    ).withColumns(shingle_columns)
    return materialize(sets.select("node", "shingles").distinct(), "shingle-sets")


def _find_pivot_links(
    buckets: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    size_filtered = buckets.filter(settings.allows(F.col("pivot_size"), F.col("size")))
    # A member has few pivots. Join its set first so that a skewed pivot is split by actual workload.
    pairs = size_filtered.select("node", "pivot").distinct().join(sets, "node")
    pairs = lookup_join(pairs, sets.toDF("pivot", "pivot_shingles"), ["pivot"], "inner")
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    is_similar = (
        100 + settings.percent
    ) * intersection_size >= settings.percent * total_size
    return pairs.filter(is_similar).select("node", "pivot")


def _filter_multi_root_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple roots. Buckets with the same minimum root form a ``pool``."""
    root_range_aggs = [F.min("root").alias("pool"), F.max("root").alias("highest")]
    with_root_range = with_group_stats(
        entries, ["bucket"], root_range_aggs, salt_by="node"
    )
    return with_root_range.filter("pool != highest").drop("highest")


def _find_link_candidates(
    unresolved: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return, per ``pool``, the sets with enough shingles in other components to possibly match."""
    node_shingles = unresolved.select("node", "root").distinct().join(sets, "node")
    node_shingles = node_shingles.withColumn("size", F.size("shingles")).select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("several")
    )
    shared_shingles = lookup_join(
        node_shingles, shingle_stats.filter("several"), ["shingle"], "inner"
    )
    candidates = (
        shared_shingles.groupBy("node")
        .agg(F.count("*").alias("shared"), F.min("size").alias("size"))
        .filter(settings.allows(F.col("shared"), F.col("size")))
    )
    entries = unresolved.drop("pool").join(materialize(candidates, "hopeful"), "node")
    return materialize(
        _filter_multi_root_buckets(entries)
        .select("pool", "node", "root", "size")
        .distinct(),
        "pools",
    )


def _find_tile_links(
    pools: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find edges between the component roots in each pool.

    Each pool is partitioned into stripes, with those of its largest component last. A tile is a
    pair of stripes, the first of which never belongs to the largest component.
    """
    set_load = F.greatest(
        F.col("size") / settings.stripe_shingles, F.lit(1 / _SETS_PER_STRIPE)
    )
    component_loads = pools.groupBy("pool", "root").agg(
        F.sum(set_load.cast("decimal(18, 6)")).alias("load")
    )
    stripe_counts = component_loads.groupBy("pool").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil(F.max("load")).cast("int").alias("major"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("minor"),
    )
    in_largest = F.col("root") == F.col("largest")
    n_minor = F.col("minor")
    n_major = F.col("major")
    node_hash = F.hash("node")
    stripe = F.when(in_largest, n_minor + F.pmod(node_hash, n_major)).otherwise(
        F.pmod(node_hash, n_minor)
    )
    partner_stripes = F.sequence(
        F.lit(0), F.when(in_largest, n_minor).otherwise(n_minor + n_major) - 1
    )
    tiles = (
        lookup_join(pools, stripe_counts, ["pool"], "inner")
        .join(sets, "node")
        .withColumn("partner", F.explode(partner_stripes))
        .select(
            "pool",
            F.least(stripe, "partner").alias("low"),
            F.greatest(stripe, "partner").alias("high"),
            (stripe <= F.col("partner")).alias("left"),
            (stripe >= F.col("partner")).alias("right"),
            "root",
            "shingles",
        )
    )
    # An explicit partition count stops adaptive query execution from coalescing the tiles.
    tile_key = ["pool", "low", "high"]
    percent = settings.percent
    grouped = tiles.repartition(
        shuffle_partitions(pools.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return grouped.applyInArrow(
        lambda tile: link_tile(tile, percent), "node long, root long"
    )
