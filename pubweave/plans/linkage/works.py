"""Detect duplicate works that the merge's sequential deduplication steps miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import RECORD_KEY, record_priority
from pubweave.operators.components import connected_components, with_root
from pubweave.operators.joins import with_group_stats
from pubweave.operators.similarity import similar_by_words
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.workspace import materialize


def cluster_records(eligible: DataFrame, min_title_length: int = 30) -> DataFrame:
    """Cluster records that are transitively connected by bare DOI or cleaned title.

    Each record gets its cluster's head (the highest-priority record) and the ``cluster_size``.
    Short titles are not matched, since unrelated papers share them.

    Graph nodes are keys rather than records: each title maps to its minimum DOI, and its other
    DOIs are linked to that one. Only titles with multiple DOIs produce edges.
    """
    title = F.when(
        F.length("title_cleaned") >= min_title_length, F.col("title_cleaned")
    )
    keyed = eligible.select(
        *RECORD_KEY, bare_doi("doi").alias("doi"), title.alias("title")
    )
    with_min_doi = with_group_stats(
        keyed, ["title"], [F.min("doi").alias("least_doi")], "record_id"
    )
    node = F.coalesce("least_doi", "doi", F.concat(F.lit("title:"), "title"))
    records = materialize(
        with_min_doi.select(*RECORD_KEY, "doi", node.alias("node")), "work-keys"
    )

    clustered = with_root(
        records, connected_components(records.select("doi", "node")), "record_id"
    )
    stats = [F.min(record_priority()).alias("head"), F.count("*").alias("size")]
    return with_group_stats(clustered, ["root"], stats, "record_id").select(
        *RECORD_KEY,
        F.coalesce("head.database", "database").alias("head_database"),
        F.coalesce("head.record_id", "record_id").alias("head_record_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def find_near_duplicates(
    combined: DataFrame, threshold: float = 0.8, min_words: int = 5
) -> DataFrame:
    """Return all record pairs whose titles share at least ``threshold`` of their distinct words.

    The higher-priority record of each pair is side ``a``.
    """
    titles = combined.select(
        record_priority().alias("member"), F.col("article_title").alias("text")
    )
    return similar_by_words(titles, threshold, min_words).select(
        *(F.col(f"left.{name}").alias(f"{name}_a") for name in RECORD_KEY),
        *(F.col(f"right.{name}").alias(f"{name}_b") for name in RECORD_KEY),
        "similarity",
    )


def duplicate_clusters(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster all records of the same work through transitive DOI and title matches."""
    return cluster_records(Merge.from_tables(spark, data_dir, rules).eligible)


def near_duplicate_titles(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find likely duplicates whose titles differ in punctuation, spacing, markup or a word."""
    return find_near_duplicates(Merge.from_tables(spark, data_dir, rules).combined)
