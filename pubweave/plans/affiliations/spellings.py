"""Affiliation frequencies and spelling variants, for writing an institution's matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import places
from pubweave.operators.text_search import within_edit_distance
from pubweave.sources.tables import read_table


def find_frequent_places(dim_records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return affiliations that account for at least ``min_share`` of all mentions.

    Counts are exact. Map-side aggregation already reduces the mentions to each task's distinct
    affiliations, and the total reuses the same shuffle.
    """
    mention_counts = (
        dim_records.select(F.explode(places("authors_affiliations")).alias("place"))
        .groupBy("place")
        .agg(F.count("*").alias("mentions"))
    )
    total_mentions = mention_counts.agg(F.sum("mentions")).scalar()
    return mention_counts.withColumn("total_mentions", total_mentions).filter(
        F.col("mentions") / F.col("total_mentions") >= min_share
    )


def find_spelling_variants(
    dim_records: DataFrame, institutions: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match affiliations to member names case-insensitively, excluding exact spellings."""
    exact_names = institutions.select(F.col("institution_name").alias("place"))
    record_places = F.array_distinct(places("authors_affiliations"))
    unmatched_places = (
        dim_records.select(F.explode(record_places).alias("place"))
        .groupBy("place")
        .agg(F.count("*").alias("records"))
        .join(exact_names, "place", "left_anti")
        .withColumn("text", F.lower("place"))
    )
    lowercase_names = institutions.select(
        "institution_id", F.lower("institution_name").alias("name")
    )
    fuzzy_matches = within_edit_distance(
        unmatched_places, lowercase_names, max_distance
    )
    return fuzzy_matches.select("place", "institution_id", "distance", "records")


def frequent_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent affiliation strings, as a starting point for writing rules."""
    return find_frequent_places(read_table(spark, data_dir, "dim_records"))


def affiliation_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt or differently cased member names, which exact-match inference misses."""
    dim_records = read_table(spark, data_dir, "dim_records")
    return find_spelling_variants(
        dim_records, read_table(spark, data_dir, "institutions")
    )
