"""Consistency checks across sources and between DOIs and titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import (
    RECORD_KEY,
    from_dimensions,
    is_from_wos,
    record_priority,
)
from pubweave.functions.text import journal_key
from pubweave.operators.joins import with_group_stats
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules


def pair_sources_by_doi(eligible: DataFrame, *fields: Column | str) -> DataFrame:
    """Return one row per DOI found in both sources, with each source's first record as a struct.

    The structs ``wos`` and ``dim`` contain ``record_id`` and ``fields``. Using a single aggregation
    instead of a join means heavily skewed DOIs are reduced map-side, before the shuffle.
    """
    record = F.struct("record_id", *fields)
    return (
        eligible.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(
            F.min(F.when(is_from_wos(), record)).alias("wos"),
            F.min(F.when(from_dimensions(), record)).alias("dim"),
        )
        .dropna(subset=["wos", "dim"])
    )


def find_source_conflicts(eligible: DataFrame) -> DataFrame:
    """Return DOIs whose title, journal or year differs between sources. Nulls never conflict."""
    compared_fields = {
        "title": F.col("title_cleaned"),
        "journal": journal_key("source_title"),
        "year": F.col("publication_year"),
    }
    pairs = pair_sources_by_doi(
        eligible, *(value.alias(name) for name, value in compared_fields.items())
    )
    conflict_flags = [
        (F.col("wos")[name] != F.col("dim")[name])
        .eqNullSafe(True)
        .alias(f"{name}_differs")
        for name in compared_fields
    ]
    return pairs.select(
        "doi",
        F.col("wos.record_id").alias("wos_record_id"),
        F.col("dim.record_id").alias("dim_record_id"),
        *conflict_flags,
    ).filter("title_differs OR journal_differs OR year_differs")


def map_publisher_names(eligible: DataFrame) -> DataFrame:
    """Map each WoS publisher name to the most frequent Dimensions name among shared DOIs."""
    pair_counts = (
        pair_sources_by_doi(eligible, "publisher")
        .select(
            F.col("wos.publisher").alias("wos_publisher"),
            F.col("dim.publisher").alias("dim_publisher"),
        )
        .dropna()
        .groupBy("wos_publisher", "dim_publisher")
        .count()
    )
    most_frequent_first = F.struct(-F.col("count"), "dim_publisher")
    return (
        pair_counts.groupBy("wos_publisher")
        .agg(
            F.min_by("dim_publisher", most_frequent_first).alias("dim_publisher"),
            F.max("count").alias("votes"),
            F.sum("count").alias("shared_dois"),
        )
        .withColumn("agreement", F.col("votes") / F.col("shared_dois"))
    )


def find_ambiguous_titles(eligible: DataFrame) -> DataFrame:
    """Return cleaned titles with multiple distinct DOIs, which the merge treats as duplicates."""
    return (
        eligible.filter(F.col("title_cleaned").isNotNull())
        .groupBy("title_cleaned")
        .agg(
            F.count_distinct("doi").alias("dois"),
            F.min("doi").alias("first_doi"),
            F.count("*").alias("records"),
            F.count_if(is_from_wos()).alias("wos_rows"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
        )
        .filter(F.col("dois") > 1)
    )


def find_duplicate_dois(combined: DataFrame) -> DataFrame:
    """Return merged records that share a bare DOI, flagging one per group as ``preferred``."""
    papers = combined.select(
        *RECORD_KEY, bare_doi("doi").alias("bare_doi"), "doi", "article_title"
    ).dropna(subset=["bare_doi"])
    stats = [F.count("*").alias("copies"), F.min(record_priority()).alias("best")]
    return (
        with_group_stats(papers, ["bare_doi"], stats, salt_by="record_id")
        .filter(F.col("copies") > 1)
        .select(
            *papers.columns,
            "copies",
            (record_priority() == F.col("best")).alias("preferred"),
        )
    )


def source_conflicts_by_doi(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find papers whose title, journal or year differs between the two sources."""
    return find_source_conflicts(Merge.from_tables(spark, data_dir, rules).eligible)


def publisher_crosswalk(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Map WoS publisher and imprint names to their Dimensions equivalents."""
    return map_publisher_names(Merge.from_tables(spark, data_dir, rules).eligible)


def titles_with_many_dois(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find titles that the merge deduplicates even though their DOIs differ."""
    return find_ambiguous_titles(Merge.from_tables(spark, data_dir, rules).eligible)


def repeated_dois_after_merge(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicates left after the merge because their titles differ or a DOI was wrapped."""
    return find_duplicate_dois(Merge.from_tables(spark, data_dir, rules).combined)
