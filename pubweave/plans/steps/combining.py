"""Merge steps that combine the WoS and Dimensions records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubweave.functions.status import RECORD_KEY, is_inferred
from pubweave.operators.records import union_by_name
from pubweave.plans.merge.report import count_stage
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules


def tag_source(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's source name and source-specific ID."""
    records = Merge.from_tables(spark, data_dir, rules).records
    return records.select(*RECORD_KEY, "wos_id", "dimensions_url")


def normalize_doi(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's normalised DOI, as used for matching."""
    return Merge.from_tables(spark, data_dir, rules).records.select(*RECORD_KEY, "doi")


def normalize_title(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's original and cleaned title."""
    records = Merge.from_tables(spark, data_dir, rules).records
    return records.select(*RECORD_KEY, "article_title", "title_cleaned")


def union_sources(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Union the prepared WoS records with the new Dimensions records."""
    merge = Merge.from_tables(spark, data_dir, rules)
    return union_by_name(merge.prepared_wos, merge.new_dimensions)


def dedup_cleaned_title(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate by cleaned title, keeping the highest-priority record."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return combined.select(*RECORD_KEY, "doi", "article_title", "title_cleaned")


def flag_suspicious(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Flag merged records whose titles suggest editorial content."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return combined.select(*RECORD_KEY, "title_cleaned", "suspicious")


def filter_inferred(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the full records of papers with an inferred local corresponding author."""
    return Merge.from_tables(spark, data_dir, rules).added_dimensions.filter(
        is_inferred()
    )


def count_combined(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the papers in the publication list."""
    return count_stage(Merge.from_tables(spark, data_dir, rules).combined, "combined")


def count_inferred(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count merged records with an inferred local corresponding author."""
    return count_stage(Merge.from_tables(spark, data_dir, rules).combined, "inferred")


def sum_suspicious(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count merged records flagged as possible non-articles."""
    return count_stage(Merge.from_tables(spark, data_dir, rules).combined, "suspicious")


def count_unresolved(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count merged records whose corresponding author requires a manual lookup."""
    return count_stage(Merge.from_tables(spark, data_dir, rules).combined, "unresolved")
