"""Merge steps that identify Dimensions records missing from WoS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubweave.operators.records import select_required_columns, rename_columns
from pubweave.plans.merge.report import count_stage
from pubweave.plans.merge.stages import Merge
from pubweave.plans.steps.wos import IDENTIFYING_COLUMNS
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.layouts import DIMENSIONS
from pubweave.sources.tables import read_table


def project_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 11 Dimensions columns required for the merge."""
    return select_required_columns(
        read_table(spark, data_dir, "dim_records"), DIMENSIONS
    )


def rename_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the Dimensions columns to match the WoS schema."""
    return rename_columns(project_dimensions(spark, data_dir), DIMENSIONS)


def filter_dimensions_types(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Filter Dimensions records to articles."""
    merge = Merge.from_dimensions_table(spark, data_dir, rules)
    return merge.eligible_dimensions.select(*IDENTIFYING_COLUMNS)


def dedup_dimensions_title(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate eligible Dimensions records by exact title, keeping the first."""
    merge = Merge.from_dimensions_table(spark, data_dir, rules)
    return merge.prepared_dimensions.select(*IDENTIFYING_COLUMNS)


def anti_join_doi(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return prepared Dimensions records whose DOI is null or has no match in WoS."""
    return Merge.from_tables(spark, data_dir, rules).new_dimensions.select(
        *IDENTIFYING_COLUMNS
    )


def count_new_records(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count prepared Dimensions records with no DOI match in WoS."""
    return count_stage(
        Merge.from_tables(spark, data_dir, rules).new_dimensions, "new_records"
    )
