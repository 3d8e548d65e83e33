"""Merge steps for WoS, the primary source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubweave.functions.text import contains_any
from pubweave.operators.attribution import split_by_ca_flag
from pubweave.operators.records import select_required_columns, type_excluded
from pubweave.plans.merge.report import count_stage
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.layouts import WOS
from pubweave.sources.tables import read_table

IDENTIFYING_COLUMNS = ("record_id", "doi", "article_title", "document_type")


def project_wos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 17 WoS columns required for the merge."""
    return select_required_columns(read_table(spark, data_dir, "wos_records"), WOS)


def exclude_document_types(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Drop WoS records with an excluded document type; records without a type pass this step."""
    records = Merge.from_wos_table(spark, data_dir, rules).wos_records
    is_excluded = type_excluded(rules.wos_types, rules.exclude_by_substring)
    return records.filter(~is_excluded).select(*IDENTIFYING_COLUMNS)


def filter_wos_types(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Filter WoS records to articles and reviews."""
    return Merge.from_wos_table(spark, data_dir, rules).eligible_wos.select(
        *IDENTIFYING_COLUMNS
    )


def dedup_wos_title(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate eligible WoS records by exact title, keeping the first."""
    return Merge.from_wos_table(spark, data_dir, rules).prepared_wos.select(
        *IDENTIFYING_COLUMNS
    )


def contains_ignore_case(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the document type, email and reprint address match flags for each WoS record."""
    institution = rules.institution
    return read_table(spark, data_dir, "wos_records").select(
        "record_id",
        contains_any("document_type", rules.wos_types.include).alias("research_type"),
        contains_any("email_addresses", institution.email_needles).alias("local_email"),
        contains_any("reprint_addresses", institution.reprint_needles).alias(
            "local_reprint"
        ),
    )


def flag_corresponding_author(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``institution_ca`` and its input columns for each prepared WoS record."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return prepared.select(
        "record_id", "email_addresses", "reprint_addresses", "institution_ca"
    )


def split_matched(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the prepared WoS records with a local corresponding author."""
    return split_by_ca_flag(Merge.from_wos_table(spark, data_dir, rules).prepared_wos)[
        0
    ]


def split_unmatched(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the prepared WoS records without a local corresponding author."""
    return split_by_ca_flag(Merge.from_wos_table(spark, data_dir, rules).prepared_wos)[
        1
    ]


def known_dois(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ID and DOI of each prepared WoS record with a non-null DOI."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return prepared.select("record_id", "doi").dropna()


def count_ca_split(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the matched and unmatched WoS records."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return count_stage(prepared, "wos_matched", "wos_unmatched")


def count_known_dois(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the prepared WoS records that have a DOI."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return count_stage(prepared, "known_dois")
