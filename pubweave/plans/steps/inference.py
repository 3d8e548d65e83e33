"""Merge steps that parse delimited author lists and infer the corresponding-author flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import (
    split_author_entries,
    affiliation_contains_any,
)
from pubweave.operators.attribution import (
    aggregate_all_local,
    explode_authors,
    inferred_ca_flag,
)
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table


def split_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each author list and return its entry count and its first and last entries."""
    records = read_table(spark, data_dir, "dim_records")
    return records.withColumn(
        "split", split_author_entries("authors_affiliations")
    ).select(
        "record_id",
        F.array_size("split").alias("pieces"),
        F.element_at("split", 1).alias("first_piece"),
        F.element_at("split", -1).alias("last_piece"),
    )


def explode_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each author list into one row per entry."""
    return _authors(spark, data_dir).select("record_id", "author_pos", "piece")


def extract_name_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author entry with its parsed name and location."""
    return _authors(spark, data_dir).select(
        "record_id", "author_pos", "piece", "name", "location"
    )


def match_affiliation(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Match each author's location against the institution name; a missing location yields null."""
    is_local = affiliation_contains_any("location", rules.institution.phrases).alias(
        "is_local"
    )
    return _authors(spark, data_dir).select(
        "record_id", "author_pos", "location", is_local
    )


def all_authors_affiliated(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the author rows into one ``all_local`` flag per record."""
    return aggregate_all_local(_authors(spark, data_dir), rules.institution)


def attach_author_verdict(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Left join ``all_local`` onto the new Dimensions records; those without authors get null."""
    papers = Merge.from_tables(spark, data_dir, rules).new_dimensions.select(
        "record_id", "doi"
    )
    return papers.join(
        all_authors_affiliated(spark, data_dir, rules), "record_id", "left"
    )


def mark_inferred_author(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Derive ``institution_ca`` from ``all_local``. The result is true or null, never false."""
    ca_flag = inferred_ca_flag(F.col("all_local")).alias("institution_ca")
    return attach_author_verdict(spark, data_dir, rules).select(
        "record_id", "doi", ca_flag
    )


def infer_corresponding_author(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Infer ``institution_ca`` for each Dimensions record without exploding, as the merge does."""
    records = Merge.from_dimensions_table(spark, data_dir, rules).dimensions_records
    return records.select("record_id", "doi", "institution_ca")


def _authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_authors(
        read_table(spark, data_dir, "dim_records"), "authors_affiliations"
    )
