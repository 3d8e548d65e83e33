"""Audits that trace input records through the merge's filter steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join, with_group_stats
from pubweave.operators.records import union_by_name
from pubweave.plans.merge.fates import FILTER_STEPS, KEPT, trace_record_outcomes
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules


def count_document_types(merge: Merge) -> DataFrame:
    """Count input and output records per source and exact type, with its ``admitted`` flag."""
    group_keys = ["database", "document_type"]
    input_df = merge.records.select(*group_keys, "admitted")
    output_df = merge.combined.select(*group_keys, F.lit(True).alias("kept"))
    return (
        union_by_name(input_df, output_df)
        .groupBy(*group_keys)
        .agg(
            F.count("admitted").alias("records"),
            F.bool_or("admitted").alias("admitted"),
            F.count("kept").alias("combined"),
        )
    )


def summarise_export_outcomes(merge: Merge) -> DataFrame:
    """Count the previously seen, dropped and retained records in each export file.

    The merge must carry ``export_id``. A record counts as ``seen_before`` if its source ID
    also appears under a lower ``export_id``.
    """
    group_keys = ["database", "export_id"]
    source_ids = merge.records.select(
        *group_keys,
        "record_id",
        F.coalesce("wos_id", "dimensions_url").alias("source_id"),
    )
    duplicates = with_group_stats(
        source_ids,
        ["database", "source_id"],
        [F.min("export_id").alias("first")],
        "record_id",
    ).filter(F.col("first") < F.col("export_id"))
    outcome = F.col("fate")
    return (
        union_by_name(
            trace_record_outcomes(merge).select(*group_keys, "fate"),
            duplicates.select(*group_keys, "first"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("fate").alias("records"),
            F.count("first").alias("seen_before"),
            *(
                F.count_if(outcome == step).alias(f"dropped_{step}")
                for step in FILTER_STEPS
            ),
            F.count_if(outcome == KEPT).alias("kept"),
        )
    )


def list_known_dois(merge: Merge) -> DataFrame:
    """Return each DOI covered by WoS with its number of matching Dimensions records."""
    dim_counts = merge.dimensions_records.groupBy("doi").agg(
        F.count("*").alias("dim_rows")
    )
    return (
        merge.known_dois.drop("stated_ca")
        .join(dim_counts, "doi", "left")
        .fillna(0, ["dim_rows"])
    )


def find_reintroduced_records(merge: Merge) -> DataFrame:
    """Return retained Dimensions records that share a DOI with a rejected WoS record.

    DOIs are deduplicated against prepared WoS records only, so an editorial that WoS classifies
    correctly is reintroduced if Dimensions classifies it as an article.
    """
    # These DOIs have no prepared WoS record, so any admitted record was dropped by title.
    rejection = F.struct(
        F.col("record_id").alias("wos_record_id"),
        F.col("document_type").alias("wos_document_type"),
        F.when(F.col("admitted"), "title").otherwise("type").alias("wos_fate"),
    )
    rejected_df = merge.wos_records.groupBy("doi").agg(F.min(rejection).alias("first"))
    return lookup_join(merge.added_dimensions, rejected_df, ["doi"], "inner").select(
        F.col("record_id").alias("dim_record_id"),
        "doi",
        "article_title",
        "suspicious",
        "first.*",
    )


def document_type_census(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each document type is admitted and how many of its records are retained."""
    return count_document_types(Merge.from_tables(spark, data_dir, rules))


def export_funnel(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report each export file's overlap with earlier files and its drop counts per filter step."""
    return summarise_export_outcomes(
        Merge.from_tables(spark, data_dir, rules, carry=["export_id"])
    )


def known_doi_registry(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """List the DOIs covered by WoS and how many Dimensions records each would exclude."""
    return list_known_dois(Merge.from_tables(spark, data_dir, rules))


def rejected_records_returning(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find rejected WoS records that were reintroduced through Dimensions."""
    return find_reintroduced_records(Merge.from_tables(spark, data_dir, rules))
