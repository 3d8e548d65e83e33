"""Jobs that run all or part of the merge on the consolidated record tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import all_authors_affiliated_with
from pubweave.functions.status import RECORD_KEY, is_from_wos
from pubweave.operators.attribution import inferred_ca_flag
from pubweave.operators.ordering import number_lines
from pubweave.operators.records import union_by_name
from pubweave.plans.merge.deliveries import (
    COMBINED,
    MATCHED,
    UNMATCHED,
    deliver_all,
    deliver_combined,
    write_wos_outputs,
)
from pubweave.plans.merge.report import run_report
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.csv_output import read_csv
from pubweave.sources.tables import write_table
from pubweave.workspace import resolve_output_dir

VERDICT_COLUMNS = ("title_cleaned", "institution_ca", "suspicious")

# Matches the example institution's short names and town, excluding three unrelated organisations.
EXAMPLE_PATTERN = "(?<!University of )Tarvenna(?! Board)|Oskmere(?! Seed)|tarvenna state univ(ersity)?"


def prepare_wos(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean and flag the WoS records, and write the matched and unmatched lists."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return write_wos_outputs(prepared, resolve_output_dir(spark, output_dir))


def new_dimensions_records(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find the Dimensions articles missing from WoS, inferring local corresponding authors."""
    return Merge.from_tables(spark, data_dir, rules).new_dimensions


def merge_publications(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the deduplicated publication list from both sources."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return deliver_combined(combined, resolve_output_dir(spark, output_dir))


def deliver_in_load_order(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
    rows_per_file: int = 5_000,
) -> DataFrame:
    """Write the three lists as CSV in load order, then read them back with row positions."""
    output_dir = resolve_output_dir(spark, output_dir)
    merge = Merge.from_tables(spark, data_dir, rules)
    deliver_all(merge, output_dir, rows_per_file)
    outputs = {
        "matched": (MATCHED, merge.prepared_wos),
        "unmatched": (UNMATCHED, merge.prepared_wos),
        "combined": (COMBINED, merge.combined),
    }
    # Multiline CSV files are not splittable, so a single task reads each file in row order.
    csv_dfs = (
        read_csv(
            spark, output_dir, folder, records.drop("record_id").schema
        ).withColumns({"list_name": F.lit(name), "file": F.col("_metadata.file_name")})
        for name, (folder, records) in outputs.items()
    )
    output_columns = (
        "database",
        "wos_id",
        "dimensions_url",
        "doi",
        "article_title",
        "publication_year",
    )
    rows = union_by_name(*csv_dfs).select(
        "list_name", "file", *output_columns, "institution_ca"
    )
    numbered = number_lines(rows, "list_name", "file", "list_position")
    return numbered.select(
        "list_name", "list_position", *output_columns, "institution_ca"
    )


def merge_report(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the records that a merge keeps, infers, flags and leaves for manual lookup."""
    return run_report(Merge.from_tables(spark, data_dir, rules))


def merge_one_source(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Build the publication list from each source independently."""
    runs = {
        "wos_only": Merge.from_wos_table(spark, data_dir, rules),
        "dimensions_only": Merge.from_dimensions_table(spark, data_dir, rules),
    }
    results = (
        merge.combined.withColumn("run_name", F.lit(name))
        for name, merge in runs.items()
    )
    return union_by_name(*results).select(
        "run_name", *RECORD_KEY, "doi", "article_title", *VERDICT_COLUMNS
    )


def merge_with_corrections(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Build the publication list with all four optional corrections enabled."""
    return Merge.from_tables(spark, data_dir, rules.corrected()).combined.select(
        *RECORD_KEY, "doi", "article_title", "document_type", *VERDICT_COLUMNS
    )


def merge_with_affiliation_pattern(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Write the publication list using a regular expression to match affiliations.

    ``pattern`` defaults to the one in ``rules``, then to ``EXAMPLE_PATTERN``. For comparison, the
    result includes ``default_ca``, the flag produced by matching the institution's literal names.
    """
    institution = rules.institution
    pattern = (
        (institution.affiliation_pattern or EXAMPLE_PATTERN)
        if pattern is None
        else pattern
    )
    regex_institution = replace(
        institution, affiliation=(), affiliation_pattern=pattern
    )
    publications = merge_publications(
        spark, data_dir, replace(rules, institution=regex_institution), output_dir
    )
    name_based_flag = inferred_ca_flag(
        all_authors_affiliated_with(
            "addresses", institution.names, rules.require_parsed_authors
        )
    )
    default_ca = F.when(is_from_wos(), F.col("institution_ca")).otherwise(
        name_based_flag
    )
    output_columns = (
        "doi",
        "article_title",
        "addresses",
        "institution_ca",
        default_ca.alias("default_ca"),
    )
    return publications.select(*RECORD_KEY, *output_columns, "suspicious")


def eligible_records(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both sources' research records in one schema, including duplicates, for auditing."""
    staged = Merge.from_tables(spark, data_dir, rules).eligible.select(
        *RECORD_KEY,
        "doi",
        "article_title",
        "title_cleaned",
        "source_title",
        "publisher",
        "publication_year",
        "document_type",
        "open_access",
        "author_full_names",
        "addresses",
    )
    return write_table(
        staged, resolve_output_dir(spark, output_dir), "eligible_records"
    )
