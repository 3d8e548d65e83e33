"""Attribute papers to consortium members by corresponding author."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import locations
from pubweave.functions.status import RECORD_KEY, is_from_wos
from pubweave.operators.text_search import find_substring_matches
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table


def attribute_papers_to_members(
    combined: DataFrame,
    institution_rules: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per paper and attributed member, with the attribution ``basis``.

    A WoS paper is ``stated`` for a member if any of its email or reprint patterns matches,
    case-insensitively. A Dimensions paper is ``inferred`` if it has at least one location and
    every location contains one of the member's affiliation patterns. ``passthrough_cols`` lists
    extra paper columns to include in the output.
    """
    wos_evidence = F.array(
        _evidence("email", F.upper("email_addresses")),
        _evidence("reprint", F.upper("reprint_addresses")),
    )
    dim_evidence = F.transform(
        F.array_distinct(locations("addresses")),
        lambda text: _evidence("affiliation", text),
    )
    paper_cols = [*RECORD_KEY, *passthrough_cols]
    evidence_df = (
        combined.select(
            *paper_cols,
            F.when(is_from_wos(), wos_evidence)
            .otherwise(dim_evidence)
            .alias("evidence"),
        )
        .withColumn(
            "needed", F.when(is_from_wos(), 1).otherwise(F.array_size("evidence"))
        )
        .select(
            *paper_cols,
            "needed",
            F.posexplode_outer("evidence").alias("text_no", "item"),
        )
        .select(*paper_cols, "needed", "text_no", "item.*")
    )
    is_case_sensitive = F.col("evidence") == "affiliation"
    patterns = institution_rules.select(
        F.col("evidence").alias("scope"),
        F.when(is_case_sensitive, F.col("needle"))
        .otherwise(F.upper("needle"))
        .alias("needle"),
        F.col("institution_id").alias("label"),
    )
    return (
        find_substring_matches(evidence_df, patterns, [*RECORD_KEY, "text_no"])
        .groupBy(*paper_cols, "needed", F.col("label").alias("institution_id"))
        .agg(F.count_distinct("text_no").alias("matched"))
        .filter(F.col("matched") >= F.col("needed"))
        .select(*paper_cols, "institution_id")
        .withColumn("basis", F.when(is_from_wos(), "stated").otherwise("inferred"))
    )


def attribute_all_institutions(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Attribute corresponding authors for all members in one run, using ``institution_rules``."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return attribute_papers_to_members(
        combined, read_table(spark, data_dir, "institution_rules")
    )


def _evidence(scope: str, text: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), text.alias("text"))
