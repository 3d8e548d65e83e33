"""Derive each organisation's corresponding-author rules from papers found in both sources.

If Dimensions lists a single affiliation for all of a paper's authors, it must be the corresponding
author's. The paper's WoS email domain and reprint address can then be mapped to that organisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import (
    email_domains,
    places,
    extract_reprint_organisations,
)
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import lookup_join, with_group_stats
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table
from pubweave.workspace import materialize

_PATTERN_COLUMNS = ["evidence", "needle"]
_RULE_COLUMNS = ["place", *_PATTERN_COLUMNS]


def find_single_affiliation_papers(merge: Merge) -> DataFrame:
    """Return the ``place`` and candidate patterns (``needles``) of each single-affiliation paper.

    Uses the first record per DOI from each source.
    """
    domains = F.transform(
        email_domains("email_addresses"), lambda domain: F.concat(F.lit("@"), domain)
    )
    patterns = F.concat(
        _to_pattern_structs("email", domains),
        _to_pattern_structs(
            "reprint", extract_reprint_organisations("reprint_addresses")
        ),
    )
    wos_patterns = merge.prepared_wos.select(
        "doi", "record_id", patterns.alias("needles")
    )
    dim_affiliations = merge.eligible_dimensions.withColumn(
        "places", F.array_distinct(places("addresses"))
    )
    single_affiliation = F.when(F.size("places") == 1, F.get("places", 0)).alias(
        "place"
    )
    wos, dimensions = (
        keep_first(records.dropna(subset=["doi"]), ["doi"], ["record_id"])
        for records in (
            wos_patterns,
            dim_affiliations.select("doi", "record_id", single_affiliation),
        )
    )
    return wos.join(dimensions.dropna(subset=["place"]), "doi").select(
        "place", "needles"
    )


def derive_rules(
    papers: DataFrame, min_papers: int = 3, min_percent: int = 80
) -> DataFrame:
    """Select each organisation's patterns that meet the support and precision thresholds.

    A pattern must occur in at least ``min_papers`` of the organisation's papers, and those must
    make up at least ``min_percent`` of all papers with the pattern. ``needle_precision`` is that
    fraction, and ``needle_recall`` is the fraction of the organisation's papers with the pattern.
    """
    pattern_counts = (
        papers.select("place", F.inline("needles")).groupBy(*_RULE_COLUMNS).count()
    )
    pattern_stats = with_group_stats(
        pattern_counts,
        _PATTERN_COLUMNS,
        [F.sum("count").alias("anywhere")],
        salt_by="place",
    )
    count = F.col("count")
    total_count = F.col("anywhere")
    selected_rules = pattern_stats.filter(
        (count >= min_papers) & (100 * count >= min_percent * total_count)
    )
    paper_counts = papers.groupBy("place").agg(F.count("*").alias("of_place"))
    return lookup_join(selected_rules, paper_counts, ["place"], "inner").select(
        *_RULE_COLUMNS,
        count.alias("papers"),
        (count / total_count).alias("needle_precision"),
        (count / F.col("of_place")).alias("needle_recall"),
    )


def flag_known_rules(
    derived_rules: DataFrame, institutions: DataFrame, member_rules: DataFrame
) -> DataFrame:
    """Flag a rule as ``known`` if a member whose name exactly matches ``place`` already has it."""
    known_rules = member_rules.join(institutions, "institution_id").select(
        F.col("institution_name").alias("place"),
        "evidence",
        F.lower("needle").alias("needle"),
        F.lit(True).alias("known"),
    )
    return derived_rules.join(known_rules.distinct(), _RULE_COLUMNS, "left").fillna(
        False, "known"
    )


def derive_institution_rules(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    min_papers: int = 3,
    min_percent: int = 80,
) -> DataFrame:
    """Derive every organisation's email and reprint rules so sites don't have to write them."""
    papers = materialize(
        find_single_affiliation_papers(Merge.from_tables(spark, data_dir, rules)),
        "papers",
    )
    member_tables = (
        read_table(spark, data_dir, name)
        for name in ("institutions", "institution_rules")
    )
    return flag_known_rules(
        derive_rules(papers, min_papers, min_percent), *member_tables
    )


def _to_pattern_structs(evidence_type: str, patterns: Column) -> Column:
    evidence_col = F.lit(evidence_type).alias("evidence")
    patterns_or_empty = F.coalesce(patterns, F.array())
    return F.transform(
        patterns_or_empty,
        lambda pattern: F.struct(evidence_col, pattern.alias("needle")),
    )
