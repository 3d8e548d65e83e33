"""Reports on corresponding authors and author counts per paper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import parse_reprint_entries
from pubweave.functions.status import ca_status
from pubweave.functions.text import contains_any, split_entries
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def list_corresponding_authors(
    prepared_wos: DataFrame, institution: Institution
) -> DataFrame:
    """Aggregate publication statistics for each author with a local reprint address.

    Names are matched exactly, ignoring case, so authors who share a name are counted as one.
    """
    local_entries = F.filter(
        parse_reprint_entries("reprint_addresses"),
        lambda entry: contains_any(entry["address"], institution.reprint_needles),
    )
    names = F.transform(F.flatten(local_entries["names"]), lambda name: F.upper(name))
    return (
        prepared_wos.withColumn("author_name", F.explode(F.array_distinct(names)))
        .groupBy("author_name")
        .agg(
            F.count("*").alias("papers"),
            F.count_distinct("publisher").alias("publishers"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
        )
    )


def describe_team_sizes(combined: DataFrame) -> DataFrame:
    """Compute approximate author count quantiles by source, year and CA status."""
    quantiles = F.percentile_approx(
        "team", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        combined.filter(F.col("author_full_names").isNotNull())
        .withColumn("team", F.array_size(split_entries("author_full_names")))
        .groupBy("database", "publication_year", ca_status().alias("ca_status"))
        .agg(
            F.count("*").alias("papers"),
            F.max("team").alias("max_authors"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def corresponding_author_roster(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """List the institution's corresponding authors with their publication statistics."""
    prepared = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return list_corresponding_authors(prepared, rules.institution)


def approx_author_count_quantiles(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report author count quantiles to show where all-authors-local inference is ineffective."""
    return describe_team_sizes(Merge.from_tables(spark, data_dir, rules).combined)
