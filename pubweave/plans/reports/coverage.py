"""Reports on source coverage and the overlap between WoS and Dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import from_dimensions, is_from_wos, source_coverage
from pubweave.functions.text import journal_key
from pubweave.operators.records import union_by_name
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compare_journal_coverage(merge: Merge) -> DataFrame:
    """Count each journal's eligible records per source and the papers ``added`` by Dimensions."""
    eligible = merge.eligible.select("source_title", "database")
    added = merge.added_dimensions.select(
        "source_title", F.lit(True).alias("added"), "institution_ca"
    )
    wos_count = F.count_if(is_from_wos())
    dim_count = F.count_if(from_dimensions())
    return (
        union_by_name(eligible, added)
        .withColumn("journal_key", journal_key("source_title"))
        .filter(F.col("journal_key") != "")
        .groupBy("journal_key")
        .agg(
            wos_count.alias("wos_rows"),
            dim_count.alias("dim_rows"),
            source_coverage(wos_count > 0, dim_count > 0).alias("coverage"),
            F.count("added").alias("added"),
            F.count_if("institution_ca").alias("added_local"),
        )
    )


def measure_overlap(eligible: DataFrame) -> DataFrame:
    """Count shared and single-source DOIs per year, assigning each DOI to its earliest year."""
    dois = (
        eligible.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(
            F.min("publication_year").alias("publication_year"),
            F.bool_or(is_from_wos()).alias("in_wos"),
            F.bool_or(from_dimensions()).alias("in_dimensions"),
        )
    )
    in_wos = F.col("in_wos")
    in_dimensions = F.col("in_dimensions")
    return dois.groupBy("publication_year").agg(
        F.count_if(in_wos & in_dimensions).alias("in_both"),
        F.count_if(~in_dimensions).alias("wos_only"),
        F.count_if(~in_wos).alias("dimensions_only"),
        (F.count_if(in_wos) / F.count("*")).alias("wos_coverage"),
    )


def estimate_overlap(wos: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Estimate distinct DOIs per prefix for each source and their union, plus an ``all`` total.

    Only HyperLogLog sketches are shuffled. Unions across sources and prefixes are computed by
    merging those sketches rather than recounting the rows.
    """
    dois = union_by_name(
        wos.select(bare_doi("doi").alias("wos")),
        dimensions.select(bare_doi("doi").alias("dim")),
    )
    prefix_sketches = (
        dois.groupBy(
            F.substring_index(F.coalesce("wos", "dim"), "/", 1).alias("doi_prefix")
        )
        .agg(
            (F.count("wos") + F.count("dim")).alias("records"),
            F.hll_sketch_agg("wos", _SKETCH_PRECISION).alias("wos"),
            F.hll_sketch_agg("dim", _SKETCH_PRECISION).alias("dim"),
        )
        .filter(F.col("records") > 0)
    )
    total_sketches = prefix_sketches.agg(
        F.lit("all").alias("doi_prefix"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.hll_union_agg("wos").alias("wos"),
        F.hll_union_agg("dim").alias("dim"),
    )
    return prefix_sketches.unionByName(total_sketches).select(
        "doi_prefix",
        "records",
        F.hll_sketch_estimate("wos").alias("wos_dois"),
        F.hll_sketch_estimate("dim").alias("dim_dois"),
        F.hll_sketch_estimate(F.hll_union("wos", "dim")).alias("union_dois"),
    )


def journal_coverage_gaps(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report which journals are missing from WoS and how many papers Dimensions adds for each."""
    return compare_journal_coverage(Merge.from_tables(spark, data_dir, rules))


def source_overlap_by_year(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report yearly counts of papers unique to each source and present in both."""
    return measure_overlap(Merge.from_tables(spark, data_dir, rules).eligible)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct papers per publisher DOI prefix before merging."""
    wos = read_table(spark, data_dir, "wos_records")
    return estimate_overlap(wos, read_table(spark, data_dir, "dim_records"))
