"""Check unmatched WoS records for local corresponding authors that the rules missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.affiliations import parse_bracketed_addresses
from pubweave.functions.text import contains_any
from pubweave.operators.attribution import split_by_ca_flag
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules

_DISPLAY_COLUMNS = ("doi", "reprint_addresses", "email_addresses")


def find_near_misses(unmatched: DataFrame, institution: Institution) -> DataFrame:
    """Return the unmatched records with a weak signal of a local corresponding author.

    A record qualifies if it has an email on a local subdomain, one of ``loose_names`` in the
    reprint address, or only local author addresses.
    """
    addresses = parse_bracketed_addresses("addresses")
    all_local = (F.array_size(addresses) > 0) & F.forall(
        addresses, lambda address: contains_any(address, institution.address_names)
    )
    subdomains = [f".{domain}" for domain in institution.email_domains]
    return unmatched.select(
        "record_id",
        *_DISPLAY_COLUMNS,
        contains_any("email_addresses", subdomains).alias("subdomain_email"),
        contains_any("reprint_addresses", institution.loose_names).alias(
            "loose_reprint"
        ),
        all_local.eqNullSafe(True).alias("all_addresses_local"),
    ).filter("subdomain_email OR loose_reprint OR all_addresses_local")


def sample_by_year(
    unmatched: DataFrame, per_year: int = 50, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_year`` records a year, with a sampling ``weight``.

    Selects the lowest hashes of ``record_id``, so the sample is independent of partitioning and
    row order, and each map task emits at most ``per_year`` rows for each year.
    """
    records = unmatched.withColumn("stratum", F.struct("publication_year"))
    window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "record_id"), "record_id"
    )
    sample = records.withColumn("lot", F.row_number().over(window)).filter(
        F.col("lot") <= per_year
    )
    stratum_sizes = records.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_year))
    return sample.join(stratum_sizes, "stratum").select(
        "record_id",
        "publication_year",
        *_DISPLAY_COLUMNS,
        "stratum_size",
        weight.alias("weight"),
    )


def missed_ca_candidates(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Search the unmatched records for papers that the rules may have missed."""
    _, unmatched = split_by_ca_flag(
        Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    )
    return find_near_misses(unmatched, rules.institution)


def unmatched_review_sample(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return a reproducible sample of the unmatched records per year, for manual review."""
    _, unmatched = split_by_ca_flag(
        Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    )
    return sample_by_year(unmatched)
