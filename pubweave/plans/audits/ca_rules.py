"""Coverage and accuracy audits for the corresponding-author rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import all_authors_affiliated_with, email_domains
from pubweave.functions.text import any_of, contains_any
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules

_EVIDENCE_ROWS = (
    "array<struct<evidence:string,needle:string,hits:bigint,sole_hits:bigint>>"
)


def count_rule_hits(prepared_wos: DataFrame, institution: Institution) -> DataFrame:
    """Count the records matched by each rule (``hits``) and by only that rule (``sole_hits``)."""
    rules = dict.fromkeys(
        [("email", "email_addresses", pattern) for pattern in institution.email_needles]
        + [
            ("reprint", "reprint_addresses", pattern)
            for pattern in institution.reprint_needles
        ]
    )
    hit_cols = {rule: f"hit_{i}" for i, rule in enumerate(rules)}
    hit_flags = prepared_wos.select(
        *(
            contains_any(column, [pattern]).alias(name)
            for (_, column, pattern), name in hit_cols.items()
        )
    )
    has_single_hit = sum(F.col(name).cast("int") for name in hit_cols.values()) == 1
    hit_counts = [
        F.struct(
            F.lit(evidence_type),
            F.lit(pattern),
            F.count_if(name),
            F.count_if(F.col(name) & has_single_hit),
        )
        for (evidence_type, _, pattern), name in hit_cols.items()
    ]
    return hit_flags.agg(
        F.array(*hit_counts).cast(_EVIDENCE_ROWS).alias("rows")
    ).select(F.inline("rows"))


def evaluate_inference(merge: Merge) -> DataFrame:
    """Compute precision and recall of the all-authors-local inference, with WoS as ground truth.

    Returns one row for the ``default`` rule and one for ``strict``, which treats authors without a
    location as non-local. Each DOI is counted once, using its first record in each source.
    """
    phrases = merge.rules.institution.phrases
    strict_by_rule = {"default": False, "strict": True}
    prediction_cols = {
        rule: all_authors_affiliated_with("addresses", phrases, strict_by_rule[rule])
        for rule in strict_by_rule
    }
    predictions = (
        merge.eligible_dimensions.withColumns(prediction_cols)
        .groupBy("doi")
        .agg(*(F.min_by(rule, "record_id").alias(rule) for rule in strict_by_rule))
    )
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("papers"),
            F.count_if("stated_ca").alias("truly_local"),
            F.count_if(rule).alias("claimed"),
            F.count_if(F.col(rule) & F.col("stated_ca")).alias("confirmed"),
        )
        for rule in strict_by_rule
    ]
    return (
        merge.known_dois.join(predictions, "doi")
        .agg(F.array(*rule_metrics).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("claim_precision", F.try_divide("confirmed", "claimed"))
        .withColumn("claim_recall", F.try_divide("confirmed", "truly_local"))
    )


def suggest_email_domains(
    prepared_wos: DataFrame, institution: Institution
) -> DataFrame:
    """Return email domains that co-occur with a local reprint address but match no email rule."""
    domains = email_domains("email_addresses")
    domain = F.col("email_domain")
    is_known_domain = any_of(
        domain.startswith(known_domain.lower())
        for known_domain in institution.email_domains
    )
    return (
        prepared_wos.withColumn(
            "local_reprint",
            contains_any("reprint_addresses", institution.reprint_needles),
        )
        .select(
            F.explode(domains).alias("email_domain"), "local_reprint", "institution_ca"
        )
        .filter(~is_known_domain)
        .groupBy("email_domain")
        .agg(
            F.count("*").alias("papers"),
            F.count_if("local_reprint").alias("local_reprints"),
            F.count_if(~F.col("institution_ca")).alias("unmatched"),
        )
        .filter(F.col("local_reprints") > 0)
        .withColumn("local_share", F.col("local_reprints") / F.col("papers"))
    )


def ca_rule_evidence(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Measure what each corresponding-author rule contributes."""
    return count_rule_hits(
        Merge.from_wos_table(spark, data_dir, rules).prepared_wos, rules.institution
    )


def inference_accuracy(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the all-authors-local inference against WoS corresponding-author data."""
    return evaluate_inference(Merge.from_tables(spark, data_dir, rules))


def email_domain_candidates(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest email domains to add to the institution's rules."""
    prepared_wos = Merge.from_wos_table(spark, data_dir, rules).prepared_wos
    return suggest_email_domains(prepared_wos, rules.institution)
