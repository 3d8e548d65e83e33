"""Enrich the publication list with fee reports and analyse spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.status import RECORD_KEY, ca_status
from pubweave.functions.text import label_key
from pubweave.operators.records import union_by_name
from pubweave.plans.fees.matching import NO_MATCH, match_payments, suggest_paper_matches
from pubweave.plans.merge.stages import Merge
from pubweave.plans.reports.publishers import access_class
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.csv_output import write_csv
from pubweave.sources.tables import read_table, write_table
from pubweave.workspace import materialize, resolve_output_dir

PAID = "Paid"

_MONEY = "decimal(20,2)"


def add_paid_papers(combined: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``payments`` count to each paper and append one ``Paid`` row per unmatched paid DOI.

    Payment titles are unreliable, so ``Paid`` rows are deduplicated by DOI only.
    """
    payment_count = F.count("*").alias("payments")
    counts_by_paper = matches.groupBy(*RECORD_KEY).agg(payment_count)
    listed_df = combined.join(counts_by_paper, list(RECORD_KEY), "left").fillna(
        0, ["payments"]
    )
    payment_struct = F.struct(
        F.col("payment_id").alias("record_id"),
        F.col("title").alias("article_title"),
        "publisher",
    )
    unlisted_df = (
        matches.filter(
            (F.col("matched_by") == NO_MATCH) & F.col("paid_doi").isNotNull()
        )
        .groupBy("paid_doi")
        .agg(F.min(payment_struct).alias("first"), payment_count)
        .select(F.col("paid_doi").alias("doi"), "first.*", "payments")
        .withColumn("database", F.lit(PAID))
    )
    return union_by_name(listed_df, unlisted_df)


def total_fees(matches: DataFrame) -> DataFrame:
    """Sum fees net of refunds by publisher, currency and corresponding-author status."""
    status = F.when(F.col("matched_by") == NO_MATCH, "unmatched").otherwise(ca_status())
    return matches.groupBy(
        label_key("publisher").alias("publisher_key"),
        label_key("currency").alias("currency_key"),
        status.alias("ca_status"),
    ).agg(
        F.count("*").alias("payments"),
        F.count_distinct(*RECORD_KEY).alias("papers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(_MONEY).alias("net_amount"),
    )


def find_double_billing(matches: DataFrame) -> DataFrame:
    """Return papers with multiple unrefunded charges in the same currency.

    A refund cancels a charge of the same amount; any other refund lowers the total. ``overpaid``
    is the net amount minus the largest unrefunded charge. Papers missing from both WoS and
    Dimensions are identified by ``unlisted_doi``. Payments that match multiple papers by title
    alone are ambiguous and are excluded.
    """
    amount = F.col("amount")
    group_keys = [*RECORD_KEY, "unlisted_doi", "currency_key"]
    unlisted_doi = F.when(F.col("matched_by") == NO_MATCH, F.col("paid_doi"))
    totals_by_price = (
        matches.withColumn("unlisted_doi", unlisted_doi)
        .withColumn("currency_key", label_key("currency"))
        .filter("matched_by = 'doi' OR candidates = 1 OR unlisted_doi IS NOT NULL")
        .groupBy(*group_keys, F.abs(amount).alias("price"))
        .agg(
            F.count_if(amount > 0).alias("charges"),
            F.count_if(amount < 0).alias("refunds"),
            F.sum(amount).alias("net"),
            F.min("payment_id").alias("first"),
            F.max("payment_id").alias("last"),
        )
    )
    unrefunded_count = F.greatest(F.col("charges") - F.col("refunds"), F.lit(0))
    amount_owed = F.max(F.when(unrefunded_count > 0, F.col("price")))
    totals_by_paper = totals_by_price.groupBy(*group_keys).agg(
        F.sum(unrefunded_count).alias("standing"),
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum("net").cast(_MONEY).alias("net_amount"),
        (F.sum("net") - amount_owed).cast(_MONEY).alias("overpaid"),
        F.min("first").alias("first_payment_id"),
        F.max("last").alias("last_payment_id"),
    )
    return totals_by_paper.filter("standing >= 2 AND overpaid > 0").drop("standing")


def find_unreported_fees(combined: DataFrame, matches: DataFrame) -> DataFrame:
    """Return gold and hybrid papers with a local corresponding author but no matching payment.

    These papers usually incur a fee, so it was waived or paid from a budget outside the reports.
    A paper counts as paid if its title fuzzy-matches an unmatched payment.
    """
    chargeable_df = combined.withColumn(
        "access_class", access_class("open_access")
    ).filter(F.col("institution_ca") & F.col("access_class").isin("gold", "hybrid"))
    paid_df = (
        union_by_name(matches, suggest_paper_matches(matches, chargeable_df))
        .select(*RECORD_KEY)
        .distinct()
    )
    return chargeable_df.join(paid_df, list(RECORD_KEY), "left_anti").select(
        *RECORD_KEY,
        "doi",
        "article_title",
        label_key("publisher").alias("publisher_key"),
        "publication_year",
        "access_class",
    )


def merge_three_sources(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the publication list, adding paid papers missing from both WoS and Dimensions.

    Unmatched payments without a DOI can't be deduplicated against listed papers. They are written
    to ``unmatched_payments`` for manual review.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    paid_articles = read_table(spark, data_dir, "paid_articles")
    combined = Merge.from_tables(spark, data_dir, rules).combined
    output_cols = (*RECORD_KEY, "doi", "article_title", "publisher", "institution_ca")
    papers = materialize(combined.select(*output_cols), "papers")
    matches = materialize(match_payments(paid_articles, papers), "payments")
    unmatched_df = matches.filter(
        (F.col("matched_by") == NO_MATCH) & F.col("paid_doi").isNull()
    )
    write_csv(
        unmatched_df.select(*paid_articles.columns), output_dir, "unmatched_payments"
    )
    return write_table(
        add_paid_papers(papers, matches), output_dir, "three_source_list"
    )


def fees_by_ca_status(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report fees per publisher for local, external and unknown corresponding authors."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return total_fees(
        match_payments(read_table(spark, data_dir, "paid_articles"), combined)
    )


def double_billed_papers(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """List papers that were billed more than once and not refunded."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    matches = match_payments(read_table(spark, data_dir, "paid_articles"), combined)
    return find_double_billing(matches)


def unreported_fee_candidates(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """List the local open access papers for which the publishers reported no fee."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    required_cols = (
        "doi",
        "article_title",
        "publisher",
        "publication_year",
        "open_access",
    )
    papers = materialize(
        combined.select(*RECORD_KEY, *required_cols, "institution_ca"), "papers"
    )
    matches = match_payments(read_table(spark, data_dir, "paid_articles"), papers)
    return find_unreported_fees(papers, materialize(matches, "payments"))
