"""Match fee payments to papers in the publication list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import RECORD_KEY, record_priority
from pubweave.functions.text import title_key
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import lookup_join
from pubweave.operators.similarity import BAND_LENGTH, similar_by_trigrams
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table
from pubweave.workspace import materialize

NO_MATCH = "none"


def match_payments(paid_articles: DataFrame, combined: DataFrame) -> DataFrame:
    """Return one row per payment with its best matching paper, if any.

    Matches on ``paid_doi``, extracted from the DOI field or else from the title, and falls back
    to the normalised alphanumeric title. Adds ``matched_by``, the number of ``candidates``, and
    the best candidate's ``database``, ``record_id`` and ``institution_ca``.
    """
    # DOIs contain punctuation and title keys don't, so they can share a join key without collisions.
    paper_lookup = (
        combined.select(
            F.explode(F.array(bare_doi("doi"), title_key("article_title"))).alias(
                "key"
            ),
            record_priority()
            .withField("institution_ca", F.col("institution_ca"))
            .alias("paper"),
        )
        .filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.count("*").alias("candidates"), F.min("paper").alias("paper"))
    )
    keyed_payments = paid_articles.withColumn(
        "paid_doi", F.coalesce(bare_doi("doi"), bare_doi("title"))
    ).select(
        "*",
        F.posexplode(F.array("paid_doi", title_key("title"))).alias("attempt", "key"),
    )
    joined_df = lookup_join(
        keyed_payments, paper_lookup, ["key"], scatter_nulls_by="payment_id"
    )
    is_unmatched = F.col("paper").isNull()
    matched_by = (
        F.when(is_unmatched, NO_MATCH)
        .when(F.col("attempt") == 0, "doi")
        .otherwise("title")
    )
    return keep_first(joined_df, ["payment_id"], [is_unmatched, "attempt"]).select(
        *paid_articles.columns,
        "paid_doi",
        matched_by.alias("matched_by"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "paper.database",
        "paper.record_id",
        "paper.institution_ca",
    )


def suggest_paper_matches(
    matches: DataFrame,
    combined: DataFrame,
    threshold: float = 0.7,
    min_length: int = 20,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Find candidate papers for each unmatched payment by trigram similarity of their titles.

    Titles with fewer than ``min_length`` alphanumeric characters are excluded as unreliable.
    """
    unmatched_df = matches.filter(F.col("matched_by") == NO_MATCH).select(
        F.col("payment_id").alias("member"), title_key("title").alias("text")
    )
    papers = combined.select(
        F.struct(*RECORD_KEY).alias("member"), title_key("article_title").alias("text")
    )
    has_min_length = F.length("text") >= min_length
    pairs = similar_by_trigrams(
        unmatched_df.filter(has_min_length),
        papers.filter(has_min_length),
        threshold,
        band_length=band_length,
    )
    return pairs.select(F.col("left").alias("payment_id"), "right.*", "similarity")


def match_paid_articles(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Match each payment in the fee reports to its paper in the publication list."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    matches = match_payments(read_table(spark, data_dir, "paid_articles"), combined)
    return matches.select(
        "payment_id", "paid_doi", "matched_by", "candidates", *RECORD_KEY
    )


def fuzzy_match_paid_titles(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Suggest papers for payments whose titles are truncated, misspelt or contain extra text."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    papers = materialize(
        combined.select(*RECORD_KEY, "doi", "article_title", "institution_ca"), "papers"
    )
    matches = match_payments(read_table(spark, data_dir, "paid_articles"), papers)
    return suggest_paper_matches(matches, papers, band_length=band_length)
