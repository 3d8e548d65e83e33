"""Detect editorials, errata and covers that Dimensions misclassifies as articles."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.status import from_dimensions
from pubweave.functions.text import words
from pubweave.operators.classifier import train_and_score, assign_split
from pubweave.operators.records import with_suspicious_flag
from pubweave.plans.learning.labels import HELD_OUT_FROM, get_latest_title_labels
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table

_FEATURE_SLOTS = 2**16


def score_non_articles(
    merge: Merge, title_reviews: DataFrame, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Score each Dimensions article by the probability that it is not a research paper.

    Features cover the title's words, its start and end, its length, the number of authors and
    which fields are null. The flag from the fixed term list is also a feature, so the model
    builds on the existing heuristic.
    """
    records = with_suspicious_flag(
        merge.eligible.filter(from_dimensions()), merge.rules
    )
    title_words = F.col("words")
    title_prefix = F.regexp_extract(F.lower("article_title"), r'^([^:"]++)[:"]', 1)
    features = {
        "first": F.get(title_words, 0),
        "last": F.try_element_at(title_words, F.lit(-1)),
        "length": F.floor(F.log2(F.array_size(title_words) + 1)),
        "lead_in": F.least(F.ceil(F.array_size(words(title_prefix)) / 2), F.lit(3)),
        "team": F.floor(F.log2(F.regexp_count("author_full_names", F.lit(";")) + 1)),
        "term": F.col("suspicious"),
        "doi": F.isnull("doi"),
        "addresses": F.isnull("addresses"),
        "named_ca": F.isnull("reprint_addresses"),
    }
    tokens = F.concat(
        F.coalesce(title_words, F.array()),
        F.array(*(_feature_token(*feature) for feature in features.items())),
    )
    is_article = F.col("is_article")
    examples = (
        records.withColumn("words", words("article_title"))
        .select("record_id", tokens.alias("clues"))
        .join(get_latest_title_labels(title_reviews), "record_id", "left")
        .withColumn(
            "split",
            assign_split(is_article, F.col("reviewed_at") >= F.lit(held_out_from)),
        )
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_FEATURE_SLOTS, binary=True
    )
    scored_df = train_and_score(examples, hashing_tf, ~is_article)
    return scored_df.select("record_id", "split", "is_article", "score")


def mine_terms(
    merge: Merge,
    title_reviews: DataFrame,
    min_non_articles: int = 3,
    min_share: float = 0.8,
) -> DataFrame:
    """Find title words that predict non-articles in reviewed records not flagged by any term."""
    records = with_suspicious_flag(merge.records.filter(from_dimensions()), merge.rules)
    return (
        records.filter(F.col("suspicious") == 0)
        .join(get_latest_title_labels(title_reviews), "record_id")
        .select(
            F.explode(F.array_distinct(words("article_title"))).alias("word"),
            "is_article",
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("reviewed"),
            F.count_if(~F.col("is_article")).alias("non_articles"),
        )
        .withColumn("non_article_share", F.col("non_articles") / F.col("reviewed"))
        .filter(F.col("non_articles") >= min_non_articles)
        .filter(F.col("non_article_share") >= min_share)
    )


def learn_non_articles(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    held_out_from: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a non-article classifier on manual labels to improve on the fixed term list."""
    merge = Merge.from_dimensions_table(spark, data_dir, rules)
    return score_non_articles(
        merge, read_table(spark, data_dir, "title_reviews"), held_out_from
    )


def suggest_suspicious_terms(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest title words to add to the list of suspicious terms."""
    merge = Merge.from_dimensions_table(spark, data_dir, rules)
    return mine_terms(merge, read_table(spark, data_dir, "title_reviews"))


def _feature_token(name: str, value: Column) -> Column:
    return F.concat_ws("", F.lit(f"{name}="), value.cast("string"))
