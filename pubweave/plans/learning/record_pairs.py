"""Classify whether a WoS record and a Dimensions record refer to the same work."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.names import fold_case_and_accents
from pubweave.functions.text import (
    character_grams,
    jaccard,
    journal_key,
    title_key,
    words,
)
from pubweave.operators.classifier import as_features, train_and_score, assign_split
from pubweave.operators.joins import lookup_join
from pubweave.plans.learning.labels import HELD_OUT_FROM
from pubweave.plans.merge.stages import Merge
from pubweave.sources.tables import read_table

_PAIR_KEY = ["wos_record_id", "dim_record_id"]
_COMPARED_FIELDS = (
    "doi",
    "article_title",
    "author_full_names",
    "source_title",
    "publication_year",
    "admitted",
)


def score_pairs(
    merge: Merge, pair_reviews: DataFrame, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Score every reviewed pair whose records both exist, using field similarity features.

    If any review of a pair is on or after ``held_out_from``, all its reviews are held out, so
    repeated reviews can't leak a test label into training. Features are computed once per pair.
    """
    pairs = pair_reviews.groupBy(*_PAIR_KEY).agg(
        (F.max("reviewed_at") >= F.lit(held_out_from)).alias("held_out")
    )
    for side, records in {
        "wos": merge.wos_records,
        "dim": merge.dimensions_records,
    }.items():
        fields = F.struct(*_COMPARED_FIELDS).alias(side)
        keyed = records.select(F.col("record_id").alias(f"{side}_record_id"), fields)
        pairs = lookup_join(pairs, keyed, [f"{side}_record_id"], "inner")
    features = _comparison_features()
    normalised = pairs.withColumns(
        {side: _comparison_fields(F.col(side)) for side in ("wos", "dim")}
    )
    pair_features = normalised.select(*_PAIR_KEY, "held_out", *as_features(features))
    examples = lookup_join(pair_reviews, pair_features, _PAIR_KEY, "inner").withColumn(
        "split", assign_split(F.col("same_paper"), F.col("held_out"))
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return train_and_score(
        examples, assembler, F.col("same_paper"), penalty=0.3
    ).select(
        "review_id",
        "split",
        "same_paper",
        "score",
        (F.col("score") >= 0.5).alias("predicted"),
    )


def learn_record_pairs(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and apply a record-pair classifier that handles missing DOIs and unreliable titles."""
    pair_reviews = read_table(spark, data_dir, "pair_reviews")
    return score_pairs(Merge.from_tables(spark, data_dir), pair_reviews, held_out_from)


def _comparison_fields(record: Column) -> Column:
    title = F.regexp_replace(record["article_title"], "</?[A-Za-z]+>", "")
    return F.struct(
        bare_doi(record["doi"]).alias("doi"),
        title_key(title).alias("title"),
        F.array_distinct(words(title)).alias("words"),
        F.regexp_extract_all(title, F.lit(r"\b(?i:[0-9]+|[ivx]+)\b"), 0).alias(
            "numerals"
        ),
        F.array_distinct(
            words(fold_case_and_accents(record["author_full_names"]))
        ).alias("authors"),
        journal_key(record["source_title"]).alias("journal"),
        record["publication_year"].cast("double").alias("year"),
        record["admitted"].alias("admitted"),
    )


def _comparison_features() -> dict[str, Column]:
    wos, dim = F.col("wos"), F.col("dim")
    title_length_diff = F.abs(F.length(wos["title"]) - F.length(dim["title"]))
    year_diff = F.abs(wos["year"] - dim["year"])
    return {
        "same_doi": wos["doi"] == dim["doi"],
        "other_doi": wos["doi"] != dim["doi"],
        "cut_doi": wos["doi"].startswith(dim["doi"])
        | dim["doi"].startswith(wos["doi"]),
        "same_title": wos["title"] == dim["title"],
        "title_within_typos": F.levenshtein(wos["title"], dim["title"], 2) >= 0,
        "title_extended": title_length_diff > 3,
        "short_title": F.array_size(dim["words"]) < 5,
        "shared_grams": jaccard(
            character_grams(wos["title"]), character_grams(dim["title"])
        ),
        "shared_words": jaccard(wos["words"], dim["words"]),
        "other_numerals": wos["numerals"] != dim["numerals"],
        "shared_authors": jaccard(wos["authors"], dim["authors"]),
        "same_first_author": F.get(wos["authors"], 0) == F.get(dim["authors"], 0),
        "authors_unknown": wos["authors"].isNull() | dim["authors"].isNull(),
        "same_journal": wos["journal"] == dim["journal"],
        "other_journal": wos["journal"] != dim["journal"],
        "same_year": year_diff == 0,
        "distant_years": year_diff > 1,
        "other_kind": wos["admitted"] != dim["admitted"],
    }
