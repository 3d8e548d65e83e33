"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode them.

Each stage fits any model it needs on its own input. All stages but the last only filter rows and
preserve the input schema. Texts are evaluated in full regardless of length, identical texts are
evaluated identically, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.llm.decontamination import mark_contamination
from pubweave.llm.filtering import filter_documents
from pubweave.llm.jobs import load_vocabulary
from pubweave.llm.language_id import identify_languages, train_language_model
from pubweave.llm.near_duplicates import drop_near_duplicates
from pubweave.llm.quality import score_quality, train_quality_model
from pubweave.llm.sentence_pieces import encode_documents
from pubweave.sources.tables import read_table
from pubweave.workspace import replace_scratch_table

# A bilingual text still has about half of its bytes in one language.
MIN_LANGUAGE_SCORE = 0.4
# Most of a text must match a known language's spelling; the rest may be names, code or quotations.
MIN_FAMILIARITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all those without words."""
    model = train_quality_model(docs)
    return filter_documents(
        docs, lambda texts: score_quality(texts, model), F.col("accepted")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a language learned from the ``lang`` labels.

    Texts in other languages or scripts, texts without letters and null texts are dropped.
    A document's own label may be null. If all labels are null, every document is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    is_confident = (F.col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_FAMILIARITY
    )
    return filter_documents(
        docs, lambda texts: identify_languages(texts, model), is_confident
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Rows without words or without an id are kept ungrouped. Duplicate rows collapse to one.
    Rows with the same id but different texts are evaluated separately, so no unique text is lost.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their content from the benchmark in ``sf_dir``.

    Null and empty texts have no words, so they are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return filter_documents(
        docs, lambda texts: mark_contamination(texts, benchmark), is_clean
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids: null for null text, empty for empty text."""
    return encode_documents(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_scratch_table(docs, stage(spark, docs, sf_dir), name)
    return docs
