"""Jobs that run the operators with default settings on the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark``
(``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``,
``url``, ``html``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``). Jobs that
train on labels or text hold out a fixed fraction of the ids for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.llm.decontamination import mark_contamination
from pubweave.llm.filter_audit import audit_filters
from pubweave.llm.hilbert_sharding import assign_shards, write_shards
from pubweave.llm.language_id import identify_languages, train_language_model
from pubweave.llm.lexical_search import search_documents
from pubweave.llm.near_duplicates import group_near_duplicates
from pubweave.llm.piece_vocabulary import Vocabulary
from pubweave.llm.pii import find_personal_data, format_spans, train_span_model
from pubweave.llm.pii_candidates import BASE_PATTERNS
from pubweave.llm.pii_examples import generate_synthetic_examples
from pubweave.llm.quality import score_quality, train_quality_model
from pubweave.llm.quotations import build_chat_transcripts
from pubweave.llm.sentence_pieces import encode_documents
from pubweave.llm.suffix_tree import score_documents
from pubweave.llm.url_filter import ALLOW, BLOCK, UrlPolicy, classify_pages
from pubweave.sources.tables import read_table, get_table_path
from pubweave.workspace import resolve_output_dir

TOKENIZER_FILE = "piece_bpe_32k.model"

# Rules for the example site, and keywords that flag gambling, pill, porn and spam hosts.
EXAMPLE_URL_POLICY = UrlPolicy(
    rules={
        "org/": ALLOW,
        "example.org/es/": BLOCK,
        "example.org/en/1": BLOCK,
        "com/fr/": ALLOW,
        "com/de/": BLOCK,
    },
    trusted_domains=("org", "edu", "gov"),
    blocked_words=("ads", "adult", "bets", "casino", "pills", "porn", "spam"),
)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=_assign_fold(10) != 0
    )


def sentence_piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and verify that its token ids decode to the original text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs_df, load_vocabulary(model_path)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs_df.select("doc_id", "text"), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and keep the first of each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels of 75% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    model = train_language_model(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as a transcript in reply order, with quoted text removed."""
    return build_chat_transcripts(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page based on the example URL policy and its host's reputation."""
    return classify_pages(read_table(spark, data_dir, "pages"), EXAMPLE_URL_POLICY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained only on heuristic labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(docs_df, train_quality_model(docs_df))
    return scored_df.select("doc_id", "quality_score", "accepted")


def hilbert_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 16,
) -> DataFrame:
    """Write the documents as balanced shards for data skipping by language, source and size.

    Returns an index of the written rows. ``size`` is the text's byte length plus a separator, and
    ``law`` names the balancing criterion. Changing the shard count moves every boundary, so
    ``grown_shard``, a document's assignment after adding one shard, is null.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    docs_df = read_table(spark, data_dir, "documents").withColumn("size", size)
    sharded_df = assign_shards(
        docs_df, ["lang", "source", "size"], num_shards, weight=F.col("size")
    )
    path = get_table_path(resolve_output_dir(spark, output_dir), "shards")
    return write_shards(sharded_df, path).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the base-pattern matches."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = find_personal_data(
        docs_df, train_span_model(generate_synthetic_examples(docs_df))
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, for every filter order."""
    return audit_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents by BM25 score for each benchmark item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs_df, benchmark_df)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return Vocabulary.from_model(path.read_bytes())


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
