"""Test the suffix tree against a reference implementation that counts every context."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pubweave.llm.batches import distinct_hashes
from pubweave.llm.context_levels import count_levels
from pubweave.llm.jobs import suffix_tree_scores
from pubweave.llm.suffix_tree import TreeSettings, score_documents
from pubweave.llm.token_blocks import build_token_blocks
from pubweave.sql_definitions import build_definition_sql
from tests.comparison import (
    assert_tables_equal,
    sort_rows,
    get_physical_plan,
    query_tables,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_on_whitespace

SETTINGS = TreeSettings(prior_tokens=10, block_bytes=2_000, bucket_tokens=5_000)


def iter_token_contexts(text):
    padded = ["< start"] * SETTINGS.max_depth + [*split_on_whitespace(text), "end >"]
    for i in range(SETTINGS.max_depth, len(padded)):
        contexts = [
            tuple(padded[i - depth : i]) for depth in range(SETTINGS.max_depth + 1)
        ]
        yield contexts, padded[i]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in iter_token_contexts(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.size = {context: counts.total() for context, counts in self.after.items()}
        divergent = [
            context for context in self.after if context and self.diverges(context)
        ]
        self.nodes = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def diverges(self, context):
        parent = context[1:]
        min_count = SETTINGS.min_count
        count_pairs = [
            (n, self.after[parent][w])
            for w, n in self.after[context].items()
            if n >= min_count
        ]
        total = self.size[context]
        parent_total = self.size[parent]
        remainder = total - sum(a for a, _ in count_pairs), parent_total - sum(
            b for _, b in count_pairs
        )
        gain = sum(
            a * math.log(a / total / (b / parent_total))
            for a, b in [*count_pairs, remainder]
            if a
        )
        return gain > len(count_pairs) * math.log(self.size[()] + 1) / 2

    def chance(self, contexts, token):
        prob = (self.after[()][token] + 0.1) / (
            self.size[()] + 0.1 * (len(self.after[()]) + 1)
        )
        for context in filter(self.nodes.__contains__, contexts):
            prior = SETTINGS.prior_tokens
            context_prob = (self.after[context][token] + prior * prob) / (
                self.size[context] + prior
            )
            prob = (1 - SETTINGS.escape) * context_prob + SETTINGS.escape * prob
        return prob

    def describe(self, text):
        events = list(iter_token_contexts(text))
        return (
            len(events),
            sum(token in self.after[()] for _, token in events),
            self.size[()],
            sum(math.log10(self.chance([], token)) for _, token in events),
            sum(math.log10(self.chance(*event)) for event in events),
            sum(len(self.nodes.intersection(contexts)) for contexts, _ in events)
            / len(events),
        )


def test_scores_match_reference_tree(spark, many_tasks):
    rng = random.Random(1)
    phrases = ["x", "y", "Z", "p a b left", "q a b right"]
    rows = [
        (n, " ".join(rng.choices(phrases, k=40))) for n in range(120)
    ] + EDGE_CASE_ROWS

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    tree = ReferenceSuffixTree(text for doc_id, text in rows if is_training_doc(doc_id))
    assert ("p", "a", "b") in tree.nodes and ("x", "y") not in tree.nodes
    contexts = [("b",), ("a", "b"), ("p", "a", "b")]
    outcomes = [*tree.after[()], "never seen"]
    assert sum(tree.chance(contexts, token) for token in outcomes) == pytest.approx(1)

    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 0, SETTINGS
    )
    expected = sort_rows(
        (n, not is_training_doc(n), *tree.describe(text)) for n, text in rows
    )
    assert collect_sorted_rows(scored_df) == [pytest.approx(row) for row in expected]


def test_learns_rare_context_in_large_corpus(spark):
    rows = [(0, "rare phrase")] + [(1, "rare phrase")] * 5 + [(2, "filler " * 400_000)]
    scored_df = score_documents(documents(spark, rows), F.col("doc_id") > 0)
    assert scored_df.filter("held_out").first()["mean_depth"] == 1


def test_counts_only_events_with_frequent_contexts(spark):
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("abcdefghijkl", k=30))) for n in range(40)]
    tree = ReferenceSuffixTree(text for _, text in rows)
    blocks = build_token_blocks(documents(spark, rows), F.lit(True), block_bytes=500)
    corpus = count_levels(
        blocks, SETTINGS.max_depth, SETTINGS.min_count, bucket_tokens=400
    )

    all_events, frequent_events = Counter(), Counter()
    for context, counts in tree.after.items():
        all_events[len(context)] += len(counts)
        frequent_events[len(context)] += len(counts) * (
            counts.total() >= SETTINGS.min_count
        )
    actual = [
        level_df.agg(F.sum("counted_keys")).first()[0] for level_df in corpus.answers
    ]
    assert (
        actual == [frequent_events[depth] for depth in range(4)]
        and actual[3] < all_events[3] / 5
    )

    sizes_df = corpus.visit(
        lambda block: pa.table({"n": [len(block.text.ids)]}), "n long"
    )
    assert sum(n for (n,) in sizes_df.collect()) == 40 * 31
    assert "Exchange" not in get_physical_plan(sizes_df)


@pytest.mark.parametrize("size, span", [(0, 9), (1, 9), (5_000, 9_000), (5_000, 2**64)])
def test_distinct_hashes_distinguishes_low_order_bits(size, span):
    hashes = (
        np.random.default_rng(size).integers(span, size=size, dtype=np.uint64).repeat(2)
    )
    assert all(
        map(
            np.array_equal,
            distinct_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


def test_empty_input_and_empty_training_set(spark):
    assert collect_sorted_rows(score_documents(documents(spark, []), F.lit(True))) == []
    untrained_df = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert collect_sorted_rows(untrained_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 0.0)]


def test_job_reproduces_and_outperforms_sql_unigram_baseline(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(n).encode()) % 10 == 0 for n in docs["doc_id"].to_pylist()
    ]
    docs = docs.append_column("held_out", pa.array(held_out))
    pq.write_table(docs, tmp_path / "documents.parquet")
    expected = query_tables(str(tmp_path), build_definition_sql("unigram_scores"))

    scores = suffix_tree_scores(spark, sample_dir).toArrow()
    assert_tables_equal(scores.select(expected.schema.names), expected)
    beats_baseline = [
        row["score"] > row["base_score"]
        for row in scores.to_pylist()
        if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
