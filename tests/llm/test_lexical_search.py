"""Test BM25 search against a reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pubweave.llm import lexical_search
from pubweave.llm.jobs import ranked_documents
from pubweave.llm.lexical_search import RankingSettings, search_documents
from pubweave.sql_definitions import build_definition_sql
from tests.builders import make_df
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_words,
)
from tests.llm.test_decontamination import benchmark


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_ranks(rows, items, ranking=RankingSettings()):
    bags = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    query_terms, ranks = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def compute_bm25(bag, terms):
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * bag.total() * len(bags) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * bag[term]
                // (1000 * bag[term] + ranking.k1_tenths * length_norm)
            )
            for term in terms & bag.keys()
        )

    for item_id, terms in query_terms.items():
        scored_docs = sorted(
            (-compute_bm25(bag, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, bag in bags
        )
        top_docs = enumerate(scored_docs[: ranking.top], 1)
        ranks += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, *_, doc_id) in top_docs
            if neg_score < 0
        ]
    return sort_rows(ranks)


def make_corpus_with_ties():
    """Build short texts from a small vocabulary so that bag-of-words classes are large and tie on score."""
    rng = random.Random(11)
    terms = ["red", "Green", "blue", "grey", "été", "7"]
    texts = [
        " ".join(rng.choices(terms, k=3) + generate_random_words(rng, i % 2))
        for i in range(400)
    ]
    rows = [*zip(rng.sample(range(-500, 500), 400), texts), *EDGE_CASE_ROWS]
    rows += [
        (None, "red red red"),
        (None, "rare"),
        (None, "rare"),
        (5, "Rare!"),
        (5, "rare one"),
    ]
    items = [(i, ", ".join(rng.choices(terms, k=i % 4 + 1))) for i in range(1, 13)]
    items += [
        items[0],
        (2, "twice"),
        (20, None),
        (21, "?!"),
        (22, "absent"),
        (23, LONG_TEXT),
    ]
    return rows, [*items, (None, "RARE"), (None, "東京")]


@pytest.mark.parametrize(
    "ranking, block_bytes",
    [
        (RankingSettings(), 10**6),
        (RankingSettings(top=3), 250),
        (RankingSettings(7, k1_tenths=0, b_percent=100), 10**6),
    ],
)
def test_ranks_match_reference(spark, many_tasks, configure, ranking, block_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    rows, items = make_corpus_with_ties()
    result_df = search_documents(
        documents(spark, rows), benchmark(spark, items), ranking, block_bytes
    )
    assert collect_sorted_rows(result_df) == reference_ranks(rows, items, ranking)


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "bag_digest", lambda: F.lit(0).cast("long"))
    rows, items = make_corpus_with_ties()
    result_df = search_documents(documents(spark, rows[:400]), benchmark(spark, items))
    assert collect_sorted_rows(result_df) == reference_ranks(rows[:400], items)


def test_texts_differing_only_in_out_of_vocabulary_terms_are_scored_once(
    spark, monkeypatch
):
    representatives = []
    original_bag_classes = lexical_search.bag_classes

    def spy_bag_classes(bags_df):
        representatives.extend(
            collect_sorted_rows(original_bag_classes(bags_df), "leader")
        )
        return original_bag_classes(bags_df)

    monkeypatch.setattr(lexical_search, "bag_classes", spy_bag_classes)
    rows = [
        (i, f"cheap word{i} flights" if i % 2 else "Flights, so cheap")
        for i in range(3_000)
    ]
    rows += [
        (3_000, "cheap cheap flights"),
        *((i, "no such term") for i in range(3_001, 9_000)),
    ]
    items = [(1, "cheap flights")]
    result_df = search_documents(documents(spark, rows), benchmark(spark, items))
    assert representatives == [(0,), (3_000,)] and collect_sorted_rows(
        result_df
    ) == reference_ranks(rows, items)


def test_term_in_every_document_has_zero_idf_and_string_ids_are_supported(spark):
    rows = [(f"doc{i}", "common rare" if i < 2 else "common") for i in range(600)]
    items_df = make_df(
        spark, [("a", "common"), ("b", "rare common")], "item_id string, text string"
    )
    result_df = search_documents(
        make_df(spark, rows, "doc_id string, text string"), items_df
    )
    assert collect_sorted_rows(result_df, "item_id", "rank", "doc_id") == [
        ("b", 1, "doc0"),
        ("b", 2, "doc1"),
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_results(spark, rows, items):
    assert (
        search_documents(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )


def test_job_matches_sql(spark, sample_dir):
    result_df = ranked_documents(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, build_definition_sql("ranked_documents"))
