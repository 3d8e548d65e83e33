"""Test scaled sketches against the full shingle sets."""

import random
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from pubweave.llm import scaled_sketch as sketches
from tests.builders import make_df
from tests.comparison import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_words
from tests.llm.test_near_duplicates import shingles

WORDS = generate_random_words(random.Random(10), 30_000)


def text(start, stop):
    return " ".join(WORDS[start:stop])


def test_sketch_contains_exactly_the_shingle_hashes_below_threshold(spark):
    rows = [(1, text(0, 8_000)), (2, "a b c d e A\tB\nC D E"), *EDGE_CASE_ROWS]
    docs = sketches.fingerprint_documents(documents(spark, rows))
    assert "Python" not in get_physical_plan(docs)
    actual = collect_sorted_rows(
        docs, "doc_id", sketches.sketch_text("text", scale=1), "fingerprint.sketch"
    )
    expected_sizes = sort_rows((n, len(shingles(doc_text))) for n, doc_text in rows)
    assert [(n, len(all_hashes)) for n, all_hashes, _ in actual] == expected_sizes
    for doc_id, all_hashes, sketch in actual:
        assert sketch == [value for value in all_hashes if value < 2**60 // 8]
        assert doc_id != 1 or len(sketch) == pytest.approx(1_000, rel=0.1)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    pairs = [
        (1, text(0, 400), text(0, 29_000)),
        (2, text(28_000, 30_000), text(0, 29_000)),
    ]
    small = sketches.sketch_text("small")
    large = sketches.sketch_text("large")
    estimates = sketches.containment(small, large), sketches.containment(large, small)
    assert collect_sorted_rows(
        make_df(spark, pairs, "n int, small string, large string"), "n", *estimates
    ) == [
        (1, 1.0, pytest.approx(400 / 29_000, abs=0.01)),
        (2, pytest.approx(0.5, abs=0.1), pytest.approx(1 / 29, abs=0.01)),
    ]


def test_merged_sketches_match_full_text_sketch(spark):
    texts = [text(0, 604), text(600, 1_000), text(0, 1_000)]
    first, second, full = (sketches.sketch_text(F.lit(doc_text)) for doc_text in texts)
    merged, expected = (
        spark.range(1).select(sketches.merge_sketches(first, second), full).first()
    )
    assert merged == expected

    crawl_df = sketches.fingerprint_documents(
        documents(spark, [(1, texts[0]), (2, texts[1])])
    )
    known_hashes_df = sketches.merge_sketches_by_group(crawl_df, ["lang"])
    assert collect_sorted_rows(known_hashes_df) == [(None, value) for value in expected]
    new_docs = documents(
        spark, [(1, text(500, 700)), (2, text(2_000, 2_200)), (3, None)]
    )
    containment_df = sketches.estimate_containment(
        sketches.fingerprint_documents(new_docs), known_hashes_df
    )
    assert collect_sorted_rows(containment_df) == [(1, 1.0), (2, 0.0), (3, None)]


def test_texts_too_short_to_sketch_fall_back_to_exact_match(spark):
    pairs = [(1, None, ""), (2, "hi", "hi"), (3, "hi", "ho"), (4, "", text(0, 99))]
    left = sketches.fingerprint("own")
    right = sketches.fingerprint("other")
    fingerprints_match = sketches.format_fingerprint(
        left
    ) == sketches.format_fingerprint(right)
    pairs_df = make_df(spark, pairs, "n int, own string, other string")
    assert collect_sorted_rows(
        pairs_df, "n", sketches.likeness(left, right), fingerprints_match
    ) == [
        (1, 1.0, True),
        (2, 1.0, True),
        (3, 0.0, False),
        (4, 0.0, False),
    ]


def test_similarity_scores_match_reference(spark):
    def spark_hash(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed)

    def reference_sketch(doc_text):
        def update_hash(state, word):
            return spark_hash(spark_hash(word.encode()).to_bytes(8, "little"), state)

        hashes = (
            reduce(update_hash, shingle, 42) >> 4
            for shingle in shingles(doc_text.lower())
        )
        return {h for h in hashes if h < 2**60 // 8}

    def reference_similarity(left, right):
        sketch = reference_sketch(left)
        return (
            1.0
            if left == right
            else len(sketch & reference_sketch(right)) / max(len(sketch), 1)
        )

    def sort_key(row):
        return (
            row[0] is not None,
            row[0] or 0,
            (spark_hash(row[1].encode()) + 2**63) % 2**64,
        )

    rows = [
        (n // 2 or None, text(40 * n, 55 * n + 9)) for n in range(40)
    ] + EDGE_CASE_ROWS
    sorted_rows = sorted(
        ((n, doc_text or "") for n, doc_text in rows), key=sort_key, reverse=True
    )
    expected = sort_rows(
        (
            n,
            len(left),
            len(right),
            reference_similarity(left, right),
            reference_similarity(left, left[:900]),
        )
        for (n, left), (_, right) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    )
    pairs_df = sketches.compare_neighbours(documents(spark, rows))
    similarity_df = sketches.compare_edits(pairs_df, F.left("text", F.lit(900)))
    length_cols = F.length(F.coalesce("text", F.lit(""))), F.length("next_text")
    assert (
        collect_sorted_rows(
            similarity_df, "doc_id", *length_cols, "near_next", "near_edited"
        )
        == expected
    )
    assert sum(0 < row[3] < 1 and 0 < row[4] < 1 for row in expected) > 20
    assert "Python" not in get_physical_plan(similarity_df)


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_duplicate_rows_do_not_cause_partition_skew(spark, doc_id):
    docs = spark.range(4_000).selectExpr(
        f"bigint({doc_id}) AS doc_id", "'same' AS text", "id"
    )
    pairs_df = sketches.compare_neighbours(docs, tie_break=["id"])
    partition_counts = Counter(
        collect_sorted_rows(pairs_df, F.spark_partition_id(), "next_text", "near_next")
    )
    assert {key[1:] for key in partition_counts} == {("same", 1.0)}
    assert partition_counts.total() == 4_000 and max(partition_counts.values()) < 1_000


def test_empty_input(spark):
    assert sketches.compare_neighbours(documents(spark, [])).collect() == []
    assert sketches.fingerprint_documents(documents(spark, [])).collect() == []
