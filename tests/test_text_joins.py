"""Tests for substring, edit-distance and similarity joins against brute-force pairwise comparison."""

import itertools
import random
import string
from functools import cache

import pytest

from pubweave.operators.minhash import bands_needed
from pubweave.operators.similarity import similar_by_trigrams, similar_by_words
from pubweave.operators.text_search import (
    MAX_BROADCAST_BYTES,
    find_substring_matches,
    within_edit_distance,
)
from pubweave.plans.fees.matching import fuzzy_match_paid_titles
from pubweave.sql_definitions import build_definition_sql
from tests.brute_force import jaccard, trigrams
from tests.builders import make_df
from tests.comparison import get_physical_plan, query_tables, collect_sorted_rows
from tests.traffic import shuffles


def generate_random_texts(seed, count, max_length, alphabet="abé𝒜"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_finds_substring_matches_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [
        (n, n % 2, text)
        for n, text in enumerate([None, *generate_random_texts(1, 80, 30)])
    ]
    terms = [(n % 2, term, n) for n, term in enumerate(generate_random_texts(2, 80, 6))]
    matches_df = find_substring_matches(
        make_df(spark, texts, "id int, scope int, text string"),
        make_df(spark, terms, "scope int, needle string, label int"),
        ["id"],
        broadcast_bytes,
    )
    assert set(collect_sorted_rows(matches_df, "id", "label")) == {
        (text_id, label)
        for (text_id, scope, text), (term_scope, term, label) in itertools.product(
            texts, terms
        )
        if text and term and scope == term_scope and term in text
    }
    assert ("Broadcast" in get_physical_plan(matches_df)) == (broadcast_bytes > 0)


@cache
def edits(first, second):
    if not first or not second:
        return len(first + second)
    substitution_cost = edits(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost, edits(first[1:], second) + 1, edits(first, second[1:]) + 1
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    texts = set(generate_random_texts(3, 250, 9))
    names = set(generate_random_texts(4, 120, 9))
    matches_df = within_edit_distance(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, zip(names), "name string"),
        limit,
    )
    distances = ((*pair, edits(*pair)) for pair in itertools.product(texts, names))
    assert collect_sorted_rows(matches_df) == sorted(
        row for row in distances if row[2] <= limit
    )


def test_word_similarity_join_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(150)]
    word_lists = []
    for size in [*range(3, 16), 50, 58, 62, 64, 66, 70, 80, 100]:
        base_words = rng.sample(vocabulary[: max(20, 2 * size)], size)
        for _ in range(10):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 7 + 1))
            word_lists.append(
                sampled_words + rng.sample(vocabulary, rng.randint(0, size // 7 + 1))
            )
    word_lists += [word_lists[40]] * 3
    titles = [
        (n, rng.choice([" ", ", ", "-"]).join(words))
        for n, words in enumerate(word_lists)
    ]
    texts_df = make_df(
        spark, [*titles, (-1, None), (-2, ""), (-3, "")], "member int, text string"
    )

    word_sets = [
        (n, set(words)) for n, words in enumerate(word_lists) if len(set(words)) >= 5
    ]
    pairs = (
        (m, n, jaccard(a, b)) for (m, a), (n, b) in itertools.combinations(word_sets, 2)
    )
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert {0.8, 1.0} < {pair[2] for pair in expected}
    assert collect_sorted_rows(similar_by_words(texts_df, 0.8, min_words=5)) == expected


def test_shuffle_volume_scales_linearly_without_rare_words(spark):
    def count_shuffled_rows(num_texts):
        rng = random.Random(8)
        vocabulary = [f"w{n}" for n in range(60)]
        word_lists = [rng.sample(vocabulary, 10) for _ in range(num_texts)]
        texts = map(" ".join, [word_lists[0][:9], *word_lists])
        texts_df = make_df(spark, enumerate(texts), "member int, text string")
        with shuffles(spark) as shuffle_metrics:
            assert collect_sorted_rows(similar_by_words(texts_df, 0.8)) == [(0, 1, 0.9)]
        return shuffle_metrics.rows

    assert count_shuffled_rows(4_000) < 4.4 * count_shuffled_rows(1_000)


def test_long_texts_are_compared_without_truncation(spark):
    spans = [(0, 10_000), (1_000, 11_000), (0, 7_000)]
    texts = [" ".join(f"w{n}" for n in range(*span)) for span in spans]
    texts_df = make_df(spark, enumerate(texts), "member int, text string")
    assert collect_sorted_rows(similar_by_words(texts_df, 0.8)) == [(0, 1, 9 / 11)]


def test_trigram_join_has_high_recall_just_above_threshold(spark):
    rng = random.Random(6)
    corpus = [
        "".join(rng.choices(string.ascii_lowercase + "é𝒜", k=100)) for _ in range(300)
    ]
    queries = [text[: rng.randint(68, 76)] for text in corpus] + [
        corpus[0],
        corpus[0],
        "ab",
        None,
    ]
    corpus.append(corpus[0])
    actual = collect_sorted_rows(
        similar_by_trigrams(
            make_df(spark, enumerate(queries), "member int, text string"),
            make_df(spark, enumerate(corpus), "member int, text string"),
            threshold=0.7,
        )
    )
    query_trigrams = [(n, trigrams(text)) for n, text in enumerate(queries) if text]
    pairs = itertools.product(query_trigrams, enumerate(map(trigrams, corpus)))
    expected = {
        (m, n, jaccard(a, b)) for (m, a), (n, b) in pairs if jaccard(a, b) >= 0.7
    }
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 150
    assert sum(similarity == 1 for _, _, similarity in actual) == 4


def test_band_count_meets_target_recall_for_each_band_size():
    for band_size in (1, 4, 7, 13):
        num_bands = bands_needed(band_size, threshold=0.7, recall=0.99)
        assert 1 - (1 - 0.7**band_size) ** num_bands >= 0.99


def test_fuzzy_payment_matching_has_high_recall_and_no_false_positives(
    spark, sample_dir
):
    def iter_title_trigrams(definition_name, title_column, *key_columns):
        rows = query_tables(
            sample_dir, build_definition_sql(definition_name)
        ).to_pylist()
        unmatched = (row for row in rows if row.get("matched_by", "none") == "none")
        for row in unmatched:
            lowered = (row[title_column] or "").lower()
            text = "".join(
                char for char in lowered if char.isalpha() or char in string.digits
            )
            if len(text) >= 20:
                yield tuple(row[column] for column in key_columns), trigrams(text)

    pairs = itertools.product(
        iter_title_trigrams("matched_payments", "title", "payment_id"),
        iter_title_trigrams(
            "merge_publications", "article_title", "database", "record_id"
        ),
    )
    expected = {
        (*payment, *paper, jaccard(a, b))
        for (payment, a), (paper, b) in pairs
        if jaccard(a, b) >= 0.7
    }
    actual = collect_sorted_rows(fuzzy_match_paid_titles(spark, sample_dir))
    assert set(actual) <= expected and len(actual) >= 0.95 * len(expected) > 0
