"""Test near-duplicate grouping against an all-pairs Jaccard similarity reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubweave.llm.jobs import near_duplicate_groups
from pubweave.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from pubweave.llm.shingle_sets import min_max_signatures
from tests.builders import make_df
from tests.comparison import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    split_on_whitespace,
    read_table_rows,
)


def shingles(text):
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_duplicate_groups(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets.keys() - {None}):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            min(components[doc_id]) == doc_id,
        )
        for doc_id, _ in rows
    )


def make_near_duplicate_texts():
    """Build transitive chains, pairs at the similarity threshold, and variants of which only some match."""
    rng = random.Random(6)
    chain_words, base_words, passage, pair_words = (
        generate_random_words(rng, size) for size in (200, 120, 50, 9)
    )
    chain = [chain_words[start : start + 74] for start in range(0, 120, 10)]
    shared_prefix_texts = [
        passage + generate_random_words(rng, rng.randrange(4, 40)) for _ in range(60)
    ]
    variants = []
    for _ in range(150):
        variant = list(base_words)
        for position in rng.sample(range(4, 120, 6), rng.randrange(3, 6)):
            variant[position] = "edit"
        variants.append(variant)
    texts = [
        *chain,
        *shared_prefix_texts,
        *variants,
        pair_words[:7],
        pair_words[:8],
        pair_words[1:],
        pair_words[:3],
        pair_words[:3],
        pair_words[:4],
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "likeness",
    # Single-row LSH bands create large, mixed buckets, so tiled comparison must find nearly all matches.
    [
        SimilaritySettings(),
        SimilaritySettings(permutations=8, band_rows=1, stripe_shingles=2_000),
    ],
)
def test_groups_match_all_pairs_reference(spark, likeness):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    rows += [(-5, LONG_TEXT.upper() + " more"), (9010, "oNE")]
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), likeness)
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(doc_id, "Copy of a text") for doc_id in range(3, 400)]
    rows += [(1, None), (2, None), (0, "a"), (0, "a")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in range(4)
    ]


def test_retained_rows_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = spark.range(6).selectExpr(
        "id AS doc_id", "concat('Text ', id % 2) AS text"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert collect_sorted_rows(deduped_df) == [(0, "Text 0"), (1, "Text 1")]


def test_handles_duplicate_rows_and_null_ids_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("pubweave.llm.near_duplicates._BROADCAST_IDS", 0)
    retained_rows = [(None, "a"), (None, "b"), (1, "a"), (3, "c"), (3, "d")]
    deduped_df = drop_near_duplicates(
        documents(spark, [*retained_rows, (2, "A")] * 2 + [(4, "e"), (5, "E")])
    )
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *retained_rows,
        (4, "e"),
    ]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    a, b, c = (
        " ".join(generate_random_words(random.Random(seed), 40)) for seed in range(3)
    )
    rows = [
        ("d1", a),
        ("d2", a),
        ("d2", b),
        ("d3", f"{a} more"),
        ("d3", c),
        ("d3", f"{c} more"),
    ]
    docs_df = make_df(spark, rows + rows[3:] * 50, "doc_id string, text string")
    assert set(
        collect_sorted_rows(
            group_near_duplicates(docs_df), "doc_id", "component_id", "kept"
        )
    ) == {
        ("d1", "d1", True),
        ("d2", "d1", False),
        ("d2", "d2", True),
        ("d3", "d1", False),
        ("d3", "d3", True),
    }
    retained_rows = collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", F.replace("text", F.lit(" more"))
    )
    assert retained_rows == [("d1", a), ("d2", b), ("d3", c)]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_min_max_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials = 20_000
    hashes = np.random.default_rng(7).integers(2**64, size=(trials, 4), dtype=np.uint64)
    offsets = np.arange(trials) * 3

    def compare_signatures(permutations):
        first = hashes[:, :3].ravel()
        second = hashes[:, 1:].ravel()
        return np.equal(
            *(
                min_max_signatures(values, offsets, permutations)
                for values in (first, second)
            )
        )

    min_max_estimates = compare_signatures(16).mean(axis=0)
    minhash_estimates = compare_signatures(32)[:32].mean(axis=0)
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()


def test_job_finds_all_near_duplicates_in_sample(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == reference_duplicate_groups(rows)
