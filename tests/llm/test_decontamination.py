"""Test Wu-Manber search against a brute-force reference implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubweave.llm.decontamination import mark_contamination
from pubweave.llm.jobs import benchmark_contamination
from pubweave.llm.wu_manber import PatternFilter, PatternSet
from pubweave.sql_definitions import build_definition_sql
from pubweave.workspace import materialize
from tests.builders import make_df
from tests.comparison import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_words,
    add_conflicting_columns,
)

OUTPUT_COLUMNS = ("doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return add_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def reference_search(text, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ngram_index = {}
    for item_id, item in items:
        width = min(len(item := tokenize(item)), 13)
        for start in range(len(item) - width + 1 if item else 0):
            ngram_index.setdefault(tuple(item[start : start + width]), set()).add(
                str(item_id or "")
            )
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids),
        20 * len(hit_positions) >= max(len(words), 1),
    )


@given(st.integers(1, 6), st.integers(0, 900), st.integers(0, 999))
@settings(deadline=None, max_examples=60)
def test_search_finds_all_occurrences(length, size, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(3, size=(5, length)), axis=0)
    text = rng.integers(-1, 3, size)
    assert sorted(zip(*PatternSet(patterns).search(text))) == [
        (start, pattern_index)
        for start in range(size - length + 1)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if text[start : start + length].tolist() == pattern
    ]


@given(st.sampled_from([1, 2, 3, 13, 70]), st.integers(1, 12), st.integers(0, 999))
@settings(deadline=None, max_examples=60)
def test_filter_has_no_false_negatives_and_few_false_positives_when_large(
    length, bits, seed
):
    rng = np.random.default_rng(seed)
    text = rng.integers(2**64, size=3_000, dtype=np.uint64)
    ends = rng.integers(length - 1, len(text), 50)
    pattern_filter = PatternFilter(bits)
    cell_masks = {}
    for cell, mask in zip(*pattern_filter.cells(text, ends, length)):
        cell_masks[cell] = cell_masks.get(cell, 0) | mask
    pattern_filter.fill(np.array(list(cell_masks)), np.array(list(cell_masks.values())))
    candidate_ends = set(pattern_filter.candidates(text, length))
    assert candidate_ends >= set(ends) and (
        bits < 10 or len(candidate_ends) <= len(ends) + 2
    )


@pytest.mark.parametrize("part_bytes", [10**6, 600])
def test_hits_match_reference_regardless_of_benchmark_partitioning(spark, part_bytes):
    rng = random.Random(5)
    passages = [generate_random_words(rng, 20) for _ in range(6)]
    items = [(i + 8, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[0],
        (2, items[0][1]),
        (3, "Same, ROW!"),
        (None, "one"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        ", ".join(passages[0]).upper(),
        " ".join(passages[1][:12]),
        " ".join(passages[1][12:] + passages[2][3:16] + passages[3]),
        " ".join(passages[4][:13] + generate_random_words(rng, 247)),
        " ".join(passages[4][:13] + generate_random_words(rng, 248)),
        " ".join(passages[5][:9] + ["changed"] + passages[5][10:]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, partitions=1)
    benchmark_df = benchmark(spark, items)
    actual = collect_sorted_rows(
        mark_contamination(docs_df, benchmark_df, part_bytes=part_bytes),
        *OUTPUT_COLUMNS,
    )
    assert actual == sort_rows(
        (doc_id, *reference_search(text, items)) for doc_id, text in rows
    )
    assert [row[0] for row in actual if row[-1]] == [0, 2, 3, 9004, 9007, 9007]


def test_partitioned_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [
        (i, " ".join(generate_random_words(random.Random(i), 20))) for i in range(1, 7)
    ]
    docs_df = documents(spark, items)
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    result_df = mark_contamination(docs_df, benchmark(spark, items), part_bytes=600)
    assert [table.schema.types for table in collected_tables] == [
        [pa.int32(), pa.int64()]
    ]
    assert collect_sorted_rows(result_df, *OUTPUT_COLUMNS) == [
        (doc_id, *reference_search(text, items)) for doc_id, text in items
    ]


def test_partitioned_benchmark_scans_documents_twice_without_cross_join(
    spark, monkeypatch
):
    items = [
        (i, " ".join(generate_random_words(random.Random(i % 150), 30)))
        for i in range(1, 200)
    ]
    rows = [(i, f"As in {text[8 * (i % 24) :]} and so on") for i, text in items]
    rows_scanned = spark.sparkContext.accumulator(0)
    plans = []

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def spy_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr("pubweave.llm.routed_search.materialize", spy_materialize)
    docs_df = documents(spark, rows)
    docs_df = docs_df.mapInArrow(count_scanned_rows, docs_df.schema)
    part_bytes = sum(len(text) for _, text in items) // 20
    result_df = mark_contamination(
        docs_df, benchmark(spark, items), part_bytes=part_bytes
    )
    assert collect_sorted_rows(result_df, *OUTPUT_COLUMNS) == [
        (doc_id, *reference_search(text, items)) for doc_id, text in rows
    ]
    assert rows_scanned.value == 2 * len(rows)
    assert plans and not re.search(
        "Cartesian|NestedLoop", "".join(plans) + get_physical_plan(result_df)
    )


def test_empty_tables(spark):
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = mark_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result_df, *OUTPUT_COLUMNS) == [(1, 2, [], 0, [], False)]


def test_job_matches_sql_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, build_definition_sql("benchmark_contamination")
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("compute_batch") == 1
