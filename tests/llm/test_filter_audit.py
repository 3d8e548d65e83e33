"""Test the filter audit against a reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pubweave.llm import filter_audit
from pubweave.llm.filter_audit import FilterSet, audit_filters, find_failures
from pubweave.llm.jobs import filter_interactions
from pubweave.sql_definitions import build_definition_sql
from tests.builders import make_df
from tests.comparison import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_random_words,
    add_conflicting_columns,
)


def make_documents_df(spark, rows):
    df = make_df(spark, rows, "doc_id long, text string, source string")
    return add_conflicting_columns(df.repartition(3))


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "doc_id long, quality int, toxic int")
    )


def get_failed_filter_codes(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {code for code, failed in conditions.items() if failed}


def reference_audit(rows, labels):
    doc_failures = [
        (doc_id, source or "", get_failed_filter_codes(doc_id, text or "", rows))
        for doc_id, text, source in rows
    ]
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    steps, shapley = [], Counter()
    for part in {source for _, source, _ in doc_failures}:
        source_docs = [
            (doc_id, failed)
            for doc_id, source, failed in doc_failures
            if source == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = source_docs, []
            for step, code in enumerate(order, 1):
                removed = [doc for doc in remaining if code in doc[1]]
                remaining = [doc for doc in remaining if code not in doc[1]]
                redundant_count = sum(code in failed for _, failed in already_removed)
                unique_count = sum(failed == {code} for _, failed in source_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant_count,
                        unique_count,
                        *removed_by_label,
                    )
                )
                shapley[part, code] += len(removed)
                already_removed += removed
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def make_boundary_rows():
    """Build rows just above and below each filter threshold, with duplicates across sources."""
    rng = random.Random(3)
    words = generate_random_words(rng, 200)
    bodies = [
        words,
        words[1:],
        words[:100] * 2,
        words[:100] * 2 + words[:1],
        words[:3] * 9,
    ]
    suffixes = ["", "|", "A" * 32, "A" * 33, "É" * 99, "A" * 40 + "#"]
    texts = [" ".join(body) + suffix for body in bodies for suffix in suffixes] + [
        "A" + "😀" * 49
    ]
    rows = [
        *enumerate(texts + rng.choices(texts, k=60)),
        *EDGE_CASE_ROWS,
        (3, texts[0]),
    ]
    rows += [(-1, LONG_TEXT), (None, "One"), (9100, "a row without an id")]
    return [
        (doc_id, text, rng.choice(["web", "books", "", None])) for doc_id, text in rows
    ] * 2


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["real hashes", "colliding hashes"]
)
def test_metrics_match_reference_for_every_filter_order(
    spark, many_tasks, monkeypatch, colliding
):
    rows = make_boundary_rows()
    if colliding:
        monkeypatch.setattr(
            filter_audit, "text_digest", lambda text: F.length(text) % 2
        )
        rows = [(doc_id, text, source) for doc_id, (_, text, source) in enumerate(rows)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(70)]
    labels += [
        (1, 1, 0),
        (2, 1, None),
        (3, None, None),
        (None, 1, 1),
        (777, 1, 1),
        (9007, 1, 1),
    ]
    audit_df = audit_filters(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert collect_sorted_rows(audit_df) == reference_audit(rows, labels)


def test_heavily_duplicated_text_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    text_expr = "if(id % 3 = 0, 'the same', concat('text ', id)) AS text"
    docs_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS doc_id", text_expr, "'' AS source"
    )
    counts_df = find_failures(docs_df).groupBy("failures").count()
    assert sort_rows(counts_df.collect()) == [(1, 60_001), (17, 29_999)]
    assert re.search(
        r"SortMergeJoin\(skew=true\).*LeftSemi", get_physical_plan(counts_df)
    )


def test_custom_filters_and_grouping_column(spark):
    filters = FilterSet({"q": lambda text, words: text.endswith("?")}, copy_filter="c")
    docs_df = make_documents_df(
        spark, [(1, "why?", "a"), (2, "why?", "b"), (3, "so", "c")]
    )
    audit_df = audit_filters(docs_df, make_labels_df(spark, []), filters, part="kind")
    assert collect_sorted_rows(
        audit_df, "part", "filter_order", "step", "removed", "shapley"
    ) == [
        ("clash", "cq", 1, 1, 1),
        ("clash", "cq", 2, 1, 3),
        ("clash", "qc", 1, 2, 3),
        ("clash", "qc", 2, 0, 1),
    ]
    with pytest.raises(ValueError, match="distinct letters"):
        FilterSet(filters.row_filters, copy_filter="q")


def test_empty_input(spark):
    assert (
        audit_filters(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1, 1)])
        ).collect()
        == []
    )


def test_job_matches_sql(spark, sample_dir):
    audit_df = filter_interactions(spark, sample_dir)
    assert_matches_sql(
        audit_df, sample_dir, build_definition_sql("filter_interactions")
    )
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(audit_df))
