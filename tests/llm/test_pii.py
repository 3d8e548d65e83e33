"""Test PII detection and redaction against reference regexes and held-out examples.

All addresses, numbers and keys are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubweave.llm.boosted_trees import BoostingSettings, TreeEnsemble
from pubweave.llm.jobs import personal_data
from pubweave.llm.pii import (
    select_best_threshold,
    find_personal_data,
    redact,
    redact_documents,
    train_span_model,
)
from pubweave.llm.pii_candidates import candidates
from pubweave.llm.pii_examples import generate_synthetic_examples
from tests.builders import make_df
from tests.comparison import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]


def places(spans):
    return sorted((span.kind, span.start, span.end) for span in spans)


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        generate_synthetic_examples(documents(spark, EDGE_CASE_ROWS))
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(7)
    fragments = [
        *" .-+@()_\n😀",
        "a",
        "a@b.c",
        "0",
        "7",
        "255",
        "256",
        "1.2",
        "+49",
        "4111",
        "1111",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "0" * 12, "9" * 12]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(1_500)
    ]
    rows += EDGE_CASE_ROWS
    detections = (
        find_personal_data(documents(spark, rows), model)
        .select("doc_id", "spans")
        .collect()
    )
    base_spans = sort_rows(
        (doc_id, places(span for span in spans if span.is_base))
        for doc_id, spans in detections
    )
    assert base_spans == sort_rows(
        (doc_id, sorted(reference_spans(text))) for doc_id, text in rows
    )
    assert {kind for _, spans in base_spans for kind, *_ in spans} == PATTERNS.keys()


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    pii_cases = {
        "😀 Write to {} soon.": ("jo.vance [at] mailhost [dot] example", "EMAIL"),
        "From {}, with thanks": ("rené.müller@bücher.example", "EMAIL"),
        "Our office ({}) is open.": ("(202) 555-0143", "PHONE"),
        "Please call {} after five.": ("2025550143", "PHONE"),
        "She paid with {}, mistyped.": ("4111 1111 1111 1112", "CARD"),
        "Send it to {} by Monday.": ("DE89 3704 0044 0532 0130 00", "IBAN"),
        "Applicant, SSN {}.": ("987654320", "SSN"),
        "He was born on {} in Oskmere.": ("14.03.1987", "BIRTHDAY"),
        'export API_KEY="{}"': (KEY, "SECRET"),
        "Seen from {} twice.": ("2001:db8::8a2e:370", "IP"),
    }
    clean_texts = [
        "Your order 2025550143 has shipped.",
        "Tracking number: 4111111111111112",
        "The law passed on 14.03.1987 at 10:30:15.",
        f"Fixed in commit {KEY}.",
        "From 1914-1918 some 1 250 000 left; pi is 3.1415926.",
        "Look at library.example for the annual-budget-report-2023 file.",
    ]
    cases = [
        (template.format(value), template.format(f"[{kind}]"))
        for template, (value, kind) in pii_cases.items()
    ]
    cases += zip(clean_texts, clean_texts)
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    redacted_rows = collect_sorted_rows(
        redact_documents(docs_df, model), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows] == [expected for _, expected in cases]


def test_span_with_multiple_candidate_types_is_selected_once(spark, model):
    docs_df = documents(spark, [(1, "ssn 987-65-4320")])
    result_df = find_personal_data(docs_df, model).select(
        candidates(F.col("text")), "spans"
    )
    candidate_spans, selected_spans = map(places, result_df.first())
    assert set(candidate_spans) == {
        ("phone", 4, 15),
        ("ssn", 4, 15),
    } and selected_spans == [("ssn", 4, 15)]


def test_precision_and_recall_on_unseen_examples(spark, model, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = generate_synthetic_examples(docs_df, examples=12_000).exceptAll(
        generate_synthetic_examples(docs_df)
    )
    predictions = find_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), model
    ).collect()

    def covers(span, true_span):
        return (
            span.kind == true_span.kind
            and span.start <= true_span.start
            and true_span.end <= span.end
        )

    # A spaced phone number next to another number has an ambiguous end, so score exact boundaries separately.
    recall_cases = [
        (true_span, row.spans) for row in predictions for true_span in row.truth
    ]
    precision_cases = [
        (span, row.truth)
        for row in predictions
        for span in row.spans
        if not span.is_base
    ]
    assert len(precision_cases) > 1_000
    assert (
        np.mean(
            [
                any(covers(span, true_span) for span in spans)
                for true_span, spans in recall_cases
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                any(covers(span, true_span) for true_span in true_spans)
                for span, true_spans in precision_cases
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [tuple(true_span) in places(spans) for true_span, spans in recall_cases]
        )
        > 0.97
    )


def test_long_and_repetitive_texts_take_linear_time(spark, model):
    repetitive_text = " x ".join(
        ["a" * 300_000, "7" * 300_000, "1-" * 100_000, "b." * 100_000]
    )
    texts = [f"{LONG_TEXT} {repetitive_text} é jo@a.example", "é jo@a.example" * 20_000]
    redacted_df = redact_documents(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), model
    )
    expected = [
        (doc_id, text.replace("jo@a.example", "[EMAIL]"))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", F.md5("text")) == sort_rows(
        (doc_id, text if text is None else hashlib.md5(text.encode()).hexdigest())
        for doc_id, text in [*expected, *EDGE_CASE_ROWS]
    )


def test_overlapping_spans_are_redacted_together(spark):
    spans = [(0, 3, "ip"), (1, 2, "ssn"), (2, 5, "card"), (5, 6, "phone"), (8, 9, "ip")]
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    annotated_df = make_df(spark, [("012345😀789", spans)], schema)
    assert collect_sorted_rows(annotated_df, redact(F.col("text"), F.col("spans"))) == [
        ("[IP][PHONE]😀7[IP]9",)
    ]


def test_calibrated_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.random((9_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) == (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    uncalibrated = TreeEnsemble.fit(
        features[:6_000], labels[:6_000], BoostingSettings(trees=6, depth=2)
    )
    calibrated = uncalibrated.calibrated(features[6_000:], labels[6_000:])
    errors = [
        np.abs(ensemble.probabilities(features) - true_probs).mean()
        for ensemble in (uncalibrated, calibrated)
    ]
    assert errors[1] < 0.03 < errors[0]

    features_df = make_df(
        spark, enumerate(features[:200].tolist()), "n int, features array<double>"
    )
    scored_rows = collect_sorted_rows(
        features_df, "n", calibrated.probability(F.col("features"))
    )
    expected = calibrated.probabilities(features[:200])
    assert [prob for _, prob in scored_rows] == pytest.approx(expected)


def test_threshold_decreases_as_false_negative_cost_increases():
    probs = np.linspace(0, 1, 20_000)
    labels = np.random.default_rng(1).random(len(probs)) < probs
    assert [select_best_threshold(probs, labels, weight) for weight in (0.5, 1, 2)] == [
        0.6,
        0.4,
        0.15,
    ]
    assert select_best_threshold(probs[:0], labels[:0], 2) == 0.5


def test_empty_tables(spark, model):
    assert find_personal_data(documents(spark, []), model).collect() == []
    examples_df = generate_synthetic_examples(documents(spark, []), examples=50)
    assert examples_df.filter("text IS NOT NULL").count() == 50
    with pytest.raises(ValueError, match="Too few"):
        train_span_model(examples_df.limit(0))


def test_job_detects_injected_pii_without_false_positives(spark, sample_dir):
    result_df = personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_spans(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        for kind, pattern in ("card", r"\b\d{16}\b"), (
            "secret",
            r"(?i)\b[0-9a-f]{40}\b",
        ):
            expected_spans += [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, texts[doc_id])
            ]
        assert set(filter(None, spans.split(","))) == set(expected_spans)
