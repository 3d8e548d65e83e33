"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pubweave.llm.jobs import document_quality
from pubweave.llm.quality import LabelModel, score_quality, train_quality_model
from pubweave.llm.quality_signals import LABELLERS, TextSignals
from pubweave.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows

# Synthetic prose and deliberately corrupted variants of it.
PROSE = (
    "The river rose in the night and covered the low fields. By morning the farmers had moved "
    "their animals to the ridge, where they waited for it to fall."
)
LOW_QUALITY_TEXTS = {
    "shouted": " ".join(f"{word.upper()}!!" for word in PROSE.split()),
    "symbolic": " ".join(f"{word}###" for word in PROSE.split()),
    "letterless": " | ".join(word for word in PROSE.split() if len(word) > 3),
    "stuttered": " ".join(word for word in PROSE.split() for _ in range(6)),
}


def reference_word_features(text):
    """Yield each word with its shape features and its repeated-word and repeated-bigram flags."""
    patterns = [
        rb"[a-z\x80-\xff]",
        rb"(?s).[A-Z]",
        rb"[0-9]",
        rb"[.!?]",
        rb"[-,;:'\"()]",
    ]
    patterns += [rb"[^a-zA-Z0-9\x80-\xff.!?,;:'\"()-]", rb"^[A-Z]"]
    prev_word, seen_bigrams = None, set()
    for word in (text or "").encode().split():
        symbols = re.findall(patterns[3] + b"|" + patterns[5], word)
        shape = [
            *(bool(re.search(pattern, word)) for pattern in patterns),
            len(word) <= 3,
            len(symbols) > 1,
        ]
        yield word, shape, word == prev_word, (prev_word, word) in seen_bigrams
        seen_bigrams.add((prev_word, word))
        prev_word = word


def plain_votes(text):
    words = list(reference_word_features(text))
    counts = Counter()
    at_sentence_start = True
    for (
        _,
        (lower, upper, digit, terminator, _, symbol, capitalised, short, noisy),
        repeated,
        seen_bigram,
    ) in words:
        plain = (lower or capitalised) and not (
            upper or digit or symbol or noisy or repeated
        )
        counts.update(
            plain=plain, connecting=plain and short, shouted=upper, symbolic=symbol
        )
        counts.update(
            opening=plain and capitalised and at_sentence_start,
            noisy=noisy,
            stuttered=repeated,
        )
        counts.update(
            letterless=not (lower or upper or capitalised), reused_pair=seen_bigram
        )
        at_sentence_start = plain and terminator

    def vote(labeller):
        ratio, (low, high) = counts[labeller.signal] / len(words), labeller.good or (
            1,
            0,
        )
        return (low <= ratio <= high) - (labeller.bad[0] <= ratio <= labeller.bad[1])

    return [
        vote(labeller) if len(words) >= labeller.min_words else 0
        for labeller in LABELLERS
    ]


def reference_label_model(vote_matrix):
    """Fit the class prior and labeller accuracies by expectation-maximisation over documents."""

    def likelihood(votes, label):
        return math.prod(
            a if v == label else 1 - a for v, a in zip(votes, accuracies) if v
        )

    def estimate_accuracy(labeller_votes):
        p_correct = [
            p_good if vote > 0 else 1 - p_good
            for vote, p_good in zip(labeller_votes, posteriors)
            if vote
        ]
        return max((sum(p_correct) + 8) / (len(p_correct) + 10), 0.5)

    prior, accuracies = 0.8, [0.8] * len(LABELLERS)
    for _ in range(150):
        joint = [
            (prior * likelihood(votes, 1), (1 - prior) * likelihood(votes, -1))
            for votes in vote_matrix
        ]
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint]
        prior, accuracies = (sum(posteriors) + 8) / (len(posteriors) + 10), list(
            map(estimate_accuracy, zip(*vote_matrix))
        )
    return [prior, *accuracies]


def reference_score(model, text):
    def mix_hash(state, value):
        mixed = (state * 0xBF58476D1CE4E5B9 + value) % 2**64
        return (mixed ^ mixed >> 31) * 0x94D049BB133111EB % 2**64

    words = list(reference_word_features(text))
    total = 0
    prev_code = 0
    for word, shape, repeated, seen_bigram in words:
        code = sum(bit << i for i, bit in enumerate([repeated, *shape]))
        hashes = (
            xxhash.xxh3_64_intdigest(word),
            mix_hash(2 * code + seen_bigram, 1 << 40),
            mix_hash(code, prev_code),
        )
        total += sum(model.weights[h * len(model.weights) >> 64] for h in hashes)
        prev_code = code
    return 1 / (1 + math.exp(-model.bias - total / (len(words) + 8))) if words else 0.0


def test_votes_label_model_and_scores_match_reference(spark, data_root):
    texts = [doc["text"] for doc in read_table_rows(data_root / "sf0.001", "documents")]
    texts += [PROSE, *LOW_QUALITY_TEXTS.values(), *(text for _, text in EDGE_CASE_ROWS)]
    expected_votes = list(map(plain_votes, texts))
    assert TextSignals(pa.array(texts)).votes().tolist() == expected_votes

    docs = documents(spark, enumerate(texts))
    model = train_quality_model(docs)
    fitted_params = [model.labels.good_share, *model.labels.accuracies]
    assert fitted_params == pytest.approx(
        reference_label_model(expected_votes), abs=1e-6
    )
    scores = collect_sorted_rows(score_quality(docs, model), "doc_id", "quality_score")
    assert scores == [
        (n, pytest.approx(reference_score(model, text))) for n, text in enumerate(texts)
    ]


def test_scorer_classifies_texts_when_all_labellers_abstain(spark, sample_dir):
    model = train_quality_model(read_table(spark, sample_dir, "documents"))
    texts = [
        "Thanks, see you soon.",
        "夜里河水上涨，淹没了低处的田地。" * 40,
        "BUY!! NOW!! " * 4,
    ]
    assert not TextSignals(pa.array(texts)).votes().any()
    scored_df = score_quality(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(scored_df, "doc_id", "accepted") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(11)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.52])
    labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = labels * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    predicted = model.chance_good(votes) >= 0.5
    majority_vote = votes.sum(axis=1) >= 0
    assert (predicted == (labels[:, 0] > 0)).mean() > (
        majority_vote == (labels[:, 0] > 0)
    ).mean() + 0.03


def test_labellers_flag_low_quality_texts_but_not_prose():
    prose_votes, short_votes, *low_quality_votes = TextSignals(
        pa.array([PROSE, "TOO SHORT", *LOW_QUALITY_TEXTS.values()])
    ).votes()
    assert prose_votes.min() == 0 and prose_votes.max() == 1 and not short_votes.any()
    for signal, votes in zip(LOW_QUALITY_TEXTS, low_quality_votes):
        assert votes[[labeller.signal for labeller in LABELLERS].index(signal)] == -1


def test_scorer_generalises_to_unseen_words_and_scores_full_text(spark, sample_dir):
    model = train_quality_model(read_table(spark, sample_dir, "documents"))
    texts = [
        PROSE,
        *LOW_QUALITY_TEXTS.values(),
        f"{PROSE} " * 200 + f"{LOW_QUALITY_TEXTS['symbolic']} " * 2_000,
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(scored_df.filter("accepted"), "doc_id") == [(0,)]


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_and_empty_input(spark, training):
    model = train_quality_model(documents(spark, training))
    scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert (row.quality_score == 0) == (row.doc_id in (9001, 9002, 9003))
        assert row.quality_score <= 1 and row.accepted == (row.quality_score >= 0.5)
    assert score_quality(documents(spark, []), model).collect() == []


def test_job_agrees_with_manual_labels(spark, sample_dir):
    accepted = dict(
        collect_sorted_rows(document_quality(spark, sample_dir), "doc_id", "accepted")
    )
    labels = read_table_rows(sample_dir, "labels")
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert sum(accepted[n] == quality for n in ids) >= min_recall * len(ids)
