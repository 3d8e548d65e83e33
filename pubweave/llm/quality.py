"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Overlapping labelling functions vote on every document. Expectation-maximisation estimates each
function's accuracy from their agreement and converts the votes into the probability that a
document is good. These soft labels train a linear scorer on hashed features, which also scores
documents on which the labelling functions abstain or conflict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import to_list_array, apply_text_udf
from pubweave.llm.descent import optimise_with_adam
from pubweave.llm.quality_signals import LABELLERS, TextSignals
from pubweave.workspace import materialize

# Prior pseudo-counts: a labeller is correct in 8 of 10 votes, and 8 of 10 texts are good.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_ITERATIONS = 1_000
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class ScorerSettings:
    """Hyperparameters for fitting ``2 ** bits`` weights on at most ``sample_docs`` full texts."""

    bits: int = 13
    sample_docs: int = 4_000
    steps: int = 150
    ridge: float = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy excluding abstentions."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by EM from the distinct rows of ``votes`` and their document ``counts``."""
        prior = _PRIOR_RIGHT / _PRIOR_VOTES
        model = cls(prior, np.full(votes.shape[1], prior))
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * model.chance_good(votes)
            correct_counts = good_counts @ (votes > 0) + (counts - good_counts) @ (
                votes < 0
            )
            accuracies = (correct_counts + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            # Floor the accuracies at chance level to prevent label switching between good and bad.
            accuracies = np.maximum(accuracies, 0.5)
            converged = np.abs(accuracies - model.accuracies).max() < 1e-9
            model = cls(
                (good_counts.sum() + _PRIOR_RIGHT) / (counts.sum() + _PRIOR_VOTES),
                accuracies,
            )
            if converged:
                break
        return model

    def chance_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return _sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for a text with no words."""
        signals = TextSignals(texts)
        feature_indices = signals.feature_slots(len(self.weights).bit_length() - 1)
        weight_sums = np.bincount(
            signals.doc, sum(self.weights[idx] for idx in feature_indices), len(texts)
        )
        return _sigmoid(self.bias + weight_sums * signals.word_weight) * (
            signals.words.counts > 0
        )


def train_quality_model(
    docs: DataFrame, settings: ScorerSettings = ScorerSettings()
) -> QualityModel:
    """Train a quality model using only ``doc_id`` and ``text``.

    The label model counts the votes on every row, including duplicates. Only the distinct vote
    vectors, at most ``3 ** len(LABELLERS)``, are collected to the driver to fit it. With empty
    input, the model accepts every text that contains a word.
    """
    votes_df = docs.select("text").withColumns(
        apply_text_udf(docs, _compute_votes, "votes array<byte>")
    )
    vote_counts = votes_df.groupBy("votes").count().toArrow()
    votes = _vote_matrix(vote_counts)
    counts = vote_counts["count"].to_numpy()
    order = np.lexsort(votes.T)
    label_model = LabelModel.fit(votes[order], counts[order])

    sample_key = F.pmod(F.xxhash64("doc_id", "text"), _SAMPLING_BUCKETS).alias("lot")
    fraction = settings.sample_docs / max(int(counts.sum()), 1)
    sampled_df = materialize(
        docs.select("text", sample_key).filter(
            F.col("lot") < fraction * _SAMPLING_BUCKETS
        ),
        "sample",
    )
    feature_cols = apply_text_udf(
        docs,
        lambda texts: _extract_votes_and_features(texts, settings.bits),
        "votes array<byte>, slots array<int>, shares array<float>",
    )
    train_df = (
        sampled_df.orderBy("lot")
        .limit(settings.sample_docs)
        .withColumns(feature_cols)
        .drop("text")
    )
    return _fit_scorer(train_df.toArrow().sort_by("lot"), label_model, settings)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` for each full text and an ``accepted`` flag (score >= threshold).

    Null texts and texts with no words score 0. Identical texts get the same score, and no rows are
    dropped. A text on which every labeller abstains, such as one under ten words or in a script
    without spaces, does not contribute to training but is still scored. With so few words, its
    score is dominated by the model's bias, so it is accepted unless those words resemble the
    low-quality text in the corpus.
    """
    score_cols = apply_text_udf(
        docs, lambda texts: (model.score(texts),), "quality_score double"
    )
    return docs.withColumns(
        {**score_cols, "accepted": score_cols["quality_score"] >= threshold}
    )


def _compute_votes(texts: pa.Array) -> tuple[pa.Array]:
    return (_vote_lists(TextSignals(texts)),)


def _extract_votes_and_features(
    texts: pa.Array, bits: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    signals = TextSignals(texts)
    flat_idx = np.concatenate(
        [
            signals.doc << bits | feature_idx
            for feature_idx in signals.feature_slots(bits)
        ]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    doc_idx, feature_idx = np.divmod(flat_idx, 1 << bits)
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    return (
        _vote_lists(signals),
        to_list_array(feature_idx.astype(np.int32), offsets),
        to_list_array(
            (counts * signals.word_weight[doc_idx]).astype(np.float32), offsets
        ),
    )


def _vote_lists(signals: TextSignals) -> pa.Array:
    votes = signals.votes()
    return to_list_array(votes.ravel(), np.arange(len(votes) + 1) * len(LABELLERS))


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELLERS))


def _fit_scorer(
    sample: pa.Table, label_model: LabelModel, settings: ScorerSettings
) -> QualityModel:
    """Fit a logistic regression to the soft labels of the texts with at least one vote."""
    votes = _vote_matrix(sample)
    target = label_model.chance_good(votes)
    has_vote = votes.any(axis=1)
    doc_idx = pc.list_parent_indices(sample["slots"].combine_chunks()).to_numpy()
    feature_idx = pc.list_flatten(sample["slots"]).to_numpy().astype(np.intp)
    feature_values = pc.list_flatten(sample["shares"]).to_numpy()
    weights = np.zeros(1 << settings.bits)
    bias = np.array([_log_odds(label_model.good_share)])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(
            bias
            + np.bincount(doc_idx, weights[feature_idx] * feature_values, len(target))
        )
        error = (probs - target) * has_vote / max(has_vote.sum(), 1)
        weight_grads = np.bincount(
            feature_idx, error[doc_idx] * feature_values, len(weights)
        )
        return weight_grads + settings.ridge * weights, error.sum(keepdims=True)

    optimise_with_adam([weights, bias], compute_gradients, settings.steps, rate=0.3)
    return QualityModel(label_model, weights, float(bias[0]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
