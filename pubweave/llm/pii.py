"""Detect and redact PII, using only built-in functions and no shuffle.

Strict patterns with check digits find definite matches. Permissive generators then propose
overlapping candidates, boosted trees score each by its format and context, and a threshold per
kind, tuned on held-out examples, selects those to redact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.boosted_trees import BoostingSettings, TreeEnsemble
from pubweave.llm.expressions import let, prefix_scan
from pubweave.llm.pii_candidates import (
    PII_KINDS,
    find_base_matches,
    select_by_kind,
    candidates,
    features,
)

# Minimum intersection over union (IoU) for a true span's best candidate to be labelled positive.
_MIN_OVERLAP = 0.8
_FOLDS = 3
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class SpanTrainingSettings:
    """Settings for training the span model on a sample of at most ``max_candidates`` candidates.

    A third of the texts is held out to calibrate the probabilities and to select, for each kind,
    the threshold with the best F-beta score, where recall counts ``recall_weight`` times as much
    as precision.
    """

    max_candidates: int = 50_000
    recall_weight: float = 2.0
    boosting: BoostingSettings = BoostingSettings()


@dataclass(frozen=True)
class SpanModel:
    """A calibrated tree ensemble and the minimum probability for redacting each PII kind."""

    forest: TreeEnsemble
    thresholds: Mapping[str, float]


def train_span_model(
    labelled_docs: DataFrame, settings: SpanTrainingSettings = SpanTrainingSettings()
) -> SpanModel:
    """Fit a model to rows of ``text`` and all its true ``spans`` (``kind``, ``start``, ``end``).

    Rows may be annotated manually or come from
    :func:`~pubweave.llm.pii_examples.generate_synthetic_examples`. Null ``spans`` are treated as
    empty. The model doesn't depend on row order or partitioning. Raises ``ValueError`` if the
    training or calibration split lacks positive or negative candidates.
    """
    sample = _label_candidates(labelled_docs).orderBy("lot", "features", "label")
    sample = sample.take(settings.max_candidates)
    if len({(row.lot % _FOLDS == 0, row.label) for row in sample}) < 4:
        raise ValueError(
            "Too few true or false candidates to fit and calibrate a span model"
        )
    text_hashes, kinds, feature_matrix, labels = map(np.array, zip(*sample))
    is_holdout = text_hashes % _FOLDS == 0
    forest = TreeEnsemble.fit(
        feature_matrix[~is_holdout], labels[~is_holdout], settings.boosting
    )
    forest = forest.calibrated(feature_matrix[is_holdout], labels[is_holdout])
    probabilities = forest.probabilities(feature_matrix)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: select_best_threshold(
            probabilities[mask], labels[mask], settings.recall_weight
        )
        for kind, mask in holdout_masks.items()
    }
    return SpanModel(forest, thresholds)


def select_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the multiple of 0.05 with the best F-beta score, breaking ties by closeness to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        score = (predictions & labels).sum() / max(
            recall_weight**2 * labels.sum() + predictions.sum(), 1
        )
        return score, -abs(threshold - 0.5)

    return float(max(_THRESHOLDS, key=score_threshold))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, in text order: ``start``, ``end``, ``kind``, ``score`` and ``is_base``.

    Offsets are zero-based, in code points, and end-exclusive. Base spans, from the strict patterns,
    are always kept and score 1. A selected candidate is added unless it is nested in another span;
    for identical offsets, a base span takes precedence, then the higher score. Other overlaps remain.

    Texts of any length are searched in full, and a null or empty text has no spans. All rows are
    preserved, including duplicates, and empty input produces empty output.
    """

    def build_span(match: Column, score: Column, is_base: bool) -> Column:
        fields = (match[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(*fields, score.alias("score"), F.lit(is_base).alias("is_base"))

    def score_candidate(match: Column) -> Column:
        return build_span(
            match, model.forest.probability(features(match)), is_base=False
        )

    text = F.col("text")
    base_spans = F.transform(
        find_base_matches(text),
        lambda match: build_span(match, F.lit(1.0), is_base=True),
    )
    selected_spans = F.filter(
        F.transform(candidates(text), score_candidate),
        lambda span: span["score"] >= select_by_kind(span["kind"], model.thresholds),
    )
    return docs.withColumn(
        "spans", _drop_nested_spans(F.concat(base_spans, selected_spans))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``; null text stays null.

    Overlapping spans are merged into one placeholder, using the kind of the first.
    """

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_disjoint = span["start"] >= max_ends[index]
            return F.when(
                is_disjoint,
                F.concat(substring(max_ends[index], span["start"]), placeholder),
            )

        suffix = substring(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # Slicing an array, unlike a UTF-8 string, doesn't get slower as the start offset grows.
    chars = F.split(text, "")
    redacted = let(
        chars,
        lambda array: let(
            _running_max_end(spans), lambda max_ends: replace_spans(array, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run :func:`find_personal_data` and redact ``text``. Offsets refer to the original text."""
    return find_personal_data(docs, model).withColumn(
        "text", redact(F.col("text"), F.col("spans"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as ``kind:start:end,...``, sorted in ``PII_KINDS`` order and then by offset."""

    def format_with_sort_key(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "shown"
        )
        sort_key = (
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
            span["start"],
            span["end"],
        )
        return F.struct(*sort_key, formatted)

    return F.array_join(
        F.sort_array(F.transform(spans, format_with_sort_key))["shown"], ","
    )


def _label_candidates(labelled_docs: DataFrame) -> DataFrame:
    def compute_iou(span: Column, match: Column) -> Column:
        intersection = F.least(span["end"], match["end"]) - F.greatest(
            span["start"], match["start"]
        )
        union = F.greatest(span["end"], match["end"]) - F.least(
            span["start"], match["start"]
        )
        return F.when(span["kind"] == match["kind"], intersection / union).otherwise(
            0.0
        )

    def compute_iou_threshold(span: Column) -> Column:
        ious = F.transform("proposed", lambda match: compute_iou(span, match))
        return F.greatest(F.array_max(ious), F.lit(_MIN_OVERLAP))

    match = F.col("match")
    is_best_match = F.zip_with(
        "spans", "fits", lambda span, threshold: compute_iou(span, match) >= threshold
    )
    label = F.coalesce(F.array_max(is_best_match), F.lit(False)).alias("label")
    candidate_spans = candidates(F.col("text")).alias("proposed")
    return (
        labelled_docs.select(F.xxhash64("text").alias("lot"), "spans", candidate_spans)
        .withColumn("fits", F.transform("spans", compute_iou_threshold))
        # With a plain explode, Spark would push down a filter that re-evaluates all generators.
        .withColumn("match", F.explode_outer("proposed"))
        .filter(match.isNotNull())
        .select("lot", "match.kind", features(match).alias("features"), label)
    )


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["is_base"], -span["score"]
        return F.struct(*sort_key, span.alias("span"))

    def drop_covered(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: span["is_base"] | (span["end"] > max_ends[index]),
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda array: let(
            _running_max_end(array), lambda max_ends: drop_covered(array, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
