"""Language identification by averaging a GRU's per-byte predictions over each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.llm.batches import flatten_texts, concat_ranges, apply_text_udf
from pubweave.llm.byte_gru import PADDING, ByteGru
from pubweave.llm.spelling import SpellingModel

UNDETERMINED = "und"

# Windows per inference batch, sized so that their hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 768

# Oversample by this factor so that sampling variance doesn't leave too few texts.
_OVERSAMPLING_FACTOR = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Network hyperparameters and training sample limits.

    The sample takes one excerpt of ``excerpt_chars``, at a pseudo-random offset, from each of up to
    ``docs_per_language`` distinct texts per language. Exceeding ``max_languages`` is an error.
    A window is unfamiliar if its spelling score lies ``deviations`` beyond the sample's norm.
    """

    hidden: int = 16
    window: int = 96
    steps: int = 200
    batch: int = 64
    docs_per_language: int = 1_000
    excerpt_chars: int = 384
    max_languages: int = 200
    deviations: float = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its language labels, spelling model and window size in bytes."""

    languages: tuple[str, ...]
    network: ByteGru
    spelling: SpellingModel
    window: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean per-byte language probabilities and its familiarity score."""
        data, offsets = flatten_texts(pc.utf8_lower(texts))
        doc_idx, starts = _window_starts(offsets, self.window)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        letter_counts, is_familiar = np.zeros((2, len(doc_idx)))
        for batch_start in range(0, len(doc_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[doc_idx[batch] + 1], self.window
            )
            window_scores = self.network.probabilities(windows).sum(axis=0).T
            np.add.at(prob_sums, doc_idx[batch], window_scores)
            letter_counts[batch], is_familiar[batch] = self.spelling.judge(
                windows, window_scores.argmax(axis=1)
            )
        num_familiar, num_letters = (
            np.bincount(doc_idx, n, len(texts))
            for n in (letter_counts * is_familiar, letter_counts)
        )
        return prob_sums / np.maximum(np.diff(offsets), 1)[
            :, None
        ], num_familiar / np.maximum(num_letters, 1)


def train_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, weighting all languages equally.

    Rows with no language or no letters are dropped, and texts are deduplicated. The model is
    independent of row order and partitioning. Empty input yields a model with no languages.
    """
    sample = _sample_excerpts(labelled_df, settings)
    languages, first_rows, row_counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = flatten_texts(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    rng = np.random.default_rng(0)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=settings.batch)
        rows = first_rows[labels] + rng.integers(row_counts[labels])
        starts, ends = offsets[rows], offsets[rows + 1]
        starts = starts + rng.integers(
            np.maximum(ends - starts - settings.window, 0) + 1
        )
        return _extract_windows(data, starts, ends, settings.window), labels

    network = ByteGru.untrained(settings.hidden, len(languages), rng)
    if len(languages) > 1:
        network.train(sample_batch, settings.steps)
    doc_idx, starts = _window_starts(offsets, settings.window)
    windows = _extract_windows(data, starts, offsets[doc_idx + 1], settings.window)
    window_labels = np.repeat(np.arange(len(languages)), row_counts)[doc_idx]
    spelling = SpellingModel.fit(windows, doc_idx, window_labels, settings.deviations)
    return LanguageModel(tuple(languages), network, spelling, settings.window)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred``, with ``lang_score`` and ``familiarity``.

    Texts of any length are processed in consecutive windows, resetting the hidden state for each.
    The score approximates the fraction of the text in the predicted language, assuming it only uses
    known languages; ties are broken alphabetically. ``familiarity`` checks that assumption: it is
    the fraction of letters in windows whose spelling matches their predicted language, and is
    near 0 for an unseen language.

    Null texts and texts without letters get ``und`` and 0 for both scores, as do all texts if the
    model has no languages.
    """
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        defaults = np.zeros((len(texts), 1)), np.zeros(len(texts))
        probs, familiarity = model.read(texts) if model.languages else defaults
        scores = probs.max(axis=1)
        labels = np.where(scores > 0, probs.argmax(axis=1), len(model.languages))
        return lang_codes.take(labels), np.minimum(scores, 1.0), familiarity

    schema = "lang_pred string, lang_score double, familiarity double"
    return docs_df.withColumns(
        apply_text_udf(docs_df, predict, schema, _text_with_letters())
    )


def _text_with_letters() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))


def _sample_excerpts(labelled_df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Return excerpts of the texts with the lowest hashes per language, sorted by language.

    A prefilter based on each language's count of distinct usable texts limits the rows to rank.
    """
    texts_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna(
        subset=["lang"]
    )
    num_texts = F.count_distinct(
        F.when(_text_with_letters().isNotNull(), F.xxhash64("text"))
    )
    lang_counts = (
        texts_df.groupBy("lang").agg(num_texts).take(settings.max_languages + 1)
    )
    if len(lang_counts) > settings.max_languages:
        raise ValueError(f"The rows have more than {settings.max_languages} languages")
    lang_size = F.coalesce(
        *(F.when(F.col("lang") == lang, count) for lang, count in lang_counts), F.lit(1)
    )
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - settings.excerpt_chars, F.lit(1))
    )
    excerpt = F.substring(
        _text_with_letters(), start + 1, settings.excerpt_chars
    ).alias("excerpt")
    candidates_df = texts_df.filter(
        sample_key * lang_size <= _OVERSAMPLING_FACTOR * settings.docs_per_language
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked_df = (
        candidates_df.select("lang", sample_key, excerpt)
        .dropna()
        .distinct()
        .withColumn("place", rank)
    )
    sample = ranked_df.filter(F.col("place") <= settings.docs_per_language).toArrow()
    return sample.sort_by([("lang", "ascending"), ("lot", "ascending")])


def _window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and byte offset of each consecutive window covering the texts."""
    counts = -(-np.diff(offsets) // window_size)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    return doc_idx, offsets[doc_idx] + window_size * concat_ranges(
        np.zeros_like(counts), counts
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    positions = starts + np.arange(window_size)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
