"""Out-of-distribution detection for language identification, based on spelling.

A classifier distributes probability over its known labels, so it can confidently mislabel an
unseen language. This check is absolute rather than relative: it compares the surprisal of a
window's byte trigrams under the assigned language with that of real windows of that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pubweave.llm.batches import SPACE
from pubweave.llm.byte_gru import PADDING

_HASH_BITS = 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PSEUDO_COUNT = 0.05
# With fewer texts, a language's baseline surprisal can't be estimated, so all windows pass.
_MIN_TEXTS = 10
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_DEVIATIONS_PER_MAD = 1.4826

# Digits, punctuation and padding map to a space; any non-ASCII byte counts as a letter.
_LETTERS = np.array(
    [
        n if 128 <= n < PADDING or chr(n).islower() else SPACE
        for n in range(PADDING + 1)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class SpellingModel:
    """Per-language hashed trigram surprisal (``surprise``), with a baseline and a tolerance.

    A window of n letters is in-distribution if its surprisal is at most
    ``usual * n + slack * sqrt(n)``. Short windows get a wider per-letter margin to allow for their
    higher variance.
    """

    surprise: np.ndarray
    usual: np.ndarray
    slack: np.ndarray

    @classmethod
    def fit(
        cls, windows: np.ndarray, text_ids: np.ndarray, labels: np.ndarray, n_std: float
    ) -> SpellingModel:
        """Fit the model on ``windows`` (one per column) with their ``text_ids`` and ``labels``.

        Each text is scored on leave-one-out counts to simulate unseen text. The tolerance is
        ``n_std`` robust standard deviations of those scores, so a few wrong labels can't widen it.
        """
        hashes, is_letter = _hash_trigrams(windows)
        n_languages = labels.max(initial=-1) + 1
        surprisal = np.empty((n_languages, 1 << _HASH_BITS), np.float16)
        baseline = np.zeros(n_languages)
        tolerance = np.full(n_languages, np.inf)
        for language in range(n_languages):
            byte_idx, window_idx = np.nonzero(is_letter & (labels == language))
            buckets = hashes[byte_idx, window_idx]
            counts = np.bincount(buckets, minlength=1 << _HASH_BITS) + _PSEUDO_COUNT
            surprisal[language] = -np.log2(counts / counts.sum())
            if len(np.unique(text_ids[window_idx])) < _MIN_TEXTS:
                continue
            pair_keys = text_ids[window_idx] << _HASH_BITS | buckets
            _, pair_idx, pair_counts = np.unique(
                pair_keys, return_inverse=True, return_counts=True
            )
            _, window_idx, n_letters = np.unique(
                window_idx, return_inverse=True, return_counts=True
            )
            scores = np.bincount(
                window_idx,
                -np.log2((counts[buckets] - pair_counts[pair_idx]) / counts.sum()),
            )
            baseline[language] = np.median(scores / n_letters)
            residuals = (scores - baseline[language] * n_letters) / np.sqrt(n_letters)
            tolerance[language] = n_std * max(
                _DEVIATIONS_PER_MAD * np.median(np.abs(residuals)), 1
            )
        return cls(surprisal, baseline, tolerance)

    def judge(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's letter count and whether it is in-distribution for its label."""
        hashes, is_letter = _hash_trigrams(windows)
        surprisal = self.surprise.take(hashes + (labels << _HASH_BITS))
        scores = (surprisal * is_letter).sum(axis=0, dtype=np.float32)
        n_letters = is_letter.sum(axis=0)
        margin = self.slack[labels] * np.sqrt(np.maximum(n_letters, 1))
        return n_letters, scores <= self.usual[labels] * n_letters + margin


def _hash_trigrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each byte, and whether the byte is a letter."""
    normalized = np.pad(_LETTERS[windows], ((1, 1), (0, 0)), constant_values=SPACE)
    trigrams = normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:]
    return trigrams * _GOLDEN_RATIO >> (32 - _HASH_BITS), normalized[1:-1] != SPACE
