"""Inputs to the quality classifier: heuristic labelling function votes and hashed features.

The heuristics use no word lists. They are designed for scripts that separate words with spaces,
and treat every non-ASCII character as a lowercase letter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pubweave.llm.batches import (
    WHITE_SPACE,
    TokenizedBatch,
    flatten_texts,
    combine_hashes,
    offsets_to_row_indices,
    build_translation_table,
)

_CASED_TRANSLATION = build_translation_table(WHITE_SPACE, fold_case=False)

# A word shape is a bitmask with one flag per character class, plus three word-level flags.
_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _INITIAL, _SHORT, _NOISY = (
    1 << bit for bit in range(9)
)
_CHARACTER_CLASSES = {
    _SMALL: rb"[a-z\x80-\xff]",
    _CAPITAL: rb"[A-Z]",
    _DIGIT: rb"[0-9]",
    _STOP: rb"[.!?]",
    _PAUSE: rb"[-,;:'\"()]",
}
_BYTE_CLASS_FLAGS = np.array(
    [
        sum(
            flag
            for flag, pattern in _CHARACTER_CLASSES.items()
            if re.match(pattern, bytes([value]))
        )
        or _SYMBOL
        for value in range(256)
    ],
    np.uint16,
)

# Features are normalised by word count. This smoothing term keeps short texts from scoring at
# the extremes.
_DAMPING_WORDS = 8


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad or good when the fraction of words matching ``signal`` falls in that range.

    Abstains otherwise, and on texts with fewer than ``min_words`` words.
    """

    signal: str
    bad: tuple[float, float]
    good: tuple[float, float] | None = None
    min_words: int = 10


LABELLERS = (
    LabellingFunction("plain", bad=(0.0, 0.55), good=(0.8, 1.0)),
    LabellingFunction("connecting", bad=(0.0, 0.04), good=(0.2, 0.8), min_words=20),
    LabellingFunction("opening", bad=(0.0, 0.005), good=(0.04, 0.3), min_words=60),
    LabellingFunction("shouted", bad=(0.4, 1.0)),
    LabellingFunction("symbolic", bad=(0.25, 1.0)),
    LabellingFunction("noisy", bad=(0.4, 1.0)),
    LabellingFunction("letterless", bad=(0.3, 1.0)),
    LabellingFunction("stuttered", bad=(0.3, 1.0)),
    LabellingFunction("reused_pair", bad=(0.5, 1.0)),
)


class TextSignals:
    """A tokenized batch of texts with a shape bitmask for each word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedBatch.split(texts, _CASED_TRANSLATION)
        self.doc = offsets_to_row_indices(self.words.bounds)
        self._shape = _compute_word_shapes(self.words.vocabulary)[self.words.ids]
        self._stuttered = self._before(self.words.ids, -1) == self.words.ids

    def votes(self) -> np.ndarray:
        """Return the (texts, labellers) vote matrix: 1 for good, -1 for bad, 0 to abstain."""
        signals = self._signals()
        word_counts = self.words.counts
        votes = np.zeros((len(word_counts), len(LABELLERS)), np.int8)
        for column, labeller in enumerate(LABELLERS):
            match_offsets = np.searchsorted(
                np.flatnonzero(signals[labeller.signal]), self.words.bounds
            )
            fraction = np.diff(match_offsets) / np.maximum(word_counts, 1)
            for vote, limits in ((-1, labeller.bad), (1, labeller.good)):
                if limits:
                    in_range = (fraction >= limits[0]) & (fraction <= limits[1])
                    votes[in_range & (word_counts >= labeller.min_words), column] = vote
        return votes

    def feature_slots(self, bits: int) -> list[np.ndarray]:
        """Return each word's hashed feature indices for its token, shape and shape bigram."""
        shape = self._shape.astype(np.uint64) << np.uint64(1) | self._stuttered
        shape_with_repeat = shape << np.uint64(1) | self._reused_pairs()
        features = (
            self.words.vocabulary_hashes()[self.words.ids],
            combine_hashes(shape_with_repeat, np.uint64(1 << 40)),
            combine_hashes(shape, self._before(shape, 0)),
        )
        return [
            (feature >> np.uint64(64 - bits)).view(np.int64) for feature in features
        ]

    @property
    def word_weight(self) -> np.ndarray:
        """The weight of one feature occurrence in each text: the inverse smoothed word count."""
        return 1 / (self.words.counts + _DAMPING_WORDS)

    def _signals(self) -> dict[str, np.ndarray]:
        def has_any(flags: int) -> np.ndarray:
            return self._shape & flags != 0

        is_plain = has_any(_SMALL | _INITIAL) & ~has_any(
            _CAPITAL | _DIGIT | _SYMBOL | _NOISY
        )
        is_plain &= ~self._stuttered
        return {
            "plain": is_plain,
            "connecting": is_plain & has_any(_SHORT),
            "opening": is_plain
            & has_any(_INITIAL)
            & self._before(is_plain & has_any(_STOP), True),
            "shouted": has_any(_CAPITAL),
            "symbolic": has_any(_SYMBOL),
            "noisy": has_any(_NOISY),
            "letterless": ~has_any(_SMALL | _CAPITAL | _INITIAL),
            "stuttered": self._stuttered,
            "reused_pair": self._reused_pairs(),
        }

    def _reused_pairs(self) -> np.ndarray:
        """Return a mask of the words that end a bigram seen earlier in the same text."""
        ids = self.words.ids.astype(np.uint64) + np.uint64(1)
        bigrams = self._before(ids, 0) << np.uint64(32) | ids
        return (
            pd.Series(combine_hashes(self.doc.view(np.uint64), bigrams))
            .duplicated()
            .to_numpy()
        )

    def _before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.words.bounds[:-1][self.words.counts > 0]] = fill_value
        return shifted


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    raw_bytes, offsets = flatten_texts(vocabulary)
    flags = _BYTE_CLASS_FLAGS[raw_bytes]
    starts = offsets[:-1]
    flags[starts[flags[starts] == _CAPITAL]] = _INITIAL
    shapes = np.bitwise_or.reduceat(flags, starts)
    symbol_counts = np.add.reduceat(
        flags & (_STOP | _SYMBOL) != 0, starts, dtype=np.int64
    )
    shapes[symbol_counts > 1] |= _NOISY
    shapes[np.diff(offsets) <= 3] |= _SHORT
    return shapes
