"""Wu-Manber (1994) multi-pattern matching over sequences of word ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pubweave.llm.batches import combine_hashes, concat_ranges

# The text is split into stripes of this many positions, which are scanned in lockstep.
_STRIPE = 256
_MAX_SHIFT_BITS = 22
_ONE = np.uint64(1)


class PatternSet:
    """Matcher for distinct, equal-length patterns, given as the rows of a matrix.

    A *block* is two consecutive ids, or one for patterns of length 1. The shift table maps a
    window's last block to the distance it can advance without skipping a match. When the shift is
    zero, the hashes of the window's last and first blocks select the candidate patterns to verify.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._gap = min(self.length, 2) - 1
        self._bits = min(max(patterns.size.bit_length() + 2, 12), 24)

        flat = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length - 1
        max_shift = self.length - self._gap
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(flat, ends - shift)] = shift
        buckets = self._bucket(flat, ends)
        self._by_bucket = np.argsort(buckets)
        self._buckets = buckets[self._by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row of every match, including overlapping ones."""
        ends = self.possible_ends(text)
        bucket = self._bucket(text, ends)
        low = np.searchsorted(self._buckets, bucket)
        sizes = np.searchsorted(self._buckets, bucket, "right") - low
        start = np.repeat(ends - self.length + 1, sizes)
        row = self._by_bucket[concat_ranges(low, sizes)]
        for offset in range(self.length):
            is_match = text[start + offset] == self.patterns[row, offset]
            start, row = start[is_match], row[is_match]
        return start, row

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate end positions that the shift table cannot rule out."""
        return _find_candidate_windows(
            len(text),
            self.length,
            lambda end: self._shifts[self._block_hash(text, end)],
        )

    def _block_hash(self, ids: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        hashes = combine_hashes(
            ids[block_ends - self._gap].astype(np.uint64),
            ids[block_ends].astype(np.uint64),
        )
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _bucket(self, ids: np.ndarray, end: np.ndarray) -> np.ndarray:
        prefix = self._block_hash(ids, end - self.length + 1 + self._gap)
        return self._block_hash(ids, end) << self._bits | prefix


class PatternFilter:
    """Prefilter that runs the first two search steps for pattern sets too large for one process.

    Uses a shift table and replaces the buckets with a Bloom filter of their hashes. Both are
    fixed-size, support patterns of any length and operate on 64-bit word hashes. There are no false
    negatives, but false positives increase as the tables fill, so the caller must verify matches.

    The tables are the bitwise OR of every pattern's :meth:`cells`, so they can be built in parallel.
    """

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._shift_bits = min(bits + 3, _MAX_SHIFT_BITS)
        self._buckets = self._shifts = np.empty(0)

    def cells(
        self, word_hashes: np.ndarray, ends: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the cell indices and bitmasks to set for the patterns ending at ``ends``."""
        shift_masks = np.zeros(1 << self._shift_bits, np.uint64)
        for shift in range(self._longest_shift(length)):
            shift_masks[self._block_cell(word_hashes, ends - shift, length)] |= (
                _ONE << shift
            )
        blocks = np.flatnonzero(shift_masks)
        cell, bits = self._bloom(suffix_hashes(word_hashes, ends, length))
        return np.append(cell, blocks + (1 << self._bits)), np.append(
            bits, shift_masks[blocks]
        )

    def fill(self, cell: np.ndarray, bits: np.ndarray) -> None:
        """Populate the tables from distinct cell indices and their combined bitmasks."""
        is_block = cell >> self._bits > 0
        self._buckets = np.zeros(1 << self._bits, np.uint64)
        self._buckets[cell[~is_block]] = bits[~is_block]
        self._shifts = np.full(1 << self._shift_bits, 255, np.uint8)
        min_shifts = np.bitwise_count(~bits[is_block] & (bits[is_block] - _ONE))
        self._shifts[cell[is_block] - (1 << self._bits)] = min_shifts

    def candidates(self, text: np.ndarray, length: int) -> np.ndarray:
        """Return the candidate end positions for patterns of the given length."""
        max_shift = self._longest_shift(length)

        def get_shift(end: np.ndarray) -> np.ndarray:
            return np.minimum(
                self._shifts[self._block_cell(text, end, length)], max_shift
            )

        ends = _find_candidate_windows(len(text), length, get_shift)
        cell, bits = self._bloom(suffix_hashes(text, ends, length))
        return ends[self._buckets[cell] & bits == bits]

    def _longest_shift(self, length: int) -> int:
        return min(max(length - 1, 1), 64)

    def _block_cell(
        self, word_hashes: np.ndarray, block_ends: np.ndarray, length: int
    ) -> np.ndarray:
        hashes = combine_hashes(
            word_hashes[block_ends - (length > 1)] + np.uint64(length),
            word_hashes[block_ends],
        )
        return (hashes >> (64 - self._shift_bits)).view(np.int64)

    def _bloom(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = np.bitwise_or.reduce(
            [_ONE << (hashes >> offset & 63) for offset in (12, 18, 24)]
        )
        return (hashes >> (64 - self._bits)).view(np.int64), bits


def suffix_hashes(word_hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` word hashes ending at each position into that window's bucket key."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = combine_hashes(hashes, word_hashes[ends - offset])
    return hashes


def _find_candidate_windows(
    text_length: int, length: int, get_shift: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Slide a window over the text by ``get_shift`` and return the end positions with zero shift."""
    end = np.arange(length - 1, text_length, _STRIPE)
    stop = np.minimum(end + _STRIPE, text_length)
    candidates = [end[:0]]
    while len(end):
        shift = get_shift(end)
        candidates.append(end[shift == 0])
        end = end + np.maximum(shift, 1)
        end, stop = end[end < stop], stop[end < stop]
    return np.concatenate(candidates)
