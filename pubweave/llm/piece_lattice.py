"""Vectorized Viterbi (max-plus) search over the piece lattices of many short texts.

A *lane* is one path search: it starts at some position in a text after a given piece, and consumes
pieces until it reaches or passes a stop position. All lanes advance together, one character per
step. Each position only needs to store its best incoming path: unigram weights don't depend on the
previous piece, and under BPE at most one path per lane reaches a position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pubweave.llm.batches import (
    lengths_to_offsets,
    flatten_texts,
    to_list_array,
    concat_ranges,
)
from pubweave.llm.piece_vocabulary import CODE_BITS, Vocabulary

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class Lattice:
    """All piece matches in a batch of texts. Positions are code point offsets across the batch."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        self.vocabulary = vocabulary
        joined = flatten_texts(texts)[0].tobytes().decode()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

        positions = np.arange(len(self.codes))
        node = np.zeros(len(self.codes), np.int64)
        remaining_chars = np.repeat(self.bounds[1:], np.diff(self.bounds)) - positions
        self._counts = np.zeros(len(positions), np.int64)
        matches_by_length = []
        while len(positions):
            node = vocabulary.trie.get_indexer(
                node << CODE_BITS | self.codes[positions + len(matches_by_length)]
            )
            node += 1
            piece = vocabulary.node_pieces[node]
            if not matches_by_length:
                piece[piece < 0] = vocabulary.unknown
            matched = np.flatnonzero(piece >= 0)
            starts = positions[matched]
            matches_by_length.append((starts, self._counts[starts], piece[matched]))
            self._counts[starts] += 1
            active = np.flatnonzero(
                (node > 0) & (remaining_chars[positions] > len(matches_by_length))
            )
            positions, node = positions[active], node[active]

        self._first = lengths_to_offsets(self._counts)
        self._pieces = np.empty(self._first[-1], np.int32)
        for starts, n_shorter, piece in matches_by_length:
            self._pieces[self._first[starts] + n_shorter] = piece

    def pieces_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces that start at the given positions, and the count per position."""
        counts = self._counts[positions]
        return self._pieces[concat_ranges(self._first[positions], counts)], counts

    def sweep(
        self,
        start: np.ndarray,
        stop: np.ndarray,
        text_end: np.ndarray,
        previous_piece: np.ndarray | int,
    ) -> ViterbiPaths:
        """Run the forward pass, finding each lane's best path to every position up to ``text_end``."""
        offsets = lengths_to_offsets(text_end - start + 1)
        best_score = np.full(offsets[-1], -np.inf)
        last_piece = np.zeros(offsets[-1], np.int32)
        best_score[offsets[:-1]], last_piece[offsets[:-1]] = 0.0, previous_piece

        lanes = np.flatnonzero(start < stop)
        furthest_slot = offsets[:-1].copy()
        step = 0
        while len(lanes):
            reached = lanes[best_score[offsets[lanes] + step] > -np.inf]
            piece, counts = self.pieces_at(start[reached] + step)
            lane = np.repeat(reached, counts)
            source = offsets[lane] + step
            target = source + self.vocabulary.lengths[piece]
            score = best_score[source] + self.vocabulary.weights(
                last_piece[source], piece
            )
            improved = np.flatnonzero(score > best_score[target])
            target = target[improved]
            best_score[target], last_piece[target] = score[improved], piece[improved]
            np.maximum.at(furthest_slot, lane[improved], target)
            step += 1
            active = furthest_slot[lanes] >= offsets[lanes] + step
            lanes = lanes[active & (start[lanes] + step < stop[lanes])]
        return ViterbiPaths(self, offsets, offsets[:-1] - start, best_score, last_piece)


@dataclass(frozen=True)
class ViterbiPaths:
    """The ``best`` score and ``last`` piece of each lane, indexed by ``position + shift[lane]``."""

    lattice: Lattice
    base: np.ndarray
    shift: np.ndarray
    best: np.ndarray
    last: np.ndarray

    def trace(self, end_positions: np.ndarray) -> pa.Array:
        """Backtrack to get each lane's token ids, using byte fallback for unknown characters."""
        vocabulary = self.lattice.vocabulary
        on_path = np.zeros(len(self.last), bool)
        slot = end_positions + self.shift
        start_slot = self.base[:-1]
        while (active := slot > start_slot).any():
            slot = slot[active]
            start_slot = start_slot[active]
            on_path[slot] = True
            slot = slot - vocabulary.lengths[self.last[slot]]
        slots = np.flatnonzero(on_path)
        pieces = self.last[slots]

        unknown = np.flatnonzero(pieces == vocabulary.unknown)
        lane = np.searchsorted(self.base, slots[unknown], "right") - 1
        code_points = self.lattice.codes[slots[unknown] - self.shift[lane] - 1]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points, "right"
        )
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(pieces, token_counts)
        ids[ids == vocabulary.unknown] = vocabulary.byte_ids[fallback_bytes]
        return to_list_array(
            ids, lengths_to_offsets(token_counts)[np.searchsorted(slots, self.base)]
        )
