"""Array representation of a SentencePiece model: its pieces and their transition weights.

In a unigram model, a piece's weight is its log probability. A BPE model has no such weights, but
its output is the only segmentation in which every adjacent pair stays unmerged when encoded in
isolation. Giving those pairs weight 0 and all others negative infinity makes it the best path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
CODE_BITS = 21

_CACHE_SLOTS = 1_048_573
_INNER_SPACE = re.compile("[^ ] ")


class MergeOrder:
    """Checks whether BPE leaves two adjacent pieces unmerged, using each one's merge sequence."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        shape = self._size, max(map(len, ids))
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32), shape[1]
        ).reshape(shape)
        self._last = self._first.copy()
        self._next_score = np.full(shape, -np.inf, np.float32)
        priority = {text: float(scores[piece]) for text, piece in ids.items()}
        self.buildable = {
            text: ids[text] for text in ids if self._build(text, ids, priority)
        }
        merge_scores = {
            ids[text[:split]] * self._size + ids[text[split:]]: priority[text]
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._joins = np.array([*sorted(merge_scores), self._size**2])
        self._join_scores = np.array(
            [merge_scores.get(key, -np.inf) for key in self._joins.tolist()]
        )
        self._memo: np.ndarray | None = None

    def _build(
        self, text: str, ids: Mapping[str, int], priority: Mapping[str, float]
    ) -> bool:
        """Run BPE on the piece's characters, recording the first and last part before each merge."""
        piece, parts = ids[text], list(text)
        for step in range(len(text) - 1):
            pair_scores = [
                priority.get(left + right, -np.inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(pair_scores)) == -np.inf:
                return False
            self._first[piece, step], self._last[piece, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            self._next_score[piece, step] = best_score
            index = pair_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return True

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair encodes to itself, keeping recent results in a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(_CACHE_SLOTS, -1)
        pair_key = left.astype(np.int64) * self._size + right
        slot = pair_key % _CACHE_SLOTS
        cached = self._memo[slot]
        misses = np.flatnonzero(cached >> 1 != pair_key)
        cached[misses] = pair_key[misses] << 1 | self._replay(
            left[misses], right[misses]
        )
        self._memo[slot[misses]] = cached[misses]
        return cached & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by score, leftmost on ties, checking for a cross-boundary merge."""
        unmerged = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pending):
            left_index = (left[pending], left_step)
            right_index = (right[pending], right_step)
            boundary_key = (
                self._last[left_index].astype(np.int64) * self._size
                + self._first[right_index]
            )
            index = np.searchsorted(self._joins, boundary_key)
            boundary_score = np.where(
                self._joins[index] == boundary_key, self._join_scores[index], -np.inf
            )
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            unmerged[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
        return unmerged


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with its whitespace marker replaced by plain spaces.

    ``trie`` holds ``node << CODE_BITS | code point`` for each edge; the edge at index ``i``
    leads to node ``i + 1``, and ``node_pieces`` holds the id of the piece that ends there, or -1.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    scores: np.ndarray
    unknown: int
    byte_ids: np.ndarray
    trie: pd.Index
    node_pieces: np.ndarray
    merges: MergeOrder | None

    @classmethod
    def from_model(cls, model_proto: bytes) -> Vocabulary:
        """Load a lossless model: one that has byte fallback and doesn't normalise its input."""
        model = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        probe = "ﬁ  ＡA "
        expected = f" {probe}".replace(" ", SPACE_MARK)
        if model.unk_id() in byte_ids or model.normalize(probe) != expected:
            raise ValueError(
                "The model needs byte fallback, a dummy prefix and no normalisation"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        }
        scores = np.array([model.get_score(piece) for piece in range(len(model))])
        return cls.from_pieces(ids, scores, model.unk_id(), byte_ids)

    @classmethod
    def from_pieces(
        cls,
        ids: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        byte_ids: list[int],
    ) -> Vocabulary:
        """Index the non-special pieces. All-integer scores are treated as BPE merge ranks."""
        if any(map(_INNER_SPACE.search, ids)) or not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "Pieces must lie within words, and their characters must be pieces"
            )
        surfaces = [b""] * len(scores)
        lengths = np.ones(len(scores), np.int64)
        for text, piece in ids.items():
            surfaces[piece], lengths[piece] = text.encode(), len(text)
        for value, piece in enumerate(byte_ids):
            surfaces[piece] = bytes([value])
        surfaces[unknown_id] = "�".encode()

        merges = MergeOrder(ids, scores) if (scores == scores.round()).all() else None
        edges: dict[int, int] = {}
        piece_by_node = {}
        for text, piece in (merges.buildable if merges else ids).items():
            node = 0
            for character in text:
                node = edges.setdefault(
                    node << CODE_BITS | ord(character), len(edges) + 1
                )
            piece_by_node[node] = piece
        return cls(
            pa.array(surfaces, pa.binary()),
            lengths,
            scores,
            unknown_id,
            np.array(byte_ids, np.int32),
            pd.Index(list(edges)),
            np.array(
                [piece_by_node.get(node, -1) for node in range(len(edges) + 1)],
                np.int32,
            ),
            merges,
        )

    @property
    def reach(self) -> int:
        """The maximum piece length, in characters."""
        return int(self.lengths.max())

    def weights(self, previous_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the transition weights from ``previous_piece`` to ``piece``."""
        if self.merges is None:
            return self.scores[piece]
        return np.where(self.merges.stay_apart(previous_piece, piece), 0.0, -np.inf)
