"""Exact segmentation of very large texts using a max-plus parallel scan.

A text is split into fixed-length chunks, regardless of piece boundaries, and the chunks are
distributed across the cluster. The *state* at a chunk boundary is the piece covering the preceding
character, together with its overhang: how far it extends past the boundary. Each chunk yields a
sparse transfer matrix of the best score from every entry state to every exit state. Max-plus
multiplication is associative, so the matrices are combined in a balanced tree reduction, and a
down-sweep then resolves the state at each boundary. Given its entry and exit states, each chunk
backtracks its part of the path independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    slice_by_bytes,
    to_list_array,
    concat_ranges,
    release_memory,
)
from pubweave.llm.piece_lattice import Lattice
from pubweave.llm.piece_vocabulary import Vocabulary
from pubweave.session import shuffle_partitions
from pubweave.workspace import materialize

# Maps entry state -> exit state -> (best score, intermediate state if the matrix is a product).
TransferMatrix = dict[int, dict[int, tuple[float, int | None]]]

_CHUNK_KEY = ["digest", "chunk"]
_CHUNK_KEY_SCHEMA = "digest string, chunk long"
_CELL_FIELDS = ["entry", "exit", "score"]
_SLICE_BYTES = 1 << 17
_CHUNKS_PER_BATCH = 4096


def encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Return token ``ids`` per distinct ``digest``, given rows of ``digest`` and non-empty ``text``.

    No group is larger than the single text it came from.
    """
    max_piece_length = vocabulary.reach
    n_partitions = shuffle_partitions(texts.sparkSession)
    chunks = texts.dropDuplicates(["digest"]).mapInArrow(
        lambda batches: _split_into_chunks(batches, chunk_chars, max_piece_length),
        f"{_CHUNK_KEY_SCHEMA}, text string, lead long, size long",
    )
    chunks = materialize(chunks.repartition(n_partitions, *_CHUNK_KEY), "chunks")
    matrices = chunks.mapInArrow(
        lambda batches: (
            _compute_transfer_matrices(batch, vocabulary)
            for batch in _slice_batches(batches)
        ),
        f"{_CHUNK_KEY_SCHEMA}, cells array<struct<entry: long, exit: long, score: double>>",
    )
    states = matrices.groupBy("digest").applyInArrow(
        _choose_states, f"{_CHUNK_KEY_SCHEMA}, entry long, exit long"
    )
    encoded_chunks = chunks.join(states.hint("merge"), _CHUNK_KEY).mapInArrow(
        lambda batches: (
            _backtrack_chunks(batch, vocabulary) for batch in _slice_batches(batches)
        ),
        f"{_CHUNK_KEY_SCHEMA}, ids array<int>",
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded_chunks.groupBy("digest").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )


def multiply(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the max-plus product of two transfer matrices."""
    product: TransferMatrix = {}
    for entry_state, row in left.items():
        for middle_state, (left_score, _) in row.items():
            for exit_state, (right_score, _) in right.get(middle_state, {}).items():
                cells = product.setdefault(entry_state, {})
                candidate = (left_score + right_score, middle_state)
                cells[exit_state] = max(cells.get(exit_state, candidate), candidate)
    return product


def find_best_states(matrices: list[TransferMatrix]) -> list[tuple[int, int]]:
    """Return the entry and exit state of each matrix on the best path through all of them."""
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = list(map(multiply, level[::2], level[1::2]))
        levels.append(products + level[2 * len(products) :])

    ((entry_state, row),) = levels[-1][0].items()
    states = [
        (entry_state, max(row, key=lambda exit_state: (row[exit_state][0], exit_state)))
    ]
    for products, children in zip(levels[:0:-1], levels[-2::-1]):
        n_pairs, child_states = len(children) // 2, []
        for product, (entry_state, exit_state) in zip(products[:n_pairs], states):
            middle_state = product[entry_state][exit_state][1]
            child_states += [(entry_state, middle_state), (middle_state, exit_state)]
        states = child_states + states[n_pairs:]
    return states


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, max_piece_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks with enough overlap to contain every piece that touches them."""
    chunks = (
        {
            "digest": row["digest"],
            "chunk": start // chunk_chars,
            "text": row["text"][
                max(start - max_piece_length, 0) : start
                + chunk_chars
                + max_piece_length
                - 1
            ],
            "lead": min(start, max_piece_length),
            "size": min(chunk_chars, len(row["text"]) - start),
        }
        for batch in batches
        for row in batch.to_pylist()
        for start in range(0, len(row["text"]), chunk_chars)
    )
    while batch_rows := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], _SLICE_BYTES))
        release_memory()


def _get_chunk_bounds(
    chunks: pa.RecordBatch, lattice: Lattice
) -> tuple[np.ndarray, np.ndarray]:
    chunk_start = lattice.bounds[:-1] + chunks["lead"].to_numpy()
    return chunk_start, chunk_start + chunks["size"].to_numpy()


def _get_entry_states(
    chunks: pa.RecordBatch, lattice: Lattice
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their possible entry states, encoded as ``piece * reach + overhang``."""
    vocabulary = lattice.vocabulary
    prefix_lengths = chunks["lead"].to_numpy()
    prefix_positions = concat_ranges(lattice.bounds[:-1], prefix_lengths)
    piece, counts = lattice.pieces_at(prefix_positions)
    row = np.repeat(np.repeat(np.arange(len(prefix_lengths)), prefix_lengths), counts)
    chunk_start, _ = _get_chunk_bounds(chunks, lattice)
    overhang = (
        np.repeat(prefix_positions, counts)
        + vocabulary.lengths[piece]
        - chunk_start[row]
    )
    # Any piece may follow the unknown piece, so it also serves as the start-of-text state.
    first_chunks = np.flatnonzero(prefix_lengths == 0)
    rows = np.concatenate([row[overhang >= 0], first_chunks])
    states = np.full(len(rows), vocabulary.unknown * vocabulary.reach)
    states[: len(rows) - len(first_chunks)] = (piece * vocabulary.reach + overhang)[
        overhang >= 0
    ]
    order = np.argsort(rows, kind="stable")
    return rows[order], states[order]


def _compute_transfer_matrices(
    chunks: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    lattice = Lattice(vocabulary, chunks["text"])
    row, entry_states = _get_entry_states(chunks, lattice)
    chunk_start, chunk_end, text_end = (
        bound[row]
        for bound in (*_get_chunk_bounds(chunks, lattice), lattice.bounds[1:])
    )
    piece, overhang = np.divmod(entry_states, vocabulary.reach)
    paths = lattice.sweep(chunk_start + overhang, chunk_end, text_end, piece)

    earliest_exit = np.maximum(chunk_end, chunk_start + overhang)
    lane = np.repeat(np.arange(len(row)), text_end - earliest_exit + 1)
    slot = concat_ranges(earliest_exit + paths.shift, text_end - earliest_exit + 1)
    reached = paths.best[slot] > -np.inf
    lane, slot = lane[reached], slot[reached]
    exit_states = (
        paths.last[slot] * vocabulary.reach + slot - (paths.shift + chunk_end)[lane]
    )
    cells = pa.StructArray.from_arrays(
        [entry_states[lane], exit_states, paths.best[slot]], _CELL_FIELDS
    )
    offsets = np.searchsorted(row[lane], np.arange(len(chunks) + 1))
    return chunks.select(_CHUNK_KEY).append_column(
        "cells", to_list_array(cells, offsets)
    )


def _choose_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    matrices: list[TransferMatrix] = [{} for _ in range(len(chunks))]
    for matrix, cells in zip(matrices, chunks["cells"]):
        for cell in cells.as_py():
            matrix.setdefault(cell["entry"], {})[cell["exit"]] = cell["score"], None
    entry_states, exit_states = map(pa.array, zip(*find_best_states(matrices)))
    return (
        chunks.select(_CHUNK_KEY)
        .append_column("entry", entry_states)
        .append_column("exit", exit_states)
    )


def _backtrack_chunks(chunks: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    lattice = Lattice(vocabulary, chunks["text"])
    chunk_start, chunk_end = _get_chunk_bounds(chunks, lattice)
    piece, overhang = np.divmod(chunks["entry"].to_numpy(), vocabulary.reach)
    paths = lattice.sweep(chunk_start + overhang, chunk_end, lattice.bounds[1:], piece)
    ids = paths.trace(chunk_end + chunks["exit"].to_numpy() % vocabulary.reach)
    return chunks.select(_CHUNK_KEY).append_column("ids", ids)
