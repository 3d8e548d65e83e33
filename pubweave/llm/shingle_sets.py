"""Hashed word shingle sets, their min-max signatures, and exact comparison within a tile."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pubweave.llm.batches import (
    TokenizedBatch,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    combine_hashes,
    offsets_to_row_indices,
    concat_ranges,
)
from pubweave.operators.components import least_connected

_COLUMNS_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, with row offsets.

    A text with fewer than ``width`` words is a single shingle, unless it has no words.
    """
    words = TokenizedBatch.split(texts)
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.vocabulary_hashes()[
        words.ids
    ]
    hashes = padded[: starts[-1]]
    for offset in range(1, width):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])

    n_shingles = np.maximum(lengths - width + 1, 0)
    hashes = hashes[concat_ranges(starts[:-1], n_shingles)]
    doc_idx = offsets_to_row_indices(lengths_to_offsets(n_shingles))
    is_first = (
        ~pd.Series(combine_hashes(doc_idx.view(np.uint64), hashes))
        .duplicated()
        .to_numpy()
    )
    return hashes[is_first], lengths_to_offsets(
        np.bincount(doc_idx[is_first], minlength=len(texts))
    )


def min_max_signatures(
    hashes: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one signature column per non-empty set: each permutation's minimum, then the maxima.

    The probability that two sets agree in a row equals their Jaccard similarity. Each permutation
    yields two rows whose agreements are negatively correlated, so the estimate has lower variance
    than MinHash with twice as many permutations (Ji et al., 2013).
    """
    seeds = np.arange(1, n_permutations + 1, dtype=np.uint64)
    coefficients = (
        combine_hashes(combine_hashes(seeds, seeds), seeds)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint64)
    for row, (offset, factor) in enumerate(coefficients):
        permuted = values * (factor | np.uint32(1))
        permuted += offset
        signatures[0, row] = np.minimum.reduceat(permuted, starts)
        signatures[1, row] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts))


def compute_text_signatures(
    texts: pa.Array, width: int, n_permutations: int, rows_per_band: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the size, 128-bit digest and LSH band keys of each text's shingle set."""
    hashes, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    digest_halves = [
        np.add.reduceat(half, starts)
        for half in (hashes, combine_hashes(hashes, ~hashes >> 7))
    ]

    n_bands = 2 * n_permutations // rows_per_band
    signatures = min_max_signatures(hashes, starts, n_permutations)
    band_keys = np.arange(n_bands, dtype=np.uint64)[:, None]
    for row in range(rows_per_band):
        band_keys = combine_hashes(band_keys, signatures[row::rows_per_band])
    nonempty_offsets = lengths_to_offsets(sizes > 0)
    return (
        sizes,
        to_binary_array(
            np.stack(digest_halves, axis=1).tobytes(), 16 * nonempty_offsets
        ).cast(pa.binary()),
        to_list_array(band_keys.T.ravel().view(np.int64), n_bands * nonempty_offsets),
    )


def link_tile(tile: pa.Table, min_jaccard_percent: int) -> pa.Table:
    """Return a spanning forest of the ``root`` values connected by similar ``shingles``.

    Sets flagged ``left`` are compared with those flagged ``right``. Intersection sizes are
    computed as a matrix product over the shingles that occur under more than one root.
    """
    roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(sizes))
    shingle_ids, unique_shingles = pd.factorize(
        pc.list_flatten(tile["shingles"]).to_numpy()
    )
    sample_label = np.empty(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    sample_label[shingle_ids] = labels[doc_idx]
    is_shared[shingle_ids[sample_label[shingle_ids] != labels[doc_idx]]] = True
    doc_idx = doc_idx[is_shared[shingle_ids]]
    shingle_ids = shingle_ids[is_shared[shingle_ids]]
    batch_idx, column_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids], _COLUMNS_PER_BATCH
    )

    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    intersection = np.zeros((len(left), len(right)), np.int64)
    for entries in np.split(np.argsort(batch_idx), np.cumsum(np.bincount(batch_idx)))[
        :-1
    ]:
        incidence = np.zeros((len(tile), column_idx[entries].max() + 1), np.float32)
        incidence[doc_idx[entries], column_idx[entries]] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)

    union = np.add.outer(sizes[left], sizes[right]) - intersection
    left_idx, right_idx = np.nonzero(100 * intersection >= min_jaccard_percent * union)
    components = least_connected(
        labels[left[left_idx]], labels[right[right_idx]], len(roots)
    )
    changed_idx = np.flatnonzero(components != np.arange(len(roots)))
    return pa.table(
        {"node": roots[changed_idx], "root": roots[components[changed_idx]]}
    )
