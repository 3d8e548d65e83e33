"""MinHash LSH band signatures over character trigrams."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.session import register_pickle_by_value

_TEXTS_PER_BATCH = 1_000
_BITS_PER_SIGNATURE = 256
_MAX_BITMAP_WORDS = 2**23

register_pickle_by_value(__name__)


def bands_needed(band_size: int, threshold: float, recall: float) -> int:
    """Return the number of bands needed to reach ``recall`` for pairs at similarity ``threshold``."""
    collision_prob = min(threshold**band_size, recall)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def band_signatures(
    text: Column | str, num_bands: int, band_size: int, bitmap: Broadcast | None = None
) -> Column:
    """Return an array with one signature per band. Texts must have at least three code points.

    Given a :func:`signature_bitmap`, signatures that are definitely absent from it are dropped.
    """

    @F.arrow_udf("array<bigint>")
    def trigram_minhash(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[i : i + _TEXTS_PER_BATCH]
            for i in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        signatures = np.concatenate(
            [_signatures(chunk, num_bands, band_size) for chunk in chunks]
        )
        mask = (
            _is_set(bitmap.value, signatures)
            if bitmap
            else np.ones(signatures.shape, bool)
        )
        offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, signatures[mask])

    return trigram_minhash(text)


def signature_bitmap(signatures: DataFrame) -> Broadcast:
    """Broadcast a bitmap, capped at 64 MB, built from a single-column DataFrame of signatures.

    Past the cap, false positives increase as the bitmap fills, but there are no false negatives.
    """
    num_words = min(
        signatures.count() * _BITS_PER_SIGNATURE // 64 + 1, _MAX_BITMAP_WORDS
    )
    nonzero_words = (
        signatures.toDF("signature")
        .groupBy(F.pmod(F.shiftright("signature", 6), num_words).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(signature & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return signatures.sparkSession.sparkContext.broadcast(bitmap)


def _is_set(bitmap: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return (bitmap[(signatures >> 6) % len(bitmap)] >> (signatures & 63) & 1).astype(
        bool
    )


def _signatures(texts: pa.Array, num_bands: int, band_size: int) -> np.ndarray:
    """Return one row per text. Each band hashes a weighted sum of multiplicative-hash minima."""
    weights = _splitmix64_mix(np.arange(1, num_bands * band_size + 1, dtype=np.uint64))
    multipliers = (weights >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    hashes, starts = _trigram_hashes(texts)
    minima = np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers], 1
    )
    return _splitmix64_mix(
        (minima * weights).reshape(-1, band_size, num_bands).sum(axis=1)
    ).view(np.int64)


def _trigram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated trigram hashes of all texts and each text's start offset."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    packed = (
        code_points[:-2] << np.uint64(42)
        | code_points[1:-1] << np.uint64(21)
        | code_points[2:]
    )
    lengths = pc.utf8_length(texts).to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    hashes = _splitmix64_mix(packed[text_idx[:-2] == text_idx[2:]]).astype(np.uint32)
    return hashes, np.cumsum(lengths - 2) - (lengths - 2)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
