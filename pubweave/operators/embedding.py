"""Latent semantic analysis (LSA) embeddings for short texts.

Titles on the same topic rarely share a word, so word counts are a weak similarity signal. LSA
instead gives similar vectors to words that occur in similar contexts. It uses the leading singular
vectors of the document-term matrix, computed by subspace iteration (Halko et al., 2011). Each
iteration is one scan of the texts and one aggregation by word. Feature hashing maps words to a
fixed number of slots, which bounds the model size for any vocabulary without dropping words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.session import register_pickle_by_value

# Added to each document frequency so that a few rare, co-occurring words don't form a topic.
_IDF_DAMPING = 5

register_pickle_by_value(__name__)


def hash_word_indices(words: Column | str, num_slots: int) -> Column:
    """Hash an array of words to distinct slot indices in ``[0, num_slots)``."""
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), num_slots))
    )


def embed(texts: DataFrame, dimensions: int, num_iterations: int = 8) -> DataFrame:
    """Add a unit-length ``vector`` computed from ``slots``, the output of :func:`hash_word_indices`.

    Slots are weighted by inverse document frequency, so common words are downweighted but never
    dropped. Texts without words get a zero vector. At least one text must contain a word.
    """
    sc = texts.sparkSession.sparkContext
    slot_counts = (
        texts.select(F.explode("slots").alias("slot")).groupBy("slot").count().toArrow()
    )
    vocab, doc_freqs = (
        column.combine_chunks() for column in slot_counts.sort_by("slot").columns
    )
    doc_freqs = doc_freqs.to_numpy()[:, None]
    weights = np.log((texts.count() + 1) / doc_freqs) / np.sqrt(
        doc_freqs + _IDF_DAMPING
    )
    basis = np.random.default_rng(0).normal(
        size=(len(vocab), min(dimensions, len(vocab)))
    )
    axes = range(basis.shape[1])
    for _ in range(num_iterations):
        model = sc.broadcast((vocab, basis * weights))
        sums = (
            texts.select("slots")
            .mapInArrow(
                partial(_sum_by_word, model=model), "word int, sums array<double>"
            )
            .groupBy("word")
            .agg(*(F.expr(f"sum(sums[{axis}])") for axis in axes))
            .toArrow()
            .sort_by("word")
        )
        model.unpersist()
        basis, _ = np.linalg.qr(np.column_stack(sums.columns[1:]) * weights)
    schema = StructType([*texts.schema, *StructType.fromDDL("vector array<double>")])
    model = sc.broadcast((vocab, basis * weights))
    return texts.mapInArrow(partial(_add_vectors, model=model), schema)


def _sum_by_word(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each word in this partition, sum the mean vectors of the texts that contain it."""
    vocab, word_vectors = model.value
    sums = np.zeros_like(word_vectors)
    seen = np.zeros(len(vocab), bool)
    for batch in batches:
        text_idx, word_idx = _occurrence_indices(batch, vocab)
        lengths = np.bincount(text_idx, minlength=len(batch))[:, None]
        text_vectors = _scatter_sum(word_vectors, word_idx, text_idx, len(batch)) / (
            lengths + 1
        )
        sums += _scatter_sum(text_vectors, text_idx, word_idx, len(vocab))
        seen[word_idx] = True
    seen_idx = np.flatnonzero(seen).astype(np.int32)
    yield pa.record_batch({"word": seen_idx, "sums": _to_list_array(sums[seen])})


def _add_vectors(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocab, word_vectors = model.value
    for batch in batches:
        text_idx, word_idx = _occurrence_indices(batch, vocab)
        vectors = _scatter_sum(word_vectors, word_idx, text_idx, len(batch))
        vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
        )
        yield batch.append_column("vector", _to_list_array(vectors))


def _occurrence_indices(
    batch: pa.RecordBatch, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch row index and vocabulary index of every slot occurrence."""
    word_idx = pc.index_in(pc.list_flatten(batch["slots"]), vocab)
    return pc.list_parent_indices(batch["slots"]).to_numpy(), word_idx.to_numpy()


def _scatter_sum(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(targets, column[sources], size) for column in vectors.T]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
