"""Vectorised operations on text batches as flat arrays, avoiding per-word Python loops in tasks.

A ragged batch is a flat array with *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = ord(" ")

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20

# The two odd multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def build_translation_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a byte translation table mapping a regex class of ASCII ``separators`` to spaces."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


WHITE_SPACE = rb"[\x20\x09-\x0D]"
WHITESPACE_TRANSLATION = build_translation_table(WHITE_SPACE)
ALPHANUMERIC_TRANSLATION = build_translation_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, as ragged ``ids`` into a batch-local ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ) -> TokenizedBatch:
        """Split texts into words using a :func:`build_translation_table` table; nulls have none."""
        raw_bytes, offsets = flatten_texts(texts)
        translated = raw_bytes.tobytes().translate(translation_table)
        in_word = np.frombuffer(translated, np.uint8) != SPACE
        continues_word = np.zeros(len(raw_bytes) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = to_binary_array(
            translated.translate(None, b" "), lengths_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is out of vocabulary."""
        return pc.fill_null(pc.index_in(self.vocabulary, vocabulary), -1).to_numpy()[
            self.ids
        ]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating nulls as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged batch to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten null-free numeric lists to values and offsets; inverse of :func:`to_list_array`."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def combine_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more value."""
    mixed = state * _HASH_MULTIPLIERS[0] + value
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their inverse indices, like ``np.unique``.

    Sorting values is several times faster than argsort, so each hash's low bits are replaced with
    its index before sorting. A stable sort then fixes the few elements left out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    inverse = np.empty(len(hashes), np.int32)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    inverse[order] = is_first.cumsum(dtype=np.int32)
    inverse -= 1
    return sorted_hashes.compress(is_first), inverse


def pack_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.copy(), 1)


def unpack_ints(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of :func:`pack_ints` into an array of ``dtype``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(f"u{packed[0]}")
        .ravel()
        .astype(dtype, copy=False)
    )


def slice_by_bytes(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``limit`` bytes plus one text."""
    return slice_by_cost(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), limit)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each cost at most ``limit`` plus one row."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(costs)])
    )


def limit_arrow_batch_bytes(spark: SparkSession, limit: int = _BATCH_BYTES) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session has a custom limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) in (None, str(_BATCH_BYTES)):
        spark.conf.set(_BATCH_BYTES_SETTING, limit)


def release_memory() -> None:
    """Return freed buffers to the OS so that reused workers don't stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    docs: DataFrame,
    compute: Callable[[pa.Array], tuple],
    schema: str,
    text: Column | str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> dict[str, Column]:
    """Apply ``compute`` to each slice of texts in an Arrow UDF and return its columns by name.

    ``compute`` returns one array for each field of ``schema``. Only the text is sent to Python.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            compute(texts[row_slice])
            for row_slice in slice_by_bytes(texts, slice_bytes)
        )
        results = pa.concat_arrays(
            [pa.StructArray.from_arrays(chunk, field_names) for chunk in chunks]
        )
        release_memory()
        return results

    result = F.arrow_udf(compute_batch, return_type)(text)
    return {name: result[name] for name in field_names}
