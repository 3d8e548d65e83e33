"""Wu-Manber search for a benchmark that is too large to broadcast.

Tasks split the benchmark items into patterns and compute the cells of a shift table and a suffix
hash filter. Only these two bounded-size structures are shipped to the tasks that scan the corpus,
in a single pass. Windows that pass both checks are joined to the patterns by suffix hash and
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    slice_by_bytes,
    to_list_array,
    offsets_to_row_indices,
    limit_arrow_batch_bytes,
    concat_ranges,
    release_memory,
)
from pubweave.llm.wu_manber import PatternFilter, suffix_hashes
from pubweave.operators.joins import lookup_join
from pubweave.workspace import drop_scratch_tables, materialize

_WINDOW_SCHEMA = "name string, start int, length int, suffix long, words binary"
_WINDOWS_PER_BATCH = 50_000

# The filter uses one 8-byte cell for roughly every four patterns and is capped at 128 MB.
_BYTES_PER_CELL = 24
_FILTER_BITS = range(10, 25)


def search_routed(texts_df: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    """Return a materialized table of ``hit_words`` and ``item_ids`` for each ``name`` with a hit.

    Both inputs have ``name`` and ``text``. Rows of ``texts_df`` with the same name must be equal.
    """
    limit_arrow_batch_bytes(texts_df.sparkSession)
    patterns_df = items_df.mapInArrow(
        partial(_iter_patterns, window=window), _WINDOW_SCHEMA
    )
    patterns_df = materialize(patterns_df.drop("start"), "patterns")
    lengths = [
        length for (length,) in patterns_df.select("length").distinct().collect()
    ]
    scan = partial(
        _iter_candidates, sieve=build_filter(items_df, window), lengths=lengths
    )
    join_keys = ["suffix", "words"]
    hits_df = lookup_join(
        texts_df.mapInArrow(scan, _WINDOW_SCHEMA), patterns_df, join_keys, "left_semi"
    )
    hits_df = materialize(hits_df, "occurrences")

    word_positions = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    hit_words = F.sort_array(F.array_distinct(F.flatten(word_positions))).alias(
        "hit_words"
    )
    pattern_items_df = patterns_df.select(
        *join_keys, F.col("name").alias("item_id")
    ).distinct()
    item_ids_df = (
        lookup_join(
            hits_df.select("name", *join_keys).distinct(),
            pattern_items_df,
            join_keys,
            "inner",
        )
        .groupBy("name")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    result_df = materialize(
        hits_df.groupBy("name").agg(hit_words).join(item_ids_df, "name"), "hits"
    )
    drop_scratch_tables(patterns_df, hits_df)
    return result_df


def build_filter(items_df: DataFrame, window: int) -> PatternFilter:
    """Merge the cells of all patterns into a filter, collecting no more than its tables hold."""
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    target_bits = (total_bytes // _BYTES_PER_CELL).bit_length()
    pattern_filter = PatternFilter(
        min(max(target_bits, _FILTER_BITS[0]), _FILTER_BITS[-1])
    )

    def iter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, word_hashes in _iter_hashed_words(batches):
            for length, ends in find_pattern_ends(words, window):
                cell, bits = pattern_filter.cells(word_hashes, ends, length)
                yield pa.record_batch(
                    {"cell": cell.astype(np.int32), "bits": bits.view(np.int64)}
                )

    cells_df = (
        items_df.mapInArrow(iter_cells, "cell int, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
    )
    cell, bits = (column.to_numpy() for column in cells_df.toArrow().columns)
    pattern_filter.fill(cell, bits.view(np.uint64))
    return pattern_filter


def find_pattern_ends(
    items: TokenizedBatch, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each pattern length with the end positions of its patterns.

    A pattern is a sliding window of ``window`` words, or the whole item if it is shorter.
    """
    lengths = np.minimum(items.counts, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, concat_ranges(
            items.bounds[rows] + length - 1, items.counts[rows] - length + 1
        )


def _iter_patterns(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for names, words, word_hashes in _iter_hashed_words(batches):
        for length, ends in find_pattern_ends(words, window):
            yield from _iter_windows(names, words, word_hashes, ends, length)


def _iter_candidates(
    batches: Iterator[pa.RecordBatch], sieve: PatternFilter, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for names, words, word_hashes in _iter_hashed_words(batches):
        doc_idx = offsets_to_row_indices(words.bounds)
        for length in lengths:
            ends = sieve.candidates(word_hashes, length)
            in_same_doc = doc_idx[ends] == doc_idx[ends - length + 1]
            yield from _iter_windows(
                names, words, word_hashes, ends[in_same_doc], length
            )


def _iter_hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the names, tokenized words and word hashes for each slice of texts."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            words = TokenizedBatch.split(batch["text"][rows], ALPHANUMERIC_TRANSLATION)
            yield batch["name"][rows], words, words.vocabulary_hashes()[words.ids]
        release_memory()


def _iter_windows(
    names: pa.Array,
    words: TokenizedBatch,
    word_hashes: np.ndarray,
    all_ends: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    vocabulary = words.vocabulary.cast(pa.binary())
    for offset in range(0, len(all_ends), _WINDOWS_PER_BATCH):
        ends = all_ends[offset : offset + _WINDOWS_PER_BATCH]
        starts = ends - length + 1
        doc_idx = np.searchsorted(words.bounds, ends, "right") - 1
        tokens = vocabulary.take(words.ids[starts[:, None] + np.arange(length)].ravel())
        yield pa.record_batch(
            {
                "name": names.take(doc_idx),
                "start": (starts - words.bounds[doc_idx]).astype(np.int32),
                "length": np.full(len(ends), length, np.int32),
                "suffix": suffix_hashes(word_hashes, ends, length).view(np.int64),
                "words": pc.binary_join(
                    to_list_array(tokens, length * np.arange(len(ends) + 1)), b" "
                ),
            }
        )
