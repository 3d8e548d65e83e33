"""Detect documents that contain benchmark passages, using word-level Wu-Manber search.

The search index is shipped in the task closure, so the corpus is not shuffled. A benchmark too
large for that falls back to :mod:`~pubweave.llm.routed_search`, with the same result. The corpus
is then scanned twice, regardless of benchmark size: once to search and once to join the hits back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    apply_text_udf,
)
from pubweave.llm.item_parts import partition_items
from pubweave.llm.routed_search import find_pattern_ends, search_routed
from pubweave.llm.wu_manber import PatternSet
from pubweave.operators.joins import lookup_join

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters (lowercased), digits and characters of any other script. A
    pattern is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``hit_words`` (zero-based positions covered by any match), ``n_hit``, the sorted
    matching ``item_ids``, and ``contaminated``, which is true if there is a match and at least
    ``min_hit_percent`` percent of the words are covered.

    Texts are never truncated, and a null text on either side has no words. Item ids are cast to
    strings and deduplicated, with null mapped to the empty string. Duplicate documents are
    preserved. An empty benchmark matches nothing. No process holds more than ``part_bytes`` of the
    benchmark plus its longest item.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items, n_partitions = partition_items(
        benchmark.select(item_id, "text"), ["item_id", "text"], part_bytes
    )
    if n_partitions == 1:
        search = _ItemIndex(items.toArrow(), window).search
        annotated = docs.withColumns(apply_text_udf(docs, search, _HITS_SCHEMA))
    else:
        annotated = _join_hits(
            docs, items.repartitionById(n_partitions, "part"), window
        )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _join_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Join search hits on the text hash, so document ids and duplicates don't affect the result."""

    def count_words(texts: pa.Array) -> tuple[np.ndarray]:
        return (TokenizedBatch.split(texts, ALPHANUMERIC_TRANSLATION).counts,)

    join_key = F.sha2("text", 256).alias("name")
    keyed_items = items.select(F.col("item_id").alias("name"), "text")
    hits = search_routed(docs.select(join_key, "text"), keyed_items, window)
    with_counts = docs.withColumns(apply_text_udf(docs, count_words, "n_words long"))
    row = F.col("row")
    for array_col in ("hit_words", "item_ids"):
        row = row.withField(array_col, F.coalesce(array_col, F.array()))
    joined = lookup_join(
        with_counts.select(join_key, F.struct("*").alias("row")), hits, ["name"]
    )
    return joined.withColumn("row", row).select("row.*")


class _ItemIndex:
    """An index of item patterns, grouped by length so that short patterns don't slow the rest."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedBatch.split(
            items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
        )
        self._vocabulary = words.vocabulary
        self._item_ids = pc.unique(items["item_id"]).sort()
        item_idx = pc.index_in(items["item_id"], self._item_ids).to_numpy()[
            offsets_to_row_indices(words.bounds)
        ]

        self._sets = []
        for length, ends in find_pattern_ends(words, window):
            ngrams = np.lib.stride_tricks.sliding_window_view(words.ids, length)[
                ends - length + 1
            ]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            postings = _distinct_lists(pattern_idx, item_idx[ends], len(patterns))
            self._sets.append((PatternSet(patterns), *postings))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = TokenizedBatch.split(texts, ALPHANUMERIC_TRANSLATION)
        word_ids = words.ids_in(self._vocabulary)
        doc_idx = offsets_to_row_indices(words.bounds)

        is_hit = np.zeros(len(word_ids), bool)
        hit_docs = [doc_idx[:0]]
        hit_items = [doc_idx[:0]]
        for patterns, postings, posting_offsets in self._sets:
            starts, pattern_idx = patterns.search(word_ids)
            in_same_doc = doc_idx[starts] == doc_idx[starts + patterns.length - 1]
            starts = starts[in_same_doc]
            pattern_idx = pattern_idx[in_same_doc]
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            pattern_idx, doc_offsets = _distinct_lists(
                doc_idx[starts], pattern_idx, len(texts)
            )
            sizes = posting_offsets[pattern_idx + 1] - posting_offsets[pattern_idx]
            hit_docs.append(np.repeat(offsets_to_row_indices(doc_offsets), sizes))
            hit_items.append(
                postings[concat_ranges(posting_offsets[pattern_idx], sizes)]
            )

        hit_idx = np.flatnonzero(is_hit)
        positions = (hit_idx - words.bounds[doc_idx[hit_idx]]).astype(np.int32)
        item_idx, offsets = _distinct_lists(
            np.concatenate(hit_docs), np.concatenate(hit_items), len(texts)
        )
        return (
            words.counts,
            to_list_array(positions, np.searchsorted(hit_idx, words.bounds)),
            to_list_array(self._item_ids.take(item_idx), offsets),
        )


def _distinct_lists(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted, distinct values as a flat array and row offsets."""
    pairs = np.unique(row_idx << 32 | values)
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_rows + 1))
