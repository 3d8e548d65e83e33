"""Exact top-k BM25 search for many query items at once, scoring each distinct bag of words once.

A document's score depends only on its query term frequencies and an integer length norm. Documents
that match on both form an *equivalence class*: duplicates, reorderings, and texts that differ only
in non-query terms. Classes are grouped by hash and verified against the full vector.

Each class is scored once and represented by its smallest id. A document can only reach an item's
top k if its class does, so only those few classes are expanded back into documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    lengths_to_offsets,
    slice_by_cost,
    flatten_lists,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    release_memory,
    apply_text_udf,
)
from pubweave.llm.item_parts import partition_items
from pubweave.operators.joins import broadcast_if_small
from pubweave.operators.ordering import collect_smallest_values
from pubweave.operators.records import union_by_name
from pubweave.workspace import drop_scratch_tables, materialize

_CLASS_COLUMNS = ["digest", "m", "terms", "tfs"]

# Number of class-item pairs, or matching term pairs, that a task scores per batch.
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RankingSettings:
    """BM25 settings. Scores are integers, so they don't depend on summation order.

    With N documents that have terms and L terms in total, a term in df documents has the IDF weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b_percent + b_percent * n * N // L``. Each distinct query term that occurs tf times
    in it contributes its weight times ``10**9 * tf // (1000 * tf + k1_tenths * m)``.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Need top >= 1, k1_tenths >= 0 and b_percent from 0 to 100"
            )


def search_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: RankingSettings = RankingSettings(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top documents: ``item_id``, one-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, with ties broken by ascending id, nulls last. Terms are runs
    of lowercased ASCII letters, digits and characters of other scripts. Texts are never truncated.

    A null document or item text has no terms. Rows that share an ``item_id``, including null, are
    merged into one query. Duplicate documents are counted and ranked separately. Empty input yields
    no rows, and extra columns are ignored. Items are split into blocks checked against
    ``block_bytes``, each searched against all documents; this does not affect the result.
    """
    items_df, num_blocks = partition_items(items_df, ["item_id"], block_bytes)
    block_results = (
        _search_block(docs_df, items_df.filter(F.col("part") == block), settings)
        for block in range(num_blocks)
    )
    return union_by_name(*block_results)


def bag_classes(bags: DataFrame) -> DataFrame:
    """Return one row per class with its smallest id as ``leader``, using map-side aggregation."""
    return bags.groupBy(*_CLASS_COLUMNS).agg(F.min("doc_id").alias("leader"))


def bag_digest() -> Column:
    """Return the hash used to group identical bags. Collisions don't merge distinct bags."""
    return F.xxhash64("m", "terms", "tfs")


def _search_block(
    docs_df: DataFrame, items_df: DataFrame, settings: RankingSettings
) -> DataFrame:
    postings = _Postings(items_df.toArrow())
    term_cols = apply_text_udf(
        docs_df, postings.restrict, "n long, terms array<int>, tfs array<int>"
    )
    vectors_df = materialize(
        docs_df.select("doc_id", "text").withColumns(term_cols).drop("text"), "bags"
    )
    num_docs, num_terms = vectors_df.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = _compute_term_weights(vectors_df, len(postings.vocabulary), num_docs)

    # The product can overflow 64 bits on a huge corpus, though the quotient can't.
    scaled_length = F.col("n").cast("decimal(12, 0)") * (settings.b_percent * num_docs)
    length_norm = (
        100
        - settings.b_percent
        + F.call_function("div", scaled_length, F.lit(num_terms or 1))
    )
    bags = (
        vectors_df.filter(F.size("terms") > 0)
        .withColumn("m", length_norm)
        .withColumn("digest", bag_digest())
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_top_classes(batches, postings, weights, settings)

    item_id_type = dict(items_df.dtypes)["item_id"]
    doc_id_type = dict(vectors_df.dtypes)["doc_id"]
    schema = f"digest long, leader {doc_id_type}, score long, item_id {item_id_type}"
    scored_df = bag_classes(bags).mapInArrow(score_partition, schema)
    top_classes_df = materialize(
        _top_k_per_item(scored_df, "leader", settings.top, "digest"), "best-classes"
    )
    ranked_df = materialize(
        _top_k_per_item(
            _expand_classes(top_classes_df, bags, settings.top), "doc_id", settings.top
        ),
        "ranks",
    )
    drop_scratch_tables(vectors_df, top_classes_df)
    return ranked_df


def _compute_term_weights(
    bags: DataFrame, vocab_size: int, num_docs: int
) -> np.ndarray:
    """Compute IDF weights for one block. Its vocabulary bounds the rows collected to the driver."""
    idf = F.floor(1000 * F.log((2 * num_docs + 2) / (2 * F.count("*") + 1))).alias(
        "weight"
    )
    idf_table = (
        bags.select(F.explode("terms").alias("term")).groupBy("term").agg(idf).toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _top_k_per_item(
    scored_df: DataFrame, id_col: str, top: int, *extra_cols: str
) -> DataFrame:
    sort_key = F.struct(
        (-F.col("score")).alias("minus"), F.isnull(id_col), id_col, *extra_cols
    )
    return (
        collect_smallest_values(scored_df, ["item_id"], sort_key, top, "best")
        .select("item_id", F.posexplode("best").alias("at", "row"))
        .select(
            "item_id",
            (F.col("at") + 1).alias("rank"),
            *(f"row.{name}" for name in (id_col, *extra_cols)),
            (-F.col("row.minus")).alias("score"),
        )
    )


def _expand_classes(top_classes_df: DataFrame, bags: DataFrame, top: int) -> DataFrame:
    """Expand each item's top classes into their first ``top`` ids; later ids can't be ranked."""
    candidates_df = bags.join(
        broadcast_if_small(top_classes_df.select("digest")), "digest", "left_semi"
    )
    classes_df = collect_smallest_values(
        candidates_df,
        _CLASS_COLUMNS,
        F.struct(F.isnull("doc_id"), "doc_id"),
        top,
        "members",
    )
    doc_ids = F.col("members.doc_id")
    members_df = classes_df.select(
        F.struct("digest", doc_ids[0].alias("leader")).alias("class"), doc_ids
    )
    scores_df = top_classes_df.select(
        "item_id", "score", F.struct("digest", "leader").alias("class")
    )
    return scores_df.join(members_df, "class").withColumn("doc_id", F.explode("doc_id"))


class _Postings:
    """Inverted index from a block's ``vocabulary`` to its items, stored as a ragged array."""

    def __init__(self, items: pa.Table) -> None:
        tokens = TokenizedBatch.split(
            items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
        )
        self.vocabulary = tokens.vocabulary
        self.item_ids = pc.unique(items["item_id"])
        item_idx = pc.index_in(items["item_id"], self.item_ids).to_numpy()[
            offsets_to_row_indices(tokens.bounds)
        ]
        pairs = np.unique(tokens.ids.astype(np.int64) << 32 | item_idx)
        self.items = pairs & 0xFFFFFFFF
        self.bounds = np.searchsorted(pairs >> 32, np.arange(len(self.vocabulary) + 1))

    def restrict(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's token count, in-vocabulary term ids and their frequencies."""
        tokens = TokenizedBatch.split(texts, ALPHANUMERIC_TRANSLATION)
        term_ids = tokens.ids_in(self.vocabulary)
        pairs, tfs = np.unique(
            (offsets_to_row_indices(tokens.bounds) << 32 | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        list_arrays = (
            to_list_array(values.astype(np.int32), offsets)
            for values in (pairs & 0xFFFFFFFF, tfs)
        )
        return tokens.counts, *list_arrays

    def add_up(
        self, term_ids: np.ndarray, term_scores: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum ragged ``term_scores`` per row and item, yielding each slice's start row and matrix."""
        num_items = len(self.item_ids)
        posting_counts = np.diff(self.bounds)[term_ids]
        for rows in slice_by_cost(
            np.diff(lengths_to_offsets(posting_counts)[offsets]) + num_items,
            _PAIRS_PER_BATCH,
        ):
            term_slice = slice(offsets[rows.start], offsets[rows.stop])
            flat_idx = np.repeat(
                num_items * offsets_to_row_indices(offsets[rows.start : rows.stop + 1]),
                posting_counts[term_slice],
            )
            flat_idx += self.items[
                concat_ranges(
                    self.bounds[term_ids[term_slice]], posting_counts[term_slice]
                )
            ]
            scores = np.zeros((rows.stop - rows.start) * num_items, np.int64)
            np.add.at(
                scores,
                flat_idx,
                np.repeat(term_scores[term_slice], posting_counts[term_slice]),
            )
            yield rows.start, scores.reshape(-1, num_items)


def _score_top_classes(
    batches: Iterator[pa.RecordBatch],
    postings: _Postings,
    weights: np.ndarray,
    settings: RankingSettings,
) -> Iterator[pa.RecordBatch]:
    """Score a partition's classes and yield the top k (``settings.top``) for each item.

    Once an item has k candidates, their lowest score becomes the threshold for later classes.
    """
    thresholds = np.ones(len(postings.item_ids), np.int64)
    candidates = []
    for batch in batches:
        (term_ids, offsets), (tfs, _) = flatten_lists(batch["terms"]), flatten_lists(
            batch["tfs"]
        )
        tfs = tfs.astype(np.int64)
        length_norms = batch["m"].to_numpy()[offsets_to_row_indices(offsets)]
        term_scores = weights[term_ids] * (
            10**9 * tfs // (1000 * tfs + settings.k1_tenths * length_norms)
        )
        for start_row, scores in postings.add_up(term_ids, term_scores, offsets):
            row_idx, item_idx = np.nonzero(scores >= thresholds)
            class_keys = {
                name: batch[name].take(start_row + row_idx)
                for name in ("digest", "leader")
            }
            candidates.append(
                pa.table(
                    {**class_keys, "score": scores[row_idx, item_idx], "item": item_idx}
                )
            )
            if sum(map(len, candidates)) > 2 * settings.top * len(thresholds):
                candidates = [_prune_to_top_k(candidates, thresholds, settings.top)]
        release_memory()
    if candidates:
        top_classes = _prune_to_top_k(candidates, thresholds, settings.top)
        item_ids = postings.item_ids.take(top_classes["item"])
        yield from top_classes.drop("item").append_column(
            "item_id", item_ids
        ).to_batches()


def _prune_to_top_k(
    candidates: list[pa.Table], thresholds: np.ndarray, top: int
) -> pa.Table:
    """Keep each item's ``top`` rows, updating ``thresholds`` in place for items with that many."""
    sort_keys = [
        ("item", "ascending"),
        ("score", "descending"),
        ("leader", "ascending"),
    ]
    rows = pa.concat_tables(candidates).combine_chunks().sort_by(sort_keys)
    item_idx = rows["item"].to_numpy()
    rank = np.arange(len(rows)) - np.searchsorted(item_idx, item_idx)
    thresholds[item_idx[rank == top - 1]] = rows["score"].to_numpy()[rank == top - 1]
    return rows.filter(rank < top)
