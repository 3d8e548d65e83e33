"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A node is a context: the last few words before a token. Its parent is the same context without
its oldest word. A context is kept only if its next-token distribution diverges from its parent's,
so the model uses long contexts only where they improve prediction. Each token is scored at the
deepest node that is a suffix of its history.

The tree grows with the corpus, so contexts are counted, tested and looked up in distributed
tables. Each task receives only the entries needed for its own block of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm import block_counts
from pubweave.llm.batches import to_list_array
from pubweave.llm.context_levels import (
    CountedBlock,
    CountedCorpus,
    ContextLevel,
    count_levels,
)
from pubweave.llm.token_blocks import build_token_blocks
from pubweave.workspace import drop_scratch_tables, materialize

_EVENT_SCHEMA = "suffixes array<long>, n_event long, n_context long, n_parent_event long, n_parent long"

# Reserved block id for sending tree nodes to the count buckets; never used by a text block.
_TREE_BLOCK_ID = -1


@dataclass(frozen=True)
class TreeSettings:
    """Settings for tree construction and smoothing.

    A (context, word) event is *significant* if it occurs at least ``min_count`` times in training.
    Every context of up to ``max_depth`` words with a significant event is tested for divergence.

    The root adds ``pseudo_count`` to every count. Every other node uses its parent's distribution
    as a prior worth ``prior_tokens`` tokens, and is interpolated with the parent, which gets
    weight ``escape``.
    """

    max_depth: int = 3
    min_count: int = 5
    pseudo_count: float = 0.1
    prior_tokens: float = 1000.0
    escape: float = 0.25
    block_bytes: int = 6 << 20
    bucket_tokens: int = 2_000_000


def score_documents(
    docs_df: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Tokens are
    identified by 64-bit hashes. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, the log10 probability of the text at the root
    (``base_score``) and under the full tree (``score``), and the ``mean_depth`` of the nodes used.

    Null or empty text has only the end token, and a null ``training`` is treated as false.
    Duplicate rows and rows with a null id are each counted and scored. With no training rows, both
    scores are 0. Other columns are ignored, and a long text gets its own block.
    """
    blocks_df = build_token_blocks(docs_df, training, settings.block_bytes)
    max_depth = settings.max_depth
    corpus = count_levels(
        blocks_df, max_depth, settings.min_count, settings.bucket_tokens
    )
    if max_depth:
        corpus = _mark_tree_nodes(corpus, max_depth)

    schema = (
        f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double, mean_depth double"
    )
    score_fn = partial(
        _score_block, train_words=corpus.distinct_tokens(), settings=settings
    )
    return corpus.visit(score_fn, schema)


def _mark_tree_nodes(corpus: CountedCorpus, max_depth: int) -> CountedCorpus:
    """Build the tree and flag which of each block's contexts are tree nodes.

    In the counter with id ``-depth``, the tree adds 1 for each of its contexts and blocks add 0.
    """
    buckets = corpus.buckets
    schema = block_counts.REQUEST_SCHEMA

    def build_block_report(block: CountedBlock) -> pa.Table:
        """Emit events and lookup requests in one pass, as unpacking levels dominates the cost."""
        levels = list(islice(block.levels(), max_depth + 1))
        requests = pa.Table.from_batches(
            block_counts.build_requests(
                block.text.number, -depth, keys, np.zeros(len(keys)), buckets
            )
            for depth, keys in enumerate((level.contexts for level in levels[1:]), 1)
        )
        return pa.concat_tables(
            [_find_significant_events(levels), requests], promote_options="default"
        )

    def iter_node_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = batch["depth"].to_numpy()
            contexts = batch["context"].to_numpy()
            for depth in np.unique(depths):
                keys = np.sort(contexts[depths == depth].view(np.uint64))
                yield block_counts.build_requests(
                    _TREE_BLOCK_ID, -depth, keys, np.ones(len(keys)), buckets
                )

    reports_df = materialize(
        corpus.visit(build_block_report, f"{_EVENT_SCHEMA}, {schema}"), "block-reports"
    )
    is_event = F.col("suffixes").isNotNull()
    node_counts_df = _grow_tree(
        reports_df.filter(is_event), corpus.census.tokens
    ).mapInArrow(iter_node_counts, schema)
    marked_corpus = corpus.with_answers(
        node_counts_df.union(
            reports_df.filter(~is_event).select(*node_counts_df.columns)
        )
    )
    drop_scratch_tables(reports_df)
    return marked_corpus


def _find_significant_events(levels: list[ContextLevel]) -> pa.Table:
    """Return one row per significant event, with its context's ``suffixes``, shortest to full."""
    tables = []
    for depth in range(1, len(levels)):
        parent, level = levels[depth - 1], levels[depth]
        token_idx = np.flatnonzero(
            np.append(level.reported, False).take(level.event_of)
        )
        first_idx = token_idx[
            np.unique(level.event_of[token_idx], return_index=True)[1]
        ]
        path = [
            lvl.contexts[lvl.context_of[first_idx]] for lvl in levels[1 : depth + 1]
        ]
        suffixes = np.stack(path, axis=1).ravel().view(np.int64)
        columns = {
            "suffixes": to_list_array(suffixes, depth * np.arange(len(first_idx) + 1)),
            "n_event": level.n_event[level.event_of[first_idx]],
            "n_context": level.n_context[level.context_of[first_idx]],
            "n_parent_event": parent.n_event[parent.event_of[first_idx]],
            "n_parent": parent.n_context[parent.context_of[first_idx]],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _grow_tree(events_df: DataFrame, n_tokens: int) -> DataFrame:
    """Return each ``context`` that passes the divergence test, and its suffixes, with ``depth``.

    A context is compared with its parent over the context's significant words, with all other
    words pooled into one outcome. The Kullback-Leibler divergence times the context's count must
    exceed the Bayesian information criterion penalty of ``log(n_tokens) / 2`` per significant word.
    """
    n_event = F.col("n_event")
    n_context = F.col("n_context")
    n_parent_event = F.col("n_parent_event")
    n_parent = F.col("n_parent")

    def compute_gain(count: Column, parent_count: Column) -> Column:
        ratio = F.try_divide(count / n_context, parent_count / n_parent)
        return F.when(count > 0, count * F.log(ratio)).otherwise(0.0)

    gains_df = events_df.groupBy("suffixes", "n_context", "n_parent").agg(
        F.sum(compute_gain(n_event, n_parent_event)).alias("gain"),
        F.count("*").alias("words"),
        F.sum(n_event).alias("n_event"),
        F.sum(n_parent_event).alias("n_parent_event"),
    )
    pooled_gain = compute_gain(n_context - n_event, n_parent - n_parent_event)
    selected_df = gains_df.filter(
        F.col("gain") + pooled_gain > F.col("words") * math.log(n_tokens + 1) / 2
    )
    nodes_df = selected_df.select(
        F.posexplode("suffixes").alias("depth", "context")
    ).distinct()
    return nodes_df.withColumn("depth", F.col("depth") + 1)


def _score_block(
    block: CountedBlock, train_words: int, settings: TreeSettings
) -> pa.Table:
    token_block = block.text
    train_tokens = block.census.tokens
    levels = block.levels()
    root = next(levels)
    pseudo_count = settings.pseudo_count
    base_probs = (root.n_event + pseudo_count) / (
        train_tokens + pseudo_count * (train_words + 1)
    )

    probs = base_probs.take(root.event_of)
    depths = np.zeros(len(root.event_of), np.int8)
    for depth, level in zip(range(1, settings.max_depth + 1), levels):
        is_node = np.append(block_counts.get_totals(block.answers, -depth) > 0, False)
        token_idx = np.flatnonzero(is_node.take(level.context_of))
        n_event = level.n_event.take(level.event_of[token_idx])
        n_context = level.n_context.take(level.context_of[token_idx])
        parent_probs = probs[token_idx]
        prior_weight = settings.prior_tokens
        node_probs = (n_event + prior_weight * parent_probs) / (
            n_context + prior_weight
        )
        probs[token_idx] = (
            1 - settings.escape
        ) * node_probs + settings.escape * parent_probs
        depths[token_idx] = depth

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values, token_block.bounds[:-1], dtype=dtype)

    lengths = np.diff(token_block.bounds)
    return pa.table(
        {
            "doc_id": token_block.doc_ids,
            "held_out": ~token_block.training,
            "n_tokens": lengths,
            "n_known": sum_by_document(
                (root.n_event > 0).take(root.event_of), np.int64
            ),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_by_document(
                np.log10(base_probs).take(root.event_of), float
            ),
            "score": sum_by_document(np.log10(probs), float),
            "mean_depth": sum_by_document(depths, np.int64) / lengths,
        }
    )
