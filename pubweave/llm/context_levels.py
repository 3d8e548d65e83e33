"""Exact next-token counts for each frequent context in a corpus, computed level by level.

At depth d, a token's *context* is the d preceding symbols, and its *event* is that context followed
by the token. A context at the next depth is therefore the previous token's event, whose count is
already known. If that count is below the threshold, no longer context can be frequent either, and
the token is pruned (Apriori; Agrawal and Srikant, 1994). Each level is thus smaller than the last.

Text blocks are partitioned once. After that, only keys and counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm import block_counts
from pubweave.llm.batches import distinct_hashes, combine_hashes, release_memory
from pubweave.llm.token_blocks import TokenBlock, read_blocks
from pubweave.operators.records import union_by_name
from pubweave.workspace import checkpoint_by_key, drop_scratch_tables

# The context of a text's first token at any depth. It sorts before all hashed contexts.
_ROOT_CONTEXT = np.zeros(1, np.uint64)
_DROPPED = np.int32(-1)
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class ContextLevel:
    """A block's sorted, distinct hashed ``contexts`` and ``events`` at one depth.

    ``n_context`` and ``n_event`` are their counts across all training texts. ``context_of`` and
    ``event_of`` map each token to its index in them, or to a negative value if it was pruned.
    Each frequent event is flagged as ``reported`` in exactly one of the blocks that contain it.
    """

    contexts: np.ndarray
    n_context: np.ndarray
    context_of: np.ndarray
    events: np.ndarray
    n_event: np.ndarray
    event_of: np.ndarray
    reported: np.ndarray


@dataclass(frozen=True)
class CorpusStats:
    """The number of training ``tokens`` and ``texts``, and the minimum count for a context."""

    tokens: int
    texts: int
    min_count: int


@dataclass(frozen=True)
class CountedBlock:
    """An executor-side token block (``text``) and its count responses (``answers``)."""

    text: TokenBlock
    answers: pa.Table
    census: CorpusStats

    def levels(self) -> Iterator[ContextLevel]:
        """Yield levels from the root down. The first uncounted level has an empty ``n_event``."""
        block = self.text
        contexts = _ROOT_CONTEXT
        n_context = np.array([self.census.tokens])
        context_idx = np.zeros_like(block.ids)
        events, vocab_to_event = distinct_hashes(block.vocabulary)
        event_idx = vocab_to_event.take(block.ids)
        for depth in count():
            n_event = block_counts.get_totals(self.answers, depth)
            is_frequent = n_event >= self.census.min_count
            reported = is_frequent & block_counts.get_leader_flags(self.answers, depth)
            yield ContextLevel(
                contexts, n_context, context_idx, events, n_event, event_idx, reported
            )

            frequent_idx = np.flatnonzero(is_frequent)
            contexts = np.append(_ROOT_CONTEXT, events[frequent_idx])
            n_context = np.append(self.census.texts, n_event[frequent_idx])
            # The extra trailing element is a sentinel for pruned tokens, whose index is -1.
            event_to_context = np.full(len(events) + 1, _DROPPED)
            event_to_context[frequent_idx] = np.arange(1, len(contexts))
            context_idx = np.roll(event_to_context.take(event_idx), 1)
            context_idx[block.bounds[:-1]] = 0
            events, event_idx = self._events(contexts, context_idx)

    def _events(
        self, contexts: np.ndarray, context_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        active_idx = np.flatnonzero(context_idx >= 0)
        word_hashes = self.text.vocabulary.take(self.text.ids.take(active_idx))
        event_hashes = combine_hashes(
            contexts.take(context_idx.take(active_idx)), word_hashes
        )
        event_idx = np.full(len(context_idx), _DROPPED)
        events, event_idx[active_idx] = distinct_hashes(event_hashes)
        return events, event_idx


@dataclass(frozen=True)
class CountedCorpus:
    """Text blocks and their count responses, co-partitioned by block."""

    blocks: DataFrame
    census: CorpusStats
    tasks: int
    buckets: int
    answers: tuple[DataFrame, ...] = ()

    def visit(self, func: Callable[[CountedBlock], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block without a shuffle and return the resulting rows."""
        stats = self.census

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = read_blocks(block_table.to_batches())
            rows = func(CountedBlock(block, responses, stats))
            release_memory()
            return rows

        responses = union_by_name(*self.answers).groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )

    def with_answers(self, requests: DataFrame) -> CountedCorpus:
        """Return a copy with the responses to ``requests`` added, except for negative block ids."""
        responses = block_counts.aggregate_requests(requests, self.buckets).filter(
            "block >= 0"
        )
        return replace(
            self,
            answers=(*self.answers, checkpoint_by_key(responses, "block", self.tasks)),
        )

    def distinct_tokens(self) -> int:
        """Return the number of distinct tokens in the training texts."""
        return self.answers[0].agg(F.sum("counted_keys")).first()[0] or 0


def count_levels(
    blocks: DataFrame, max_depth: int, min_count: int, bucket_tokens: int
) -> CountedCorpus:
    """Count every event, up to ``max_depth``, whose context occurs at least ``min_count`` times.

    ``blocks`` comes from :func:`~pubweave.llm.token_blocks.build_token_blocks`. Its scratch tables
    are dropped, so it cannot be reused afterwards.
    """
    n_texts = F.size(F.array_remove("training", False))
    totals = blocks.agg(
        F.count("*"), F.sum("n_tokens"), F.sum("n_training"), F.sum(n_texts)
    ).first()
    n_blocks, all_tokens, train_tokens, train_texts = (total or 0 for total in totals)
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_blocks // _BLOCKS_PER_TASK, cores)
    buckets = max(all_tokens // bucket_tokens + 1, min(n_blocks, cores))
    stats = CorpusStats(train_tokens, train_texts, max(min_count, 1))
    corpus = CountedCorpus(
        checkpoint_by_key(blocks, "block", n_tasks), stats, n_tasks, buckets
    )
    drop_scratch_tables(blocks)

    schema = block_counts.REQUEST_SCHEMA
    word_requests = corpus.blocks.mapInArrow(
        partial(_request_word_counts, buckets=buckets), schema
    )
    corpus = corpus.with_answers(word_requests)
    for depth in range(1, max_depth + 1):
        event_requests = corpus.visit(
            partial(_request_event_counts, depth=depth, buckets=buckets), schema
        )
        corpus = corpus.with_answers(event_requests)
    return corpus


def _request_word_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        word_hashes, hash_idx = distinct_hashes(block.vocabulary)
        counts = np.bincount(
            hash_idx[block.ids[block.counted]], minlength=len(word_hashes)
        )
        yield block_counts.build_requests(block.number, 0, word_hashes, counts, buckets)
    release_memory()


def _request_event_counts(block: CountedBlock, depth: int, buckets: int) -> pa.Table:
    level = next(islice(block.levels(), depth, None))
    event_idx = level.event_of[block.text.counted & (level.event_of >= 0)]
    counts = np.bincount(event_idx, minlength=len(level.events))
    return pa.table(
        block_counts.build_requests(
            block.text.number, depth, level.events, counts, buckets
        )
    )
