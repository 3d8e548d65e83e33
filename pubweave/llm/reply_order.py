"""Depth-first ordering of reply trees of any depth and width.

A short thread is ordered within a single row by sorting its root-to-message paths. A long thread
stays distributed, and the same order is computed from its Euler tour.

The tour is a linked list (Tarjan and Vishkin, 1985). Each node ``(seq, done)`` represents message
``seq`` after ``done`` of its replies have been traversed. Pointer jumping computes prefix sums of
the messages entered and the depth changes. Each node has one predecessor and one successor, so
the join keys are never skewed, and a list of n nodes takes log n iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.ordering import number_rows
from pubweave.workspace import materialize, replace_scratch_table


def order_short_thread(parents: Column) -> Column:
    """Return a short thread as a depth-first array of ``seq``, ``parent`` and ``depth`` structs.

    ``parents`` holds each message's parent, ordered by ``seq``; see :func:`order_replies`.
    """

    def append_path(acc: Column, parent: Column) -> Column:
        return F.array_append(acc, F.array_append(acc[parent.cast("int")], F.size(acc)))

    def path_to_struct(path: Column) -> Column:
        return F.struct(
            F.element_at(path, -1).alias("seq"),
            F.element_at(path, -2).alias("parent"),
            (F.size(path) - 2).cast("long").alias("depth"),
        )

    initial_paths = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    paths = F.sort_array(F.aggregate(parents, initial_paths, append_path))
    return F.transform(F.filter(paths, lambda path: F.size(path) > 1), path_to_struct)


def order_replies(replies_df: DataFrame) -> DataFrame:
    """Return ``thread``, ``seq`` and ``parent`` with a 1-based ``position`` and 0-based ``depth``.

    ``seq`` numbers a thread's messages from 1. ``parent`` is a lower ``seq``, or 0 at top level.
    """
    ranked_df = number_rows(replies_df, ["thread", "parent"], ["seq"], "rank")
    reply_counts_df = replies_df.groupBy("thread", F.col("parent").alias("seq")).count()
    seq = F.col("seq")
    parent = F.col("parent")
    rank = F.col("rank")
    entry_predecessor = F.when((parent > 0) | (rank > 1), _tour_node(parent, rank - 1))
    links = F.array(
        _tour_link(
            _tour_node(seq, F.lit(0)), entry_predecessor, entered=1, descended=1
        ),
        _tour_link(
            _tour_node(parent, rank),
            _tour_node(seq, F.coalesce("count", F.lit(0))),
            0,
            -1,
        ),
    )
    with_counts_df = ranked_df.join(reply_counts_df, ["thread", "seq"], "left")
    tour_df = materialize(
        with_counts_df.select("thread", "parent", F.inline(links)), "tour"
    )
    while not tour_df.filter(F.col("before").isNotNull()).isEmpty():
        tour_df = replace_scratch_table(tour_df, _jump_pointers(tour_df), "tour")
    return tour_df.filter("stop.done = 0").select(
        "thread",
        "stop.seq",
        "parent",
        F.col("entered").alias("position"),
        (F.col("descended") - 1).alias("depth"),
    )


def _tour_node(seq: Column, visited_replies: Column) -> Column:
    return F.struct(
        seq.cast("long").alias("seq"), visited_replies.cast("long").alias("done")
    )


def _tour_link(
    node: Column, predecessor: Column, entered: int, descended: int
) -> Column:
    return F.struct(
        node.alias("stop"),
        predecessor.alias("before"),
        F.lit(entered).cast("long").alias("entered"),
        F.lit(descended).cast("long").alias("descended"),
    )


def _jump_pointers(tour_df: DataFrame) -> DataFrame:
    """Double the pointer distance of every node that has not reached the head of its list."""
    predecessors_df = tour_df.select(
        "thread",
        F.col("stop").alias("before"),
        F.struct("before", "entered", "descended").alias("earlier"),
    )
    updated_df = tour_df.join(predecessors_df, ["thread", "before"]).withColumns(
        {
            "before": F.col("earlier.before"),
            "entered": F.col("entered") + F.col("earlier.entered"),
            "descended": F.col("descended") + F.col("earlier.descended"),
        }
    )
    return tour_df.filter(F.col("before").isNull()).unionByName(
        updated_df.drop("earlier")
    )
