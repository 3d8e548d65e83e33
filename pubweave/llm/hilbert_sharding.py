"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

A lexicographic sort enables data skipping on the first column only. Adjacent points on a Hilbert
curve are close in every dimension, so each range has a small bounding box, and a filter on any of
the columns can prune files using min/max statistics. Only built-in functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pubweave.llm.expressions import let
from pubweave.operators.quantiles import quantile_cuts
from pubweave.session import shuffle_partitions
from pubweave.workspace import materialize, temporary_tables

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")
_SORT_KEY_BITS = 63
_SAMPLES_PER_PARTITION = 200


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break_cols: Sequence[str] = ("doc_id",),
    bits: int = 6,
    weight: Column | int = 1,
) -> DataFrame:
    """Add each row's ``curve_index`` and zero-based ``shard`` and ``slot`` (offset in the shard).

    Each dimension, of any sortable type, is split at its exact quantiles into ``2 ** bits``
    buckets, with nulls first. Rows are sorted by curve index and then by a hash of
    ``tie_break_cols``, which splits up dense grid cells, and are divided into shards whose row
    counts differ by at most one. Remaining ties get adjacent slots in arbitrary order. With fewer
    rows than shards, some shards are empty. Rows are never split, and every row counts equally,
    including duplicates and rows with very long text.

    Planning only reads a narrow projection of the dimensions. The full rows are shuffled once,
    into range partitions with precomputed rank offsets. Pass the row size in bytes as ``weight``
    to avoid task skew where large rows cluster; it does not affect the result.
    """
    hash_bits = _SORT_KEY_BITS - bits * len(dimensions)
    if num_shards < 1 or not 0 < hash_bits < _SORT_KEY_BITS:
        raise ValueError(
            f"Need a shard, a dimension, and fewer than {_SORT_KEY_BITS} bits in all"
        )
    spark = df.sparkSession
    axis_cols = [f"axis{i}" for i in range(len(dimensions))]
    tie_break_hash = F.shiftrightunsigned(F.xxhash64(*tie_break_cols), 64 - hash_bits)
    row_struct = F.struct("*").dropFields(*_OUTPUT_COLUMNS)
    points_df = df.select(row_struct, tie_break_hash, F.lit(weight), *dimensions).toDF(
        "row", "lot", "weight", *axis_cols
    )

    with temporary_tables(spark):
        dimensions_df = materialize(points_df.drop("row"), "dimensions")
        boundaries = quantile_cuts(dimensions_df, axis_cols, 1 << bits)
        coordinates = [
            _quantise(dimensions_df.schema[axis], boundaries[axis])
            for axis in axis_cols
        ]
        sort_key = F.shiftleft(hilbert_index(coordinates, bits), hash_bits) + F.col(
            "lot"
        )
        sort_keys_df = materialize(
            dimensions_df.select(sort_key.alias("place"), "weight"), "places"
        )
        partition_id, (*partition_offsets, total_rows) = _plan_range_partitions(
            sort_keys_df, shuffle_partitions(spark)
        )

    local_row_number = F.row_number().over(Window.partitionBy("slice").orderBy("place"))
    rank = F.col("rank")
    shard = _integer_divide(rank * num_shards, max(total_rows, 1))
    return (
        points_df.select("row", sort_key.alias("place"))
        .withColumn("slice", partition_id)
        .repartitionById(len(partition_offsets), "slice")
        .withColumn(
            "rank",
            _long_array(partition_offsets)[F.col("slice")] + local_row_number - 1,
        )
        .select(
            "row.*",
            F.shiftright("place", hash_bits).alias("curve_index"),
            shard.cast("int").alias("shard"),
            (
                rank - _integer_divide(shard * total_rows + num_shards - 1, num_shards)
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new ``path`` and return a scan of it.

    Each shard is a directory of Parquet files. No further shuffle is needed: a large shard is
    written by multiple tasks, each handling a contiguous range.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a pruning manifest with each shard's row count and per-dimension min and max."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates are below ``2 ** bits``.

    Uses Skilling's (2004) transform. Starting at the most significant bit, each axis either
    inverts the lower bits of the first axis or swaps its own lower bits with them. The interleaved
    bits are then decoded as a Gray code.
    """
    num_axes = len(coordinates)
    steps = F.sequence(F.lit(0), F.lit(bits * num_axes - 1))

    def bit_mask(step: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            bits - 1 - _integer_divide(step, num_axes),
        )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step % num_axes].bitwiseAND(bit_mask(step)) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        lower_mask = bit_mask(step) - 1
        diff_bits = point[0].bitwiseXOR(point[step % num_axes]).bitwiseAND(lower_mask)
        invert_masks = F.array(lower_mask, F.lit(0))
        swap_masks = F.array(diff_bits, diff_bits)
        return let(
            F.when(is_bit_set(point, step), invert_masks).otherwise(swap_masks),
            lambda masks: F.transform(
                point,
                lambda value, axis: value.bitwiseXOR(
                    F.when(axis == 0, masks[0])
                    .when(axis == step % num_axes, masks[1])
                    .otherwise(0)
                ),
            ),
        )

    def decode_gray_code(point: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0).cast("long"),
            lambda index, step: 2 * index
            + (index + is_bit_set(point, step).cast("long")) % 2,
        )

    return F.aggregate(
        steps,
        F.array(*coordinates).cast("array<long>"),
        invert_or_swap,
        decode_gray_code,
    )


def _plan_range_partitions(
    places: DataFrame, num_partitions: int
) -> tuple[Column, list[int]]:
    """Return a partition ID expression for the ``place`` sort key, and exact rank offsets.

    The offsets are each partition's starting rank, followed by the total row count.
    """
    sort_key = F.col("place")
    probabilities = [(i + 1) / num_partitions for i in range(num_partitions)]
    quantiles = F.percentile_approx(
        sort_key, probabilities, max(10 * num_partitions, 1_000)
    )
    # The bounds only affect task balance, so they can be estimated from a weighted sample.
    weight_per_sample = (places.agg(F.sum("weight")).first()[0] or 0) / (
        _SAMPLES_PER_PARTITION * num_partitions
    )
    sample_df = places.filter(
        (F.xxhash64(sort_key) / 2.0**64 + 0.5) * weight_per_sample <= F.col("weight")
    )
    upper_bounds = _long_array((sample_df.agg(quantiles).first()[0] or [])[:-1])
    partition_id = _bisect(upper_bounds, num_partitions, lambda bound: bound < sort_key)
    row_counts = dict(
        places.select(partition_id.alias("slice")).groupBy("slice").count().collect()
    )
    return partition_id, list(
        accumulate((row_counts.get(i, 0) for i in range(num_partitions)), initial=0)
    )


def _long_array(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _quantise(field: StructField, boundaries: list[Any]) -> Column:
    """Return a value's bucket index, using the middle bucket if the value spans several."""
    if not boundaries:
        return F.lit(0)
    value = F.col(field.name)
    sorted_bounds = F.array(
        *(F.lit(bound).cast(field.dataType) for bound in boundaries)
    )
    first_bucket = _bisect(
        sorted_bounds,
        len(boundaries),
        lambda bound: (bound < value) | bound.isNull() & ~value.isNull(),
    )
    last_bucket = _bisect(
        sorted_bounds, len(boundaries), lambda bound: (bound <= value) | bound.isNull()
    )
    return _integer_divide(first_bucket + last_bucket + 1, 2)


def _bisect(
    sorted_array: Column, max_size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements matching ``predicate`` by binary search. Matches must form a prefix."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step <= F.size(sorted_array)) & predicate(
            F.get(sorted_array, index + step - 1)
        )
        return F.when(can_advance, index + step).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(max_size.bit_length()))])
    return F.aggregate(steps, F.lit(0), advance)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
