"""Exact quantiles for multiple columns of any sortable type, computed in a single scan.

Rows are first aggregated into per-column value counts, so even a heavily skewed value produces
only one shuffle row per task. Only the distinct values are range-partitioned and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubweave.workspace import drop_scratch_tables, materialize


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[Any]]:
    """Return the ``num_buckets - 1`` cut points that split each column into equal-sized buckets.

    For n sorted rows, cut k is the value at zero-based index ``k * n // num_buckets``, with nulls
    first. A frequent value can therefore repeat as consecutive cuts. Empty input yields no cuts.
    """
    if num_buckets < 2 or not columns:
        raise ValueError("Need a column and at least two parts")
    value_counts = _value_counts(df, columns).repartitionByRange("column", "value")
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        value_counts.withColumn("slice", F.spark_partition_id()), "value-counts"
    )

    cut_indices = F.sequence(F.lit(1), F.lit(num_buckets - 1))
    start = F.col("end") - F.col("count")
    end = F.col("end")
    total = F.col("total")
    matching_cuts = F.filter(
        cut_indices,
        lambda k: (k * total >= start * num_buckets) & (k * total < end * num_buckets),
    )
    cut_rows = (
        _with_cumulative_counts(partitioned)
        .select("column", F.explode(matching_cuts).alias("cut"), "value")
        .collect()
    )
    drop_scratch_tables(partitioned)

    cut_rows.sort(key=lambda row: row.cut)
    return {
        name: [row.value[i] for row in cut_rows if row.column == i]
        for i, name in enumerate(columns)
    }


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per column. Types differ, so ``value`` is a sparse struct of all the columns."""
    fields = [f"field{i}" for i in range(len(columns))]
    column_index = F.explode(F.lit(list(range(len(columns)))))
    sparse_fields = (
        F.when(F.col("column") == i, F.col(name)).alias(name)
        for i, name in enumerate(fields)
    )
    stacked = df.select(*columns).toDF(*fields).withColumn("column", column_index)
    return stacked.groupBy("column", F.struct(*sparse_fields).alias("value")).count()


def _with_cumulative_counts(value_counts: DataFrame) -> DataFrame:
    """Add each value's cumulative row count as ``end`` and its column's row count as ``total``."""
    keys = ["column", "slice"]
    row_count = F.col("rows")
    column_window = Window.partitionBy("column")
    offset = (F.sum(row_count).over(column_window.orderBy("slice")) - row_count).alias(
        "before"
    )
    partition_stats = value_counts.groupBy(*keys).agg(F.sum("count").alias("rows"))
    partition_stats = partition_stats.select(
        *keys, offset, F.sum(row_count).over(column_window).alias("total")
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
    return value_counts.join(partition_stats, keys).withColumn(
        "end", F.col("before") + running_count
    )
