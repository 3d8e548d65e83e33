"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.functions.text import any_of, as_column
from pubweave.operators.joins import split_by_bloom_filter


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Rows with a null key are never treated as duplicates.

    ``order_by`` is ascending and must be unique per row. Spark applies the window group limit in
    every map task before the shuffle, so even a hot key such as the title *Editorial* sends only
    one row per task to its reducer. Null keys are spread across partitions.
    """
    has_null = any_of(F.col(key).isNull() for key in keys)
    partition_cols = [
        *keys,
        *(F.when(has_null, as_column(column)) for column in order_by),
    ]
    # Sorting compares eight-byte prefixes first. Titles often share a prefix, so lead with a hash.
    window = Window.partitionBy(F.xxhash64(*partition_cols), *partition_cols).orderBy(
        *order_by
    )
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, for wide, mostly unique rows that are cheap to rescan.

    Key hashes are counted first, so only potential duplicates are shuffled.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    candidates, unique_rows = split_by_bloom_filter(rows, key_hash, duplicate_hashes)
    return unique_rows.unionByName(keep_first(candidates, keys, order_by))


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` sends all rows with the same key to one task. Running this
    first limits that task to one row per key from each batch of a few thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))
            for batch in batches
        )

    return rows.mapInArrow(deduplicate_batches, rows.schema)
