"""Skew-resistant pair generation using tiles of bounded size.

The number of pairs in a group grows quadratically while its size in bytes grows linearly, so the
size-based splitting of adaptive query execution (AQE) isn't enough. Large groups are instead split
into tiles that are distributed across tasks. No group is truncated and no pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import with_small_group_stats
from pubweave.session import shuffle_partitions
from pubweave.workspace import materialize


def count_co_occurrences(df: DataFrame, items: Column, tile: int = 128) -> DataFrame:
    """Count the rows whose ``items`` array contains both ``a`` and ``b``, for each a < b."""
    return (
        co_occurrences(df, items, tile)
        .groupBy("a", "b")
        .agg(F.sum("rows").alias("rows"))
    )


def co_occurrences(df: DataFrame, items: Column, tile: int = 128) -> DataFrame:
    """Return partial co-occurrence counts, with one row per pair and tile that contains it.

    Identical tiles are aggregated before they are exploded, so a recurring set of items, such as
    a team that often publishes together, is exploded only once.
    """
    item_count = F.array_size("items")
    tiles = (
        df.select(F.sort_array(F.array_distinct(items)).alias("items"))
        .withColumn(
            "i",
            F.explode(
                F.when(item_count > 1, _tile_offsets(F.lit(1), item_count, tile))
            ),
        )
        .withColumn("j", F.explode(_tile_offsets(F.col("i"), item_count, tile)))
        .withColumns(
            {"low": F.slice("items", "i", tile), "high": F.slice("items", "j", tile)}
        )
        .groupBy("low", "high")
        .agg(F.count("*").alias("rows"))
        # An explicit partition count prevents AQE from coalescing the small partitions.
        .repartition(shuffle_partitions(df.sparkSession), F.xxhash64("low", "high"))
    )
    return (
        tiles.select(F.explode("low").alias("a"), "high", "rows")
        .select("a", F.explode("high").alias("b"), "rows")
        .filter(F.col("a") < F.col("b"))
    )


def match_in_buckets(entries: DataFrame, tile: int = 1_000) -> DataFrame:
    """Equi-join left and right entries by bucket, returning ``bucket``, ``left`` and ``right``.

    ``entries`` has the columns ``bucket``, ``member``, ``is_left`` and ``is_right``; an entry
    may be on both sides. Buckets that can't pair two different entries are filtered out first.
    """
    bucket_counts = {
        "entries": F.count("*"),
        "rows": F.count_if("is_left"),
        "columns": F.count_if("is_right"),
    }
    with_salt_counts = with_small_group_stats(
        entries, "bucket", bucket_counts, salt_by="member"
    ).withColumns(
        {
            count_col: F.ceil(F.col(count_col) / tile)
            for count_col in ("rows", "columns")
        }
    )
    joinable = materialize(
        with_salt_counts.filter("entries > 1 AND rows > 0 AND columns > 0"), "buckets"
    )
    left = joinable.filter("is_left").select(
        "bucket",
        F.col("member").alias("left"),
        _hash_salt("rows", "i"),
        _explode_salts("columns", "j"),
    )
    right = joinable.filter("is_right").select(
        "bucket",
        F.col("member").alias("right"),
        _explode_salts("rows", "i"),
        _hash_salt("columns", "j"),
    )
    # An explicit partition count prevents AQE from coalescing the small partitions. Size estimates
    # ignore the row replication above, so force a sort-merge join to rule out a broadcast.
    num_partitions = shuffle_partitions(entries.sparkSession)
    join_keys = ["bucket", "i", "j"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.select("bucket", "left", "right")


def _tile_offsets(start: Column, stop: Column, step: int) -> Column:
    return F.sequence(start, stop, F.lit(step))


def _hash_salt(salt_count_col: str, alias: str) -> Column:
    return F.pmod(F.hash("member"), F.col(salt_count_col)).alias(alias)


def _explode_salts(salt_count_col: str, alias: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1)).alias(alias)
