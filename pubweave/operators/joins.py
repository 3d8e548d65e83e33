"""Skew-resistant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.functions.text import any_of
from pubweave.workspace import materialize

NUM_SALTS = 256
MAX_BROADCAST_KEYS = 1_000_000

_BITMAP_WORDS = 2**20


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a materialized table of short keys with at most ``max_rows`` rows.

    This avoids shuffling the other side of a join. For larger tables Spark plans the join as usual.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, by whether ``key_hash`` may be in ``hashes``.

    Returns possible matches and definite non-matches; rows with equal hashes stay together. The
    single column of ``hashes`` is broadcast as a bitmap of bounded size. False positives increase
    as the bitmap fills, but there are no false negatives.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(value, 64).cast("int")
        )
        return F.pmod(F.shiftright(value, 6), _BITMAP_WORDS), mask

    word_idx, mask = get_word_and_mask(F.col("hash"))
    hashes_by_word = hashes.toDF("hash").groupBy(word_idx.alias("_word"))
    bitmap = F.broadcast(hashes_by_word.agg(F.bit_or(mask).alias("_bits")))
    word_idx, mask = get_word_and_mask(key_hash)
    is_set = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup that was just aggregated by the join key doesn't, so the split is silently
    skipped. Adding a routing hash to the join keys shuffles both sides and enables the split.

    Null keys never match. Set ``scatter_nulls_by`` to an evenly distributed column to spread those
    rows across partitions. Spark's size threshold decides whether a small lookup is broadcast.
    """
    key_hash = routing_hash = F.hash(*keys)
    if scatter_nulls_by:
        has_null = any_of(F.col(key).isNull() for key in keys)
        routing_hash = F.when(has_null, F.hash(scatter_nulls_by)).otherwise(key_hash)
    joined = df.withColumn("_route", routing_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    left_cols = df.columns
    return joined.select(
        *left_cols,
        *(name for name in joined.columns if name not in [*left_cols, "_route"]),
    )


def with_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Sequence[Column], salt_by: str
) -> DataFrame:
    """Add group aggregates to every row, as a skew-resistant alternative to a window aggregate.

    Rows are salted by the evenly distributed column ``salt_by``. Groups are pre-aggregated, and
    each result is replicated only to the salts present in its group. A hot group is thus split
    ``NUM_SALTS`` ways, while a single-row group costs one row. Rows with a null key get null stats.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), NUM_SALTS).cast("int"))
    group_stats = (
        salted.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.collect_set("_salt").alias("_salts"), *stats)
        .withColumn("_salt", F.explode("_salts"))
        .drop("_salts")
    )
    return salted.join(group_stats, [*keys, "_salt"], "left").drop("_salt")


def with_small_group_stats(
    df: DataFrame,
    key: str,
    stats: Mapping[str, Column],
    salt_by: str,
    skew_threshold: int = 50_000,
) -> DataFrame:
    """Add aggregates like :func:`with_group_stats` when most groups are too small to pre-aggregate.

    ``stats`` maps column names to plain aggregates. Small groups use a window, in a single shuffle.
    Only groups of about ``skew_threshold`` rows or more, detected by sampling, are salted. Both
    paths give the same exact values. ``df`` is read more than once, and null keys are dropped.
    """
    df = df.filter(F.isnotnull(key))
    fraction = min(1.0, 50 / skew_threshold)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = materialize(
        sample_counts.filter(F.col("count") >= fraction * skew_threshold).select(key),
        "hot-keys",
    )
    window_stats = {
        name: stat.over(Window.partitionBy(key)) for name, stat in stats.items()
    }
    if hot_keys.isEmpty():
        return df.withColumns(window_stats)
    hot_keys = broadcast_if_small(hot_keys)
    aliased_stats = [stat.alias(name) for name, stat in stats.items()]
    salted = with_group_stats(
        df.join(hot_keys, key, "left_semi"), [key], aliased_stats, salt_by
    )
    return (
        df.join(hot_keys, key, "left_anti")
        .withColumns(window_stats)
        .unionByName(salted)
    )
