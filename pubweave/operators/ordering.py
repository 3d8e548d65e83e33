"""Order-dependent operations on groups that are too large for one task.

A window sends a whole group to one task. These operators range-partition the rows instead, which
splits a large group across consecutive partitions (``_slice``). Each partition is processed
independently, and only one summary row per partition passes through a window over the group.

Partition bounds are sampled, so partitioned rows are materialized before being read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.operators.joins import NUM_SALTS, broadcast_if_small
from pubweave.session import shuffle_partitions
from pubweave.workspace import materialize, replace_scratch_table


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number within each group.

    Null is treated as a regular key, and without keys the whole DataFrame is one group.
    ``order_by`` must be unique within each group.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    helper_cols = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    }
    partitioned = materialize(ordered.withColumns(helper_cols), "slices")
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    rows_before = F.sum("_rows").over(cumulative_window) - F.col("_rows")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_seq").alias("_first"))
        .select("_group", "_slice", (rows_before - F.col("_first") + 1).alias("_shift"))
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns, (F.col("_seq") + F.col("_shift")).alias(output_col)
    )


def number_lines(df: DataFrame, key: str, file_col: str, output_col: str) -> DataFrame:
    """Number each ``key``'s rows from 1, by ``file_col`` and then line order, without a sort.

    ``df`` must come directly from a scan in which each file is read by a single task, and neither
    column may be null. Only one summary row per file is shuffled.
    """
    lines = materialize(df.withColumn("_seq", F.monotonically_increasing_id()), "lines")
    rows_before = F.sum("_rows").over(
        Window.partitionBy(key).orderBy(file_col)
    ) - F.col("_rows")
    offsets = (
        lines.groupBy(key, file_col)
        .agg(F.count("*").alias("_rows"), F.min("_seq").alias("_first"))
        .select(key, file_col, (rows_before - F.col("_first") + 1).alias("_shift"))
    )
    return lines.join(
        broadcast_if_small(materialize(offsets, "shifts")), [key, file_col]
    ).select(*df.columns, (F.col("_seq") + F.col("_shift")).alias(output_col))


def with_next_row(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    output_col: str,
    descending: bool = False,
    wrap: bool = False,
) -> DataFrame:
    """Add ``values``, plus the next row's values in global order as the struct ``output_col``.

    Nulls sort lowest. The last row gets null, or the first row's values if ``wrap`` is set. Rows
    that tie in ``order_by`` share a task and must have equal values, so end it with an evenly
    distributed column if ties are common. Keep it short, as it is materialized to compute bounds.

    Each partition starts at a known row and receives a copy of the next partition's first row. Rows
    are thus shuffled once and never materialized, and values are computed once, after the shuffle.
    """
    key, partition_id = F.col("_key"), F.col("_slice")
    keyed = df.withColumn("_key", F.struct(*order_by))
    keys = materialize(keyed.select(key), "keys")
    partitioned_keys = keys.repartitionByRange(shuffle_partitions(df.sparkSession), key)
    start_key = (F.max if descending else F.min)(key).alias("_key")
    start_keys = (
        partitioned_keys.groupBy(F.spark_partition_id()).agg(start_key).select(key)
    )
    start_keys = replace_scratch_table(keys, start_keys, "openings")
    num_partitions = max(start_keys.count(), 1)
    bounds = start_keys.agg(
        F.sort_array(F.collect_list(key), asc=not descending)
    ).scalar()

    # There is at most one start key per shuffle partition, which bounds the broadcast size.
    boundary_rows = keyed.join(
        F.broadcast(start_keys), "_key", "left_semi"
    ).dropDuplicates(["_key"])
    combined = keyed.withColumn("_guest", F.lit(0)).unionByName(
        boundary_rows.withColumn("_guest", F.lit(1))
    )
    combined = combined.withColumns({"_bounds": bounds, "_slice": F.lit(0)})
    for step in (
        1 << bit for bit in reversed(range((num_partitions - 1).bit_length()))
    ):
        bound = F.get("_bounds", partition_id + step)
        reached_bound = key <= bound if descending else key >= bound
        combined = combined.withColumn(
            "_slice", partition_id + F.when(reached_bound, step).otherwise(0)
        )
    # Without wrapping, the row copied from the first partition gets its own window partition.
    target_partition = partition_id - F.col("_guest")
    partition_window = Window.partitionBy("_slice").orderBy(
        "_guest", key.desc() if descending else key
    )
    return (
        combined.withColumn(
            "_slice",
            F.pmod(target_partition, num_partitions) if wrap else target_partition,
        )
        .repartitionById(num_partitions, "_slice")
        .withColumns(dict(values))
        .withColumn(output_col, F.lead(F.struct(*values)).over(partition_window))
        .filter(F.col("_guest") == 0)
        .drop("_key", "_guest", "_bounds", "_slice")
    )


def collect_smallest_values(
    df: DataFrame, keys: Sequence[str], value: Column, limit: int, output_col: str
) -> DataFrame:
    """Collect each group's ``limit`` smallest non-null values into the sorted array ``output_col``.

    Each task applies the limit before the shuffle, and a group is first reduced in up to
    ``NUM_SALTS`` salted buckets. No task collects more than that many short lists for any group.
    """
    salt = (F.spark_partition_id() % NUM_SALTS).alias("_share")
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_share").orderBy("_value")
    )
    partial_lists = (
        df.select(*keys, value.alias("_value"), salt)
        .filter(F.col("_value").isNotNull())
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .groupBy(*keys, "_share")
        .agg(F.collect_list("_value").alias("_values"))
    )
    merged = F.sort_array(F.flatten(F.collect_list("_values")))
    return partial_lists.groupBy(*keys).agg(F.slice(merged, 1, limit).alias(output_col))


def collapse_runs(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of equal ``value_cols`` per non-null ``key``.

    Adds ``version_no`` (from 1), ``sightings`` (the row count), ``valid_from`` and ``valid_to``
    (the next version's start, or null for the current one). Value comparison is null-safe.
    """
    partition_window = Window.partitionBy(key, "_slice").orderBy(time_col, tiebreak_col)
    changed = F.col("_state") != F.lag("_state").over(partition_window)
    runs = materialize(
        df.dropna(subset=[key])
        .select(key, time_col, tiebreak_col, F.struct(*value_cols).alias("_state"))
        .repartitionByRange(key, time_col, tiebreak_col)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_changed", changed)
        .withColumn("_run", F.count_if("_changed").over(partition_window))
        .groupBy(key, "_slice", "_run", "_state")
        .agg(F.count("*").alias("sightings"), F.min(time_col).alias("valid_from"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(partition_window.orderBy("_run"))
        ),
        "runs",
    )
    # Only a partition's first and last keys can span partitions: at most two rows per partition.
    boundaries = materialize(_partition_boundaries(runs, key), "seams")
    versioned = runs.join(F.broadcast(boundaries), [key, "_slice"], "left").withColumn(
        "version_no",
        (F.coalesce("_first_version", F.lit(1)) + F.col("_run")).cast("int"),
    )
    merged_runs = (
        versioned.filter(F.col("_first_version").isNotNull())
        .groupBy(key, "version_no", "_state")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "_next_slice_from"), "_slice").alias(
                "valid_to"
            ),
        )
    )
    interior_runs = versioned.filter(F.col("_first_version").isNull()).select(
        *merged_runs.columns
    )
    return interior_runs.union(merged_runs).select(
        key, "version_no", "_state.*", "sightings", "valid_from", "valid_to"
    )


def _partition_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return each boundary key's first version per partition and its start time in the next one."""
    boundary_keys = runs.groupBy("_slice").agg(
        F.min(key).alias("_low"), F.max(key).alias("_high")
    )
    summaries = (
        runs.join(F.broadcast(boundary_keys), "_slice")
        .filter(F.col(key).isin(F.col("_low"), F.col("_high")))
        .groupBy(key, "_slice")
        .agg(
            F.max("_run").alias("_changes"),
            F.min_by("_state", "_run").alias("_opening"),
            F.max_by("_state", "_run").alias("_closing"),
            F.min("valid_from").alias("_from"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    is_new_version = ~F.col("_opening").eqNullSafe(F.lag("_closing").over(key_window))
    return summaries.withColumn(
        "_started", F.col("_changes") + is_new_version.cast("int")
    ).select(
        key,
        "_slice",
        (F.sum("_started").over(key_window) - F.col("_changes")).alias(
            "_first_version"
        ),
        F.lead("_from").over(key_window).alias("_next_slice_from"),
    )
