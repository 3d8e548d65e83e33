"""Hash-partition benchmark items or queries so each partition fits in one process's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-row overhead on top of the id and text, which caps the number of tiny rows in a partition.
_ROW_BYTES = 16


def partition_items(
    items_df: DataFrame, keys: Sequence[str], max_bytes: int
) -> tuple[DataFrame, int]:
    """Return distinct ``item_id`` and non-null ``text`` rows with a ``part``, and the partition count.

    Rows with equal ``keys`` share a partition. Excluding its largest key group, each partition is
    verified to hold at most ``max_bytes``. There is always at least one partition.
    """
    items_df = items_df.select("item_id", "text").dropna(subset=["text"]).distinct()
    id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
    group_size = F.sum(F.octet_length("text") + id_bytes + _ROW_BYTES).alias("size")
    groups_df = items_df.groupBy(F.xxhash64(*keys).alias("lot")).agg(group_size)
    load = (F.sum("size") - F.max("size")).alias("load")
    num_partitions = 1
    while True:
        loads_df = groups_df.groupBy(F.pmod("lot", num_partitions)).agg(load)
        peak_load = loads_df.agg(F.max("load")).first()[0] or 0
        if peak_load <= max_bytes:
            return (
                items_df.withColumn(
                    "part", F.pmod(F.xxhash64(*keys), num_partitions).cast("int")
                ),
                num_partitions,
            )
        num_partitions = num_partitions * peak_load // max_bytes + 1
