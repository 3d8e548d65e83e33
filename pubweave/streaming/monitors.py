"""Streaming monitors for ingestion volume and arrival lag between the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.functions.status import from_dimensions, is_from_wos, source_coverage
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.streaming.running import StreamingTable, start_upsert_stream


def monitor_daily_intake(
    wos: DataFrame,
    dimensions: DataFrame,
    folder: str,
    rules: MergeRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Count records per source and UTC day, along with eligible records missing a DOI or a CA.

    Late records update the counts for the day they were exported.
    """
    # Derive the date from epoch seconds so it doesn't depend on the session time zone.
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("exported_at") / 86_400).cast("int")
    )
    is_eligible = F.col("admitted")
    daily_counts_df = (
        Merge(wos, dimensions, rules, carry=["exported_at"])
        .records.groupBy("database", utc_day.alias("export_day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(is_eligible & F.col("doi").isNull()).alias("without_doi"),
            F.count_if(is_eligible & F.col("reprint_addresses").isNull()).alias(
                "without_ca"
            ),
        )
    )
    return start_upsert_stream(
        daily_counts_df, ("database", "export_day"), folder, "daily_intake", every
    )


def monitor_arrival_lag(
    wos: DataFrame,
    dimensions: DataFrame,
    folder: str,
    rules: MergeRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Track each DOI's first arrival time in each source, and the WoS lag in seconds.

    A stream-stream join would keep every record in state indefinitely. Aggregating the union stores
    only two timestamps per DOI and matches the sources however far apart they arrive.
    """
    lag_seconds = F.expr(
        "(unix_micros(wos_first_at) - unix_micros(dim_first_at)) div 1000000"
    )
    status = source_coverage(F.isnotnull("wos_first_at"), F.isnotnull("dim_first_at"))
    arrival_lag_df = (
        Merge(wos, dimensions, rules, carry=["exported_at"])
        .records.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(
            F.min(F.when(is_from_wos(), F.col("exported_at"))).alias("wos_first_at"),
            F.min(F.when(from_dimensions(), F.col("exported_at"))).alias(
                "dim_first_at"
            ),
        )
        .withColumn("status", status)
        .withColumn("lag_seconds", lag_seconds)
    )
    return start_upsert_stream(arrival_lag_df, ("doi",), folder, "arrival_lag", every)
