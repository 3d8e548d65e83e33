"""Streaming job that maintains the latest manual verdict for each DOI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.operators.dedup import deduplicate_within_batches
from pubweave.plans.upkeep.lookups import latest_decided_lookup
from pubweave.streaming.running import StreamingTable, start_upsert_stream


def maintain_verdicts(
    lookups_df: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Upsert the latest verdict for each DOI, flagged as ``disputed`` if its lookups disagree.

    Lookups are deduplicated by ``lookup_id``. Those without a valid DOI are stored unchanged in a
    quarantine partition of the same table, so verdicts and rejected rows are committed atomically.
    """
    has_valid_doi = F.col("bare_doi").isNotNull()
    upsert_key = F.coalesce("bare_doi", F.concat(F.lit("entry:"), "lookup_id"))
    partition = F.when(has_valid_doi, "verdicts").otherwise("quarantine")
    aggregated_df = (
        deduplicate_within_batches(lookups_df, "lookup_id")
        .dropDuplicates(["lookup_id"])
        .withColumn("bare_doi", bare_doi("doi"))
        .groupBy(upsert_key.alias("slot"), partition.alias("part"))
        .agg(
            F.count("*").alias("lookups"),
            latest_decided_lookup().alias("latest"),
            (F.min("is_local") != F.max("is_local")).eqNullSafe(True).alias("disputed"),
            F.max(F.when(~has_valid_doi, F.struct(*lookups_df.columns))).alias("entry"),
        )
    )
    table = start_upsert_stream(
        aggregated_df, ("slot",), folder, "lookup_verdicts", every, ("part",)
    )

    def read_verdicts() -> DataFrame:
        latest_columns = (
            f"latest.{name}" for name in ("is_local", "lookup_id", "looked_up_at")
        )
        df = table.read().filter(F.col("part") == "verdicts")
        return df.select(
            F.col("slot").alias("bare_doi"), "lookups", *latest_columns, "disputed"
        )

    def read_quarantined() -> DataFrame:
        return table.read().filter(F.col("part") == "quarantine").select("entry.*")

    return StreamingTable(table.query, read_verdicts, read_quarantined)
