"""Streaming jobs that maintain the WoS lists and the publication list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.plans.merge.stages import Merge
from pubweave.plans.upkeep.store import PublicationStore, title_dedup_key
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.streaming.running import StreamingTable, start_upsert_stream, start


def maintain_wos_lists(
    wos: DataFrame,
    folder: str,
    rules: MergeRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Upsert the first record for each exact title into the ``matched`` or ``unmatched`` list.

    The lists are two partitions of one table keyed by title, so when a late record replaces the
    current one, the title can move between lists in a single commit.
    """
    list_name = F.when(F.col("institution_ca"), "matched").otherwise("unmatched")
    record = F.struct(
        "record_id",
        list_name.alias("list_name"),
        "doi",
        "article_title",
        "reprint_addresses",
        "email_addresses",
    )
    deduplicated_df = (
        Merge(wos, None, rules)
        .eligible_wos.groupBy(title_dedup_key("article_title").alias("slot"))
        .agg(F.min(record).alias("holder"))
        .select("slot", "holder.*")
    )
    return start_upsert_stream(
        deduplicated_df, ("slot",), folder, "wos_lists", every, ("list_name",)
    )


def maintain_publications(
    wos: DataFrame,
    dimensions: DataFrame,
    folder: str,
    rules: MergeRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Keep a :class:`PublicationStore` in sync with the merge of all records received so far.

    A late record can remove a listed record and restore another. Streaming operators can't retract
    rows, so each micro-batch is applied to the store as a set of inserts and deletes.
    """
    spark = wos.sparkSession

    def apply_batch(eligible_df: DataFrame, batch_id: int) -> None:
        PublicationStore(eligible_df.sparkSession, folder, rules).apply_eligible(
            batch_id, eligible_df
        )

    writer = Merge(wos, dimensions, rules).eligible.writeStream.foreachBatch(
        apply_batch
    )
    query = start(spark, writer, folder, "publications", every)
    return StreamingTable(query, PublicationStore(spark, folder, rules).publications)
