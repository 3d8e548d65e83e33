"""Helpers for starting streaming queries and reading their output tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pubweave.session import SHUFFLE_PARTITIONS, default_settings, shuffle_partitions
from pubweave.sources.stored_table import VersionedTable
from pubweave.workspace import join_path

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its output table.

    Attributes:
        read: Returns the table's current rows. Safe to call at any time.
        quarantined: Returns the input rows rejected so far, if the job supports quarantining.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    quarantined: Callable[[], DataFrame] | None = None

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a checkpointed query with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = join_path(folder, "checkpoints", name)
    settings = {
        **_STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
    }
    with default_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: tuple[str, ...],
    folder: str,
    name: str,
    every: str | None,
    partition_by: tuple[str, ...] = (),
) -> StreamingTable:
    """Upsert the changed rows of a streaming aggregate into ``folder/name`` after each batch."""
    spark = aggregated_df.sparkSession
    table = VersionedTable(
        spark, join_path(folder, name), aggregated_df.schema, key_columns, partition_by
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, batch_df):
            # The batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingTable(start(spark, writer, folder, name, every), table.read)
