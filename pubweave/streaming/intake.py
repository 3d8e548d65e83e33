"""Ingest incoming workbooks into an append-only raw table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.operators.records import rename_columns, union_by_name
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.export_files import find_skipped_files, read_export_stream
from pubweave.sources.exports import decode_workbooks, faults, is_valid_record
from pubweave.sources.layouts import DIMENSIONS, WOS
from pubweave.streaming.running import StreamingTable, start
from pubweave.workspace import join_path

_RAW_TABLE = "raw_records"


def ingest_workbooks(
    wos_files: DataFrame,
    dimensions_files: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Decode each incoming workbook once and append its raw records using common column names.

    Rejected files go to separate partitions of the same sink, so that a batch's records and errors
    are committed atomically. Use :func:`read_rejected_workbooks` to list them.
    """
    spark = wos_files.sparkSession
    decoded_df = union_by_name(
        decode_workbooks(wos_files, WOS),
        rename_columns(decode_workbooks(dimensions_files, DIMENSIONS), DIMENSIONS),
    )
    writer = (
        decoded_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", join_path(folder, _RAW_TABLE))
    )
    return StreamingTable(
        start(spark, writer, folder, _RAW_TABLE, trigger_interval),
        read=lambda: raw_records(spark, folder),
        quarantined=lambda: read_rejected_workbooks(spark, folder),
    )


def ingest_landing_folders(
    spark: SparkSession,
    wos_folder: str,
    dimensions_folder: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Run :func:`ingest_workbooks` on two landing folders and their subfolders.

    The quarantine also lists any entries in the landing folders that have not been ingested.
    """
    landing_folders = {WOS.name: wos_folder, DIMENSIONS.name: dimensions_folder}

    def get_skipped_files(source: str) -> DataFrame:
        ingested_df = _read_raw_table(spark, folder).filter(F.col("database") == source)
        return find_skipped_files(
            landing_folders[source], "xlsx", ingested_df
        ).withColumn("database", F.lit(source))

    def read_quarantined() -> DataFrame:
        return union_by_name(
            read_rejected_workbooks(spark, folder),
            *map(get_skipped_files, landing_folders),
        )

    streams = (
        read_export_stream(spark, path, "xlsx") for path in landing_folders.values()
    )
    return replace(
        ingest_workbooks(*streams, folder, trigger_interval),
        quarantined=read_quarantined,
    )


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records ingested so far, keyed by ``database``, ``file_id`` and ``sheet_row``."""
    valid_df = _read_raw_table(spark, folder).filter(is_valid_record())
    return valid_df.withColumn("sheet_row", F.col("position")).drop(
        "position", "status", "detail"
    )


def merge_raw_records(
    records_df: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> Merge:
    """Build a merge from :func:`raw_records`, using export time as the file load order."""
    load_order = F.struct("exported_at", "file_name", "file_id", "sheet_row").alias(
        "record_id"
    )
    wos_df, dimensions_df = (
        records_df.filter(F.col("database") == layout.name).select(
            load_order,
            *(F.col(field.aligned).alias(field.column) for field in layout.fields),
        )
        for layout in (WOS, DIMENSIONS)
    )
    return Merge(wos_df, dimensions_df, rules)


def read_rejected_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files quarantined so far, each with its rejection reason."""
    return faults(_read_raw_table(spark, folder)).drop("position")


def _read_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    metadata_schema = StructType.fromDDL(
        "database string, file_id bigint, file_name string, exported_at timestamp, "
        "position int, status string, detail string, dimensions_url string"
    )
    schema = StructType([*metadata_schema, *WOS.schema])
    return spark.read.schema(schema).parquet(join_path(folder, _RAW_TABLE))
