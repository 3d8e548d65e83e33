"""Validate raw export files and load them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.records import union_by_name
from pubweave.sources.csv_output import write_csv
from pubweave.sources.export_files import (
    is_archive,
    read_export_files,
    find_skipped_files,
)
from pubweave.sources.exports import (
    decode_csv_files,
    decode_workbooks,
    faults,
    get_file_statuses,
    is_valid_record,
)
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout
from pubweave.sources.tables import get_table_path
from pubweave.workspace import materialize, resolve_output_dir

QUARANTINE = "quarantine"

_DECODERS = {"xlsx": decode_workbooks, "csv": decode_csv_files}
_WORKBOOK_ARCHIVES = {WOS.name: "wos_workbooks", DIMENSIONS.name: "dim_workbooks"}


def read_export_lines(
    spark: SparkSession, path: str, layout: ExportLayout, file_format: str = "xlsx"
) -> DataFrame:
    """Return the decoded lines of the ``xlsx`` or ``csv`` exports in a folder or archive.

    Every other file in a folder produces one line with the reason it was skipped.
    """
    files = read_export_files(spark, path, file_format)
    lines = _DECODERS[file_format](files, layout)
    if is_archive(path):
        return lines
    skipped_files = find_skipped_files(path, file_format, files)
    return union_by_name(
        lines, skipped_files.withColumn("database", F.lit(layout.name))
    )


def workbook_archive(data_dir: str, layout: ExportLayout) -> str:
    """Return the path of the table in ``data_dir`` that stores a source's workbooks."""
    return get_table_path(data_dir, _WORKBOOK_ARCHIVES[layout.name])


def quarantine_invalid_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected files and records as CSV; return all lines, materialized to decode once."""
    materialized_df = materialize(lines, "lines")
    write_csv(faults(materialized_df).hint("rebalance"), output_dir, QUARANTINE)
    return materialized_df


def read_exports(
    spark: SparkSession,
    path: str,
    layout: ExportLayout,
    file_format: str = "xlsx",
    output_dir: str | None = None,
) -> DataFrame:
    """Read the valid export records at ``path``, keyed by ``file_id`` and ``position``.

    Invalid files and records don't fail the job. They are listed in ``output_dir/quarantine``.
    """
    lines = read_export_lines(spark, path, layout, file_format)
    materialized_df = quarantine_invalid_lines(
        lines, resolve_output_dir(spark, output_dir)
    )
    return materialized_df.filter(is_valid_record()).select(
        "file_id", "position", *layout.columns
    )


def to_merge_input(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the valid records with a sortable ``record_id`` built from their source position."""
    sheet_row = F.col("position").alias("sheet_row")
    record_id = F.struct("file_id", sheet_row, "sheet_name", "header_row")
    return lines.filter(is_valid_record()).select(
        record_id.alias("record_id"), *layout.columns
    )


def read_wos_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the WoS workbooks into one typed table that records file and row order."""
    records = read_exports(
        spark, workbook_archive(data_dir, WOS), WOS, "xlsx", output_dir
    )
    return records.withColumnRenamed("position", "sheet_row")


def read_dim_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Dimensions workbooks into one table, skipping each one's banner row."""
    archive_path = workbook_archive(data_dir, DIMENSIONS)
    records = read_exports(spark, archive_path, DIMENSIONS, "xlsx", output_dir)
    return records.withColumnRenamed("position", "sheet_row")


def read_dim_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Dimensions CSV exports into one table, handling each file's encoding."""
    archive_path = get_table_path(data_dir, "dim_csv_files")
    records = read_exports(spark, archive_path, DIMENSIONS, "csv", output_dir)
    return records.withColumnRenamed("position", "record_no")


def validate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each workbook is valid merge input, with the reason for any rejection."""
    wos, dimensions = (
        read_export_lines(spark, workbook_archive(data_dir, layout), layout).drop(
            *layout.columns
        )
        for layout in (WOS, DIMENSIONS)
    )
    lines = wos.unionByName(dimensions)
    return get_file_statuses(
        quarantine_invalid_lines(lines, resolve_output_dir(spark, output_dir))
    )
