"""File I/O steps: parsing workbooks, and writing and reading back the CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.ordering import number_rows
from pubweave.plans.intake.reading import (
    read_export_lines,
    quarantine_invalid_lines,
    workbook_archive,
)
from pubweave.plans.merge.deliveries import COMBINED, MATCHED, UNMATCHED
from pubweave.plans.merge.stages import Merge
from pubweave.plans.steps.wos import split_matched, split_unmatched
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.csv_output import read_csv, write_csv
from pubweave.sources.exports import is_valid_record
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout
from pubweave.workspace import resolve_output_dir


def scan_xlsx_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the named sheet of each WoS workbook and quarantine files that lack it."""
    return _sheet_records(spark, data_dir, WOS, output_dir).drop("exported_at")


def scan_xlsx_header_offset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each Dimensions workbook, skipping the banner row, and quarantine invalid files."""
    return _sheet_records(spark, data_dir, DIMENSIONS, output_dir).drop("exported_at")


def scan_export_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the size-limited WoS exports into the ``wos_records`` schema with sequential IDs."""
    records = _sheet_records(spark, data_dir, WOS, output_dir)
    return number_rows(records, [], ["file_id", "sheet_row"], "record_id").select(
        "record_id", F.col("file_id").alias("export_id"), "exported_at", *WOS.columns
    )


def sink_csv_matched(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write only the matched WoS records to CSV and read them back."""
    return _write_and_read(split_matched(spark, data_dir, rules), output_dir, MATCHED)


def sink_csv_unmatched(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write only the unmatched WoS records to CSV and read them back."""
    return _write_and_read(
        split_unmatched(spark, data_dir, rules), output_dir, UNMATCHED
    )


def sink_csv_bom(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write only the publication list to CSV, with a BOM for spreadsheets, and read it back."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return _write_and_read(combined, output_dir, COMBINED, byte_order_mark=True)


def _sheet_records(
    spark: SparkSession, data_dir: str, layout: ExportLayout, output_dir: str | None
) -> DataFrame:
    lines = read_export_lines(spark, workbook_archive(data_dir, layout), layout)
    staged_lines = quarantine_invalid_lines(
        lines, resolve_output_dir(spark, output_dir)
    )
    return staged_lines.filter(is_valid_record()).select(
        "file_id", F.col("position").alias("sheet_row"), "exported_at", *layout.columns
    )


def _write_and_read(
    records: DataFrame, output_dir: str | None, name: str, byte_order_mark: bool = False
) -> DataFrame:
    spark = records.sparkSession
    df = records.drop("record_id")
    output_dir = resolve_output_dir(spark, output_dir)
    write_csv(df, output_dir, name, byte_order_mark)
    return read_csv(spark, output_dir, name, df.schema)
