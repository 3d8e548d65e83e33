"""Decode export files in parallel into typed records and errors.

A file is the unit of work: it is not splittable, and the sources cap its size. Decoding yields
*lines*. Each file has one line with a null ``position`` that holds the file-level status, and one
line per record. Records and errors are both filtered from the lines, so one pass produces both.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.session import register_pickle_by_value
from pubweave.sources import decoding, delimited, xlsx
from pubweave.sources.decoding import MISSING_COLUMNS, OK, decode_batches
from pubweave.sources.export_files import FILE_COLUMNS
from pubweave.sources.layouts import ExportLayout, Field

# Placeholders that spreadsheets and statistics tools write for missing values.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_LINE_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp, sheet_name string, header_row int, "
    "position int, status string, detail string, cells array<string>"
)

register_pickle_by_value(decoding.__name__, delimited.__name__, xlsx.__name__)


def decode_workbooks(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Decode XLSX exports into lines. ``files`` may be a batch or streaming DataFrame."""
    return _decode_exports(files, layout, layout.sheets)


def decode_csv_files(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Decode CSV exports into lines, detecting UTF-8, UTF-16 or Windows-1252 per file."""
    return _decode_exports(files, layout, [None])


def is_valid_record() -> Column:
    """Return a predicate matching lines that hold a valid record."""
    return (F.col("status") == OK) & F.col("position").isNotNull()


def is_rejected() -> Column:
    """Return a predicate matching lines that report a rejected file or record."""
    return F.col("status") != OK


def faults(lines: DataFrame) -> DataFrame:
    """Return rejected files and records with their source file and rejection reason."""
    return lines.filter(is_rejected()).select(
        "database", "file_id", "file_name", "position", "status", "detail"
    )


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """Return one row per file: ``status``, any ``missing_headers`` and, if valid, ``data_rows``."""
    file_result = F.when(F.col("position").isNull(), F.struct("status", "detail"))
    status = F.col("verdict.status")
    return (
        lines.groupBy("database", "file_id", "file_name")
        .agg(
            F.max(file_result).alias("verdict"),
            F.count_if(is_valid_record()).alias("records"),
        )
        .select(
            "database",
            "file_id",
            "file_name",
            status,
            F.when(status == MISSING_COLUMNS, F.col("verdict.detail")).alias(
                "missing_headers"
            ),
            F.when(status == OK, F.col("records")).alias("data_rows"),
        )
    )


def _decode_exports(
    files: DataFrame, layout: ExportLayout, sheets: Sequence[str | None]
) -> DataFrame:
    header_locations = list(product(sheets, layout.header_rows))
    decoder = partial(decode_batches, places=header_locations, headers=layout.headers)
    raw_df = files.select(*FILE_COLUMNS).mapInArrow(decoder, _LINE_SCHEMA)
    typed_cols = [
        _cast_field(F.col("cells")[i], field) for i, field in enumerate(layout.fields)
    ]
    lines = raw_df.select(F.lit(layout.name).alias("database"), "*", *typed_cols).drop(
        "cells"
    )
    is_blank = F.coalesce(
        *(F.col(name).cast("string") for name in layout.columns)
    ).isNull()
    return lines.filter(~(is_valid_record() & is_blank))


def _cast_field(text: Column, field: Field) -> Column:
    if field.is_year:
        value = F.when(text.rlike(r"\A[0-9]{1,4}\z"), text.try_cast("int"))
    else:
        value = F.when(~text.isin(*NULL_VALUES), text)
    return value.alias(field.column)
