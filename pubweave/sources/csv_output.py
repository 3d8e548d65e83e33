"""Spreadsheet-compatible CSV output that round-trips without data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pubweave.session import shuffle_partitions
from pubweave.workspace import join_path, claim_output_path

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Standard CSV. By default, Spark escapes quotes with a backslash, trims values and rewrites
# embedded line breaks.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file names use five digits for the task and three for its file counter. Beyond that, names
# no longer sort in order. Partitions are only roughly equal in size, so the per-task limit leaves
# headroom.
_MAX_TASKS = 100_000
_FILES_PER_TASK = 200


def csv_writer(rows: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Return a writer that overwrites ``folder/name`` with UTF-8 CSV, including a header row."""
    path = claim_output_path(rows.sparkSession, folder, name)
    return (
        rows.write.format("csv")
        .mode("overwrite")
        .options(**_DIALECT, emptyValue="", path=path)
    )


def sort_for_output(
    rows: DataFrame, order_by: Sequence[Column | str], rows_per_file: int
) -> DataFrame:
    """Range-partition and sort materialized ``rows`` so that part file names follow row order."""
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row")
    num_files = rows.count() // rows_per_file + 1
    min_tasks = num_files // _FILES_PER_TASK + 1
    if min_tasks > _MAX_TASKS:
        raise ValueError(
            f"{num_files:,} files can't be named in order; allow more rows per file"
        )
    num_tasks = max(
        min_tasks, min(num_files, shuffle_partitions(rows.sparkSession), _MAX_TASKS)
    )
    return rows.repartitionByRange(num_tasks, *order_by).sortWithinPartitions(*order_by)


def write_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    byte_order_mark: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Write ``rows`` as part files in ``folder/name``, each with at most ``rows_per_file`` rows.

    Spreadsheets need ``byte_order_mark`` to recognise UTF-8. The BOM is prepended to the first
    column name, so it appears at the start of every part file.
    """
    if byte_order_mark:
        first_col = rows.columns[0]
        rows = rows.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    csv_writer(rows, folder, name).save(maxRecordsPerFile=rows_per_file or 0)


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read CSV output back. Empty strings and nulls are indistinguishable, so both read as null."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(join_path(folder, name))
