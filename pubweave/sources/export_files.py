"""Read export files as rows of ``file_id`` (in load order), file name, timestamp and bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.ordering import number_rows
from pubweave.sources.listing import list_folder
from pubweave.sources.tables import require_columns
from pubweave.workspace import join_path, materialize, qualify_path

FILE_COLUMNS = ("file_id", "file_name", "exported_at", "file_bytes")
SKIPPED = "skipped"

# By default a file stream ignores a late file that is over a week older than the newest one.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_archive(location: str) -> bool:
    """Return whether the location is a ``.parquet`` archive of file contents, not a folder."""
    return str(location).rstrip("/").endswith(".parquet")


def read_export_files(spark: SparkSession, location: str, extension: str) -> DataFrame:
    """Read files from an archive or recursively from a folder, named by their relative path."""
    if is_archive(location):
        return _read_archive(spark, location)
    return _read_folder(spark, location, extension)


def find_skipped_files(
    folder: str, extension: str, ingested_df: DataFrame
) -> DataFrame:
    """Return entries of ``folder`` whose ``file_name`` is not in ``ingested_df``, with a reason.

    Spark silently skips empty and hidden files, so the folder is listed directly.
    """
    name = F.col("file_name")
    reason = (
        F.when(
            ~F.lower(name).endswith(f".{extension}"), f"not a file of type .{extension}"
        )
        .when(name.rlike("(^|/)[_.]"), "hidden by a name that starts with _ or .")
        .otherwise("empty or not yet there when the folder was read")
    )
    return (
        list_folder(ingested_df.sparkSession, folder)
        .join(ingested_df.select("file_name").distinct(), "file_name", "left_anti")
        .withColumns({"status": F.lit(SKIPPED), "detail": reason})
    )


def read_export_stream(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that land in ``folder``. ``file_id`` is a hash of the path."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .load(folder, **_file_lookup_options(extension))
    )
    return _select_file_columns(
        files_df.withColumn("file_id", F.xxhash64("path")), folder
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    df = require_columns(spark.read.parquet(path), FILE_COLUMNS, f"The archive {path}")
    num_tasks = spark.sparkContext.defaultParallelism
    # Decoding costs far more than scanning, so repartition a small archive across all cores first.
    return (
        df.repartition(num_tasks, "file_id")
        if df.rdd.getNumPartitions() <= num_tasks
        else df
    )


def _read_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read files and assign IDs in natural sort order: ``a``, ``a (2)``, ``a (10)``."""
    df = spark.read.format("binaryFile").load(folder, **_file_lookup_options(extension))
    ids_df = number_rows(
        df.select("path"), [], [_natural_sort_key("path"), "path"], "file_id"
    )
    # Materialized IDs have a known size, so Spark can broadcast them instead of moving file bytes.
    return _select_file_columns(
        df.join(materialize(ids_df, "file-numbers"), "path"), folder
    )


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    prefix = F.lit(join_path(qualify_path(spark, folder), ""))
    path = F.col("path")
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.length(prefix) + 1)
    )
    return relative_path.otherwise(F.substring_index(path, "/", -1)).alias("file_name")


def _select_file_columns(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.select(
        "file_id",
        _relative_file_name(files_df.sparkSession, folder),
        F.col("modificationTime").alias("exported_at"),
        F.col("content").alias("file_bytes"),
    )


def _natural_sort_key(path_col: str) -> Column:
    """Strip the path's extension and zero-pad every number in it to 20 digits."""
    stem = F.regexp_replace(path_col, r"\.[^./]*$", "")
    return F.regexp_replace(
        F.regexp_replace(stem, r"\d+", "0" * 19 + "$0"), r"0*(\d{20})", "$1"
    )


def _file_lookup_options(extension: str) -> dict[str, str]:
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}
