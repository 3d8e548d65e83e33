"""List a folder as a DataFrame, including the hidden and empty files that Spark's readers skip.

The tree is traversed breadth-first. On a mounted file system, each level's folders are distributed
across tasks, which stream their entries into a table. Other stores are only accessible through
Hadoop, so the JVM lists each level, as it does for Spark's own readers. Paths are never collected
into the Python driver process.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.records import union_by_name
from pubweave.session import register_pickle_by_value
from pubweave.workspace import join_path, materialize, list_paths_df, qualify_path

_LOCAL_SCHEME = "file:"
_ENTRIES_PER_BATCH = 10_000

register_pickle_by_value(__name__)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files and empty folders, with ``file_name`` relative to ``folder``.

    Hadoop checksum files are excluded. The result is empty if the folder doesn't exist.
    """
    root = join_path(qualify_path(spark, folder), "")
    walk = _walk_on_executors if root.startswith(_LOCAL_SCHEME) else _walk_with_hadoop
    entries = union_by_name(*walk(spark, root)).select("file_name")
    parents = entries.select(
        F.regexp_extract("file_name", r"(?s)\A(.*)/", 1).alias("file_name")
    )
    return entries.join(parents.distinct(), "file_name", "left_anti")


def _walk_on_executors(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    scan = partial(_scan_folders, root=root.removeprefix(_LOCAL_SCHEME))
    folders_df = spark.range(1).select(F.lit("").alias("file_name"))
    num_tasks = 1
    while num_tasks:
        entries_df = folders_df.repartition(num_tasks).mapInArrow(
            scan, "file_name string, is_folder boolean"
        )
        level_df = materialize(entries_df, "entries")
        yield level_df
        folders_df = level_df.filter("is_folder")
        num_tasks = min(folders_df.count(), spark.sparkContext.defaultParallelism)


def _scan_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    folders = (name for batch in batches for name in batch["file_name"].to_pylist())
    entries = (
        {
            "file_name": os.path.join(folder, _sanitize_file_name(entry.name)),
            "is_folder": entry.is_dir(),
        }
        for folder in folders
        if os.path.isdir(root + folder)
        for entry in os.scandir(root + folder)
        if not (entry.name.startswith(".") and entry.name.endswith(".crc"))
    )
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _sanitize_file_name(name: str) -> str:
    return os.fsencode(name).decode(errors="replace")


def _walk_with_hadoop(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    name = F.substr("path", F.lit(len(root) + 1)).alias("file_name")
    for depth in count(1):
        level_df = materialize(
            list_paths_df(spark, root, "/".join("*" * depth)).select(name), "entries"
        )
        yield level_df
        if level_df.isEmpty():
            return
