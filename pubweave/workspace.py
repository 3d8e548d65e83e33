"""Manage job output directories and scratch storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pubweave.session import changed_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Disable AQE because adaptive plans don't report their output partitioning. Enable shuffle file
# cleanup because the files are no longer needed once the checkpoint is written.
_CHECKPOINT_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_log = logging.getLogger(__name__)
_scratch_roots: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def join_path(folder: str, *segments: str) -> str:
    """Join path segments, preserving a URI scheme such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob, on any file system Spark can read."""
    return sorted(
        filter(None, _joined_paths(spark, folder, pattern).toString().split("\0"))
    )


def list_paths_df(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return glob matches as a DataFrame of ``path``, keeping large listings inside the JVM."""
    jvm = spark._jvm
    paths = jvm.java.util.regex.Pattern.compile("\0").split(
        _joined_paths(spark, folder, pattern)
    )
    path_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    dataset = spark._jsparkSession.createDataset(
        path_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path").filter("path != ''")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, in the form Spark reports it."""
    file_system, path = _resolve_hadoop_path(spark, str(location))
    return file_system.makeQualified(path).toString()


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for output ``name`` in ``folder`` after ensuring pubweave owns it.

    A hidden marker file next to each output records that a job created it, so a rerun may overwrite
    it. An existing path without a marker raises ``FileExistsError`` to protect unrelated data.
    """
    output_path = join_path(folder, name)
    file_system, marker = _resolve_hadoop_path(
        spark, join_path(folder, f".{name}.pubweave")
    )
    if not file_system.exists(marker):
        if file_system.exists(_resolve_hadoop_path(spark, output_path)[1]):
            raise FileExistsError(
                f"{output_path} exists and is not an earlier pubweave output"
            )
        file_system.createNewFile(marker)
    return output_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        dir_name = f"pubweave-{uuid.uuid4().hex}"
        _scratch_roots[app_id] = join_path(_get_checkpoint_dir(spark), dir_name)
    return join_path(_scratch_roots[app_id], f"{label}-{uuid.uuid4().hex[:12]}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is not set."""
    folder = output_dir or new_scratch_path(spark, "output")
    _log.info("Writing outputs to %s", folder)
    return folder


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. It also gives the optimiser
    accurate size statistics and allows column pruning for each consumer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    _temporary_paths.get([]).append(path)
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def checkpoint_by_key(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Checkpoint ``rows`` to the shared checkpoint directory, partitioned and sorted by ``key``.

    Unlike a Parquet table, the result preserves its partitioning and sort order. DataFrames
    checkpointed with the same number of partitions can be joined or cogrouped on the key repeatedly
    without a shuffle. The key must not be skewed.
    """
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    with changed_settings(spark, _CHECKPOINT_PLAN_SETTINGS):
        return (
            rows.repartition(num_partitions, key).sortWithinPartitions(key).checkpoint()
        )


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_paths.pop(df, None):
            _delete_scratch(df.sparkSession, path)


def replace_scratch_table(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialise ``rows`` for the next iteration, then drop the previous scratch table."""
    next_df = materialize(rows, label)
    drop_scratch_tables(previous_df)
    return next_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables materialised inside the ``with`` block when it exits."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            _delete_scratch(spark, path)


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this application's scratch directory, invalidating any DataFrames that read it."""
    scratch_dir = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if scratch_dir:
        _delete_scratch(spark, scratch_dir)


def _delete_scratch(spark: SparkSession, scratch_path: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, scratch_path)
    file_system.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _joined_paths(spark: SparkSession, folder: str, pattern: str) -> JavaObject:
    """Return glob matches in one NUL-delimited buffer to avoid a costly Py4J call per file."""
    escaped_dir = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in str(folder)
    )
    file_system, path = _resolve_hadoop_path(spark, join_path(escaped_dir, pattern))
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    buffer = spark._jvm.scala.collection.mutable.StringBuilder()
    if matches:
        spark._jvm.scala.Predef.genericWrapArray(matches).addString(buffer, "\0")
    return buffer


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
