"""Collect shuffle metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import random
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from pubweave.session import changed_settings


@dataclass
class ShuffleMetrics:
    """Shuffle write totals and the largest per-task shuffle read, populated when the block exits."""

    bytes: int = 0
    rows: int = 0
    most_bytes_read: int = 0


def generate_incompressible_text(seed: object, length: int) -> str:
    """Generate seeded random text that shuffle compression cannot shrink."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffles in a block, disabling auto-broadcast so small test tables still shuffle."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = ShuffleMetrics()
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        spark_context.addSparkListener(listener)
        spark_context.setLocalProperty("measured", log_dir)
        try:
            with changed_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                yield metrics
        finally:
            spark_context.setLocalProperty("measured", None)
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        stage_ids = set()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if event["Event"] == "SparkListenerStageSubmitted":
                if event["Properties"].get("measured") == log_dir:
                    stage_ids.add(event["Stage Info"]["Stage ID"])
            elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
                write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
                metrics.bytes += write_metrics["Shuffle Bytes Written"]
                metrics.rows += write_metrics["Shuffle Records Written"]
                bytes_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Local Bytes Read"
                ]
                metrics.most_bytes_read = max(metrics.most_bytes_read, bytes_read)
        assert stage_ids, "The block ran no Spark job"
