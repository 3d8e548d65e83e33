"""Look up streaming jobs by name and connect them to their input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.streaming import feeds
from pubweave.streaming.lists import maintain_publications, maintain_wos_lists
from pubweave.streaming.monitors import monitor_arrival_lag, monitor_daily_intake
from pubweave.streaming.running import StreamingTable
from pubweave.streaming.verdicts import maintain_verdicts
from pubweave.workspace import join_path

_DUAL_SOURCE_JOBS = {
    "publications": maintain_publications,
    "daily_intake": monitor_daily_intake,
    "arrival_lag": monitor_arrival_lag,
}
STREAMING_TABLES = (*_DUAL_SOURCE_JOBS, "wos_lists", "lookup_verdicts")


def follow(
    spark: SparkSession,
    table_name: str,
    feeds_dir: str,
    folder: str,
    rules: MergeRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Start the streaming job that maintains one of ``STREAMING_TABLES`` in ``folder``.

    Input Parquet files land in the ``wos_records``, ``dim_records`` and ``ca_lookups``
    subdirectories of ``feeds_dir``. A job requires only the subdirectories it reads.
    """

    def read_feed(name: str, schema: str) -> DataFrame:
        return feeds.read_feed_stream(spark, join_path(feeds_dir, name), schema)

    if table_name not in STREAMING_TABLES:
        raise ValueError(
            f"Unknown table {table_name!r}; choose from {', '.join(STREAMING_TABLES)}"
        )
    if table_name == "lookup_verdicts":
        return maintain_verdicts(
            read_feed("ca_lookups", feeds.LOOKUPS_SCHEMA), folder, every
        )
    wos = read_feed("wos_records", feeds.WOS_RECORDS_SCHEMA)
    if table_name == "wos_lists":
        return maintain_wos_lists(wos, folder, rules, every)
    dimensions = read_feed("dim_records", feeds.DIMENSIONS_RECORDS_SCHEMA)
    return _DUAL_SOURCE_JOBS[table_name](wos, dimensions, folder, rules, every)
