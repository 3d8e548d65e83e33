"""Read folders of incoming Parquet files as streams with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubweave.sources.export_files import MAX_FILE_AGE
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout


def _build_records_schema(layout: ExportLayout) -> str:
    fields = (
        f"{field.column} {field.data_type.simpleString()}" for field in layout.fields
    )
    return ", ".join(
        ["record_id bigint, export_id bigint, exported_at timestamp", *fields]
    )


WOS_RECORDS_SCHEMA = _build_records_schema(WOS)
DIMENSIONS_RECORDS_SCHEMA = _build_records_schema(DIMENSIONS)
EXPORT_FILES_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp, file_bytes binary"
)
LOOKUPS_SCHEMA = (
    "lookup_id bigint, looked_up_at timestamp, doi string, reviewer string, "
    "ca_name string, ca_affiliation string, is_local boolean"
)


def read_feed_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream rows from Parquet files that land in ``folder``. Pass one of this module's schemas."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)
