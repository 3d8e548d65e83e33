"""Completeness and validity checks for source fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi, doi_fault, issn_fault
from pubweave.operators.records import select_required_columns
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout
from pubweave.sources.tables import read_table

_IDENTIFIER_CHECKS = {"doi": doi_fault, "issn": issn_fault, "eissn": issn_fault}
_DIGEST_BYTES = 32


def profile_fields(records: DataFrame, layout: ExportLayout) -> DataFrame:
    """Compute ``records``, ``missing``, ``distinct_values`` and ``max_length`` per required column.

    Null, empty and all-space values count as missing. Distinct counts are exact and take one scan;
    long values are shuffled as SHA-256 digests. Empty input still yields one row per column.
    """
    string_records = select_required_columns(records, layout, carry=()).select(
        *(F.col(name).cast("string") for name in layout.columns)
    )
    value_key = (
        F.when(F.trim("value") == "", None)
        .when(F.octet_length("value") > _DIGEST_BYTES, F.unhex(F.sha2("value", 256)))
        .otherwise(F.col("value").cast("binary"))
    )
    value_counts = (
        string_records.unpivot([], layout.columns, "column_name", "value")
        .groupBy("column_name", value_key.alias("identity"))
        .agg(F.count("*").alias("rows"), F.max(F.length("value")).alias("length"))
    )
    placeholder_rows = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(layout.columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    is_missing = F.col("identity").isNull()
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(F.lit(layout.name).alias("database"), "column_name")
        .agg(
            F.sum("rows").alias("records"),
            F.sum(F.when(is_missing, F.col("rows"))).alias("missing"),
            F.count("identity").alias("distinct_values"),
            F.max(F.when(~is_missing, F.col("length"))).alias("max_length"),
        )
    )


def validate_identifiers(records: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return one row per invalid DOI or ISSN, with a ``repaired`` value for ``wrapped`` DOIs."""
    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            check(name).alias("fault"),
            F.col(name).alias("raw_value"),
        )
        for name, check in _IDENTIFIER_CHECKS.items()
        if name in layout.columns
    ]
    return (
        select_required_columns(records, layout)
        .select(
            F.lit(layout.name).alias("database"),
            "record_id",
            F.inline(F.array(*check_results)),
        )
        .filter(F.col("fault").isNotNull())
        .withColumn(
            "repaired", F.when(F.col("fault") == "wrapped", bare_doi("raw_value"))
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the required fields in each source."""
    wos = profile_fields(read_table(spark, data_dir, "wos_records"), WOS)
    return wos.unionByName(
        profile_fields(read_table(spark, data_dir, "dim_records"), DIMENSIONS)
    )


def identifier_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the DOIs and ISSNs used for matching."""
    wos = validate_identifiers(read_table(spark, data_dir, "wos_records"), WOS)
    dimensions = validate_identifiers(
        read_table(spark, data_dir, "dim_records"), DIMENSIONS
    )
    return wos.unionByName(dimensions)
