"""CSV extracts of the publication list, partitioned by publisher."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pubweave.functions.status import RECORD_KEY
from pubweave.functions.text import label_key
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.csv_output import csv_writer, read_csv
from pubweave.sources.layouts import COMBINED_SCHEMA
from pubweave.workspace import resolve_output_dir

EXTRACTS = "publisher_extracts"

EXTRACT_SCHEMA = StructType(
    [
        StructField("publisher_key", StringType()),
        *COMBINED_SCHEMA,
        StructField("folder", StringType()),
    ]
)


def folder_name(publisher_key: Column | str) -> Column:
    """Build a filesystem-safe slug with a hash suffix so similar publisher names don't collide."""
    slug = F.regexp_replace(F.lower(publisher_key), "[^a-z0-9]+", "-")
    digest = F.sha2(publisher_key, 256)
    return F.concat_ws("-", F.substring(slug, 1, 60), F.substring(digest, 1, 12))


def write_extracts(
    combined: DataFrame, output_dir: str, publisher_keys: Sequence[str] | None = None
) -> None:
    """Write all publisher partitions, or overwrite only those for ``publisher_keys``.

    Rows are rebalanced by ``folder``: a small partition is written as one file, and a large one
    is split across tasks and files according to its size.
    """
    df = combined.withColumn("publisher_key", label_key("publisher"))
    if publisher_keys is not None:
        df = df.filter(F.col("publisher_key").isin(list(publisher_keys)))
    df = df.withColumn("folder", folder_name("publisher_key")).select(
        *EXTRACT_SCHEMA.names
    )
    overwrite_mode = "static" if publisher_keys is None else "dynamic"
    writer = csv_writer(df.hint("rebalance", "folder"), output_dir, EXTRACTS)
    writer.option("partitionOverwriteMode", overwrite_mode).partitionBy("folder").save()


def read_extracts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the publisher extracts. Filtering on ``folder`` enables partition pruning."""
    return read_csv(spark, output_dir, EXTRACTS, EXTRACT_SCHEMA)


def publisher_extracts(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the publication list as CSV partitioned by publisher and read it back."""
    output_dir = resolve_output_dir(spark, output_dir)
    write_extracts(Merge.from_tables(spark, data_dir, rules).combined, output_dir)
    return read_extracts(spark, output_dir).select(
        "publisher_key",
        *RECORD_KEY,
        "doi",
        "article_title",
        "source_title",
        "publication_year",
        "addresses",
        "institution_ca",
        "suspicious",
    )
