"""Read and write named Parquet tables in a folder, and validate required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.workspace import join_path, claim_output_path


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing every missing column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column isn't read as nulls."""
    return spark.read.parquet(get_table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the named table, overwriting any previous run's output, and read it back."""
    path = claim_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)
