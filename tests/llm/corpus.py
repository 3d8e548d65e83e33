"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, make_df

LONG_TEXT = " ".join(f"Word{n * n % 5003}" for n in range(40_000))

# Edge cases every operator must handle: null or blank text, a single word, unusual whitespace and
# scripts, a very long text, a null ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "ÉTÉ\u00a0été 東京 \U0001f600\x00x"),
    (9006, LONG_TEXT),
    (None, "a row without an id"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    accepted bands block bucket candidates class component_id contaminated count counts curve_index
    depth digest failures familiarity features fingerprint following hash held_out hit_words host
    ids item_ids kept kind lang_pred lang_score leader lines lot m n n_hit n_tokens n_words node
    parent part path position quality_score rank redacted root round_trip row rows rule score seq
    shard size slot spans step terms tfs thread training token_ids trust value verdict votes words
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of ``(doc_id, text[, lang])`` plus conflicting columns."""
    df = make_df(spark, rows, "doc_id long, text string, lang string")
    return add_conflicting_columns(df.repartition(partitions, "doc_id"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def write_input_table(
    folder: Path, table_name: str, rows: Iterable[tuple], schema_ddl: str
) -> str:
    """Write rows as a Parquet input table for a job and return the input directory."""
    pq.write_table(make_arrow_table(rows, schema_ddl), folder / f"{table_name}.parquet")
    return str(folder)
