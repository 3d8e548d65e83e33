"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using float values only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, None if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in ``folder`` using the standard library parser."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def query_tables(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    assert_tables_equal(df.toArrow(), query_tables(folder, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
