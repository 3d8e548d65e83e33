"""Builders for small test tables and export files. All names, addresses and DOIs are fictional."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout

HOME = "Tarvenna State University"
LOCAL_AUTHORS = f"Ng, A ({HOME}); Ott, B ({HOME})"
EXTERNAL_AUTHORS = "Poe, C (Other University)"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after 2023-01-01."""
    return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def wos(record_id: int, title: str | None, doi: str | None = None, **fields) -> dict:
    """Build a WoS article record."""
    defaults = {
        "export_id": 1,
        "exported_at": timestamp_at_day(0),
        "document_type": "Article",
    }
    return {
        **defaults,
        "record_id": record_id,
        "article_title": title,
        "doi": doi,
        **fields,
    }


def dim(record_id: int, title: str | None, doi: str | None = None, **fields) -> dict:
    """Build a Dimensions article record."""
    defaults = {
        "export_id": 1,
        "exported_at": timestamp_at_day(0),
        "publication_type": "Article",
    }
    return {**defaults, "record_id": record_id, "title": title, "doi": doi, **fields}


def make_records_table(rows: Iterable[dict], layout: ExportLayout) -> pa.Table:
    """Build an Arrow table of one source's records, filling missing fields with null."""
    provenance_fields = [
        ("record_id", pa.int64()),
        ("export_id", pa.int64()),
        ("exported_at", pa.timestamp("us", "UTC")),
    ]
    schema = pa.schema([*provenance_fields, *to_arrow_schema(layout.schema)])
    return pa.Table.from_pylist(list(rows), schema)


def make_wos_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_records_table(rows, WOS))


def make_dimensions_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_records_table(rows, DIMENSIONS))


def make_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark SQL DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def write_tables(
    folder: Path,
    wos_rows: Iterable[dict] = (),
    dim_rows: Iterable[dict] = (),
    **extra_tables: pa.Table,
) -> str:
    """Write both sources' records and any extra tables to ``folder`` as job input."""
    source_tables = {
        "wos_records": make_records_table(wos_rows, WOS),
        "dim_records": make_records_table(dim_rows, DIMENSIONS),
    }
    for name, table in (source_tables | extra_tables).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def make_export_workbook(rows: Iterable[dict], layout: ExportLayout) -> bytes:
    """Build an XLSX export of the records, with an extra column and an unrelated first sheet."""
    banner_rows = [["About the data"]] * (layout.header_rows[0] - 1)
    data_rows = [[7, *(row.get(column) for column in layout.columns)] for row in rows]
    grid = [*banner_rows, ["Times Cited", *layout.headers], *data_rows]
    return make_workbook(
        {"Notes": make_sheet_xml([["DOI"]]), layout.sheets[0]: make_sheet_xml(grid)}
    )


def make_sheet_xml(grid: Sequence[Sequence[object]]) -> str:
    """Render a grid as ``row`` XML elements, omitting ``None`` cells."""

    def make_cell_xml(cell_ref: str, value: object) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            make_cell_xml(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        + "</row>"
        for row_number, row in enumerate(grid, 1)
    )


def make_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's ``row`` elements and shared-string ``si`` elements."""
    targets = {
        f"rId{n}": ("worksheet", f"worksheets/s{n}.xml") for n in range(len(sheets))
    }
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="rId{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "[Content_Types].xml": "<Types/>",
        "_rels/.rels": _make_relationships_xml(
            {"rId0": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            {**targets, "s": ("sharedStrings", "/xl/texts.xml")}
        ),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for (_, target), rows in zip(targets.values(), sheets.values()):
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/{target}"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def _make_relationships_xml(targets: dict[str, tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
