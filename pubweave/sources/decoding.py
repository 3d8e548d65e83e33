"""Decode export file bytes into Arrow batches of string cell values. Runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa

from pubweave.sources.delimited import parse_csv_records
from pubweave.sources.xlsx import MissingSheetError, read_sheet_rows

OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMNS = "missing_columns"
WRONG_FIELD_COUNT = "wrong_field_count"

_LINES_PER_BATCH = 5_000
_LINE = pa.struct(
    [
        ("sheet_name", pa.string()),
        ("header_row", pa.int32()),
        ("position", pa.int32()),
        ("status", pa.string()),
        ("detail", pa.string()),
        ("cells", pa.list_(pa.string())),
    ]
)

Place = tuple[str | None, int]
Line = tuple[int | None, str, str | None, list[str | None] | None]


def decode_batches(
    batches: Iterator[pa.RecordBatch], places: Sequence[Place], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode each file's ``file_bytes`` into decoded lines, repeating its metadata columns."""
    for batch in batches:
        metadata = batch.drop_columns(["file_bytes"])
        file_indices, lines = [], []
        for index, content in enumerate(batch.column("file_bytes")):
            location, file_lines = _find_matching_header(
                content.as_py() or b"", places, headers
            )
            for line in file_lines:
                file_indices.append(index)
                lines.append((*location, *line))
                if len(lines) == _LINES_PER_BATCH:
                    yield _build_record_batch(metadata, file_indices, lines)
                    file_indices, lines = [], []
        if lines:
            yield _build_record_batch(metadata, file_indices, lines)


def decode_file(
    content: bytes, sheet: str | None, header_row: int, headers: Sequence[str]
) -> list[Line]:
    """Decode a workbook (or CSV, if ``sheet`` is None) into a status line followed by records."""
    try:
        return _parse_file(content, sheet, header_row, headers)
    except MissingSheetError as error:
        return [(None, MISSING_SHEET, str(error), None)]
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise too many exception types to list, and one file must not fail the job.
        return [(None, UNREADABLE, f"{type(error).__name__}: {error}", None)]


def _find_matching_header(
    content: bytes, places: Sequence[Place], headers: Sequence[str]
) -> tuple[Place, list[Line]]:
    """Return the first (sheet, row) with all headers, or the closest match, and its lines."""
    candidates = []
    for location in places:
        lines = decode_file(content, *location, headers)
        _, status, detail, _ = lines[0]
        if status in (OK, UNREADABLE):
            return location, lines
        candidates.append(((status == MISSING_SHEET, len(detail)), location, lines))
    return min(candidates, key=lambda candidate: candidate[0])[1:]


def _parse_file(
    content: bytes, sheet: str | None, header_row: int, headers: Sequence[str]
) -> list[Line]:
    is_csv = sheet is None
    header_cells: dict[int, str] = {}
    column_indices: list[int | None] = []
    records: list[Line] = []
    for row_num, cells in (
        parse_csv_records(content) if is_csv else read_sheet_rows(content, sheet)
    ):
        if row_num == header_row:
            header_cells = cells
            first_index = {
                text: column for column, text in sorted(cells.items(), reverse=True)
            }
            column_indices = [first_index.get(header) for header in headers]
        elif row_num < header_row or cells == {0: ""}:
            continue
        elif is_csv and len(cells) != len(header_cells):
            detail = f"{len(cells)} fields instead of {len(header_cells)}"
            records.append((row_num, WRONG_FIELD_COUNT, detail, None))
        else:
            records.append(
                (row_num, OK, None, [cells.get(column) for column in column_indices])
            )
    missing = sorted(set(headers) - set(header_cells.values()))
    if missing:
        return [(None, MISSING_COLUMNS, "; ".join(missing), None)]
    return [(None, OK, None, None), *records]


def _build_record_batch(
    metadata: pa.RecordBatch, file_indices: list[int], lines: list[Line]
) -> pa.RecordBatch:
    columns = [*metadata.take(file_indices).columns, *pa.array(lines, _LINE).flatten()]
    return pa.RecordBatch.from_arrays(
        columns, names=[*metadata.schema.names, *_LINE.names]
    )
