"""Parse a CSV export of unknown encoding into records. Runs on executors."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

# Matches a quoted or unquoted field and its terminator. A lone carriage return is treated as text.
_FIELD_PATTERN = re.compile(
    r'(?:"([^"]*(?:""[^"]*)*)"|(?!")([^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*))(,|\r?\n|\Z)'
)


def decode_text(content: bytes) -> str:
    """Decode using the byte-order mark if present, else UTF-8, falling back to Windows-1252."""
    if content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig")
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("cp1252")


def parse_csv_records(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each record's 1-based number and its fields by index. Raise on malformed quoting."""
    text = decode_text(content)
    record_num, offset, fields = 1, 0, []
    while offset < len(text) or fields:
        match = _FIELD_PATTERN.match(text, offset)
        if match is None:
            raise ValueError(f"broken quoting in record {record_num}")
        quoted, unquoted, terminator = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        offset = match.end()
        if terminator != ",":
            yield record_num, dict(enumerate(fields))
            record_num, fields = record_num + 1, []
