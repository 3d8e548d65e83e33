"""Read XLSX worksheet cells as strings using only the standard library. Runs on executors."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from functools import reduce
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.parsers import expat
from zipfile import ZipFile

_MAX_ROWS = 1_048_576

# Matches the XLSX escape for a control character, or for an underscore that could start an escape.
_ESCAPE_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class MissingSheetError(Exception):
    """Raised when a valid workbook has no sheet with the requested name."""


def read_sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's number and its values by column index. Raise on a corrupt file."""
    with ZipFile(io.BytesIO(content)) as package:
        workbook = dict(_read_relationships(package, "").values())["officeDocument"]
        relationships = _read_relationships(package, workbook)
        sheets = {
            entry.get("name"): relationships[_get_relationship_id(entry)][1]
            for entry in fromstring(package.read(workbook)).iterfind(
                "{*}sheets/{*}sheet"
            )
        }
        strings_part = dict(relationships.values()).get("sharedStrings")
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(package, strings_part, "si")
        ]
        for other_part in {"[Content_Types].xml", *sheets.values()} - {
            sheets.get(sheet)
        }:
            expat.ParserCreate().ParseFile(package.open(other_part))
        if sheet not in sheets:
            raise MissingSheetError(f"no sheet {sheet!r} among {sorted(sheets)}")
        row_num = 0
        for row in _iter_elements(package, sheets[sheet], "row"):
            prev_row_num, row_num = row_num, int(row.get("r", row_num + 1))
            if not prev_row_num < row_num <= _MAX_ROWS:
                raise ValueError(f"row {row_num} can't follow row {prev_row_num}")
            yield row_num, _parse_row(row, shared_strings)


def _read_relationships(package: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its target's ``(type, path)``."""
    folder, name = posixpath.split(part)
    relationships = fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _get_relationship_id(entry: Element) -> str:
    return {name.rpartition("}")[2]: value for name, value in entry.items()}["id"]


def _iter_elements(package: ZipFile, part: str | None, tag: str) -> Iterator[Element]:
    """Stream elements with the given tag to avoid holding a large sheet's full tree in memory."""
    if part is None:
        return
    suffix = "}" + tag
    for _, element in iterparse(package.open(part)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _parse_row(row: Element, shared_strings: list[str]) -> dict[int, str]:
    values = {}
    column = -1
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        column = _parse_column_index(letters) if letters else column + 1
        for child in cell:
            if child.tag.endswith("}is"):
                values[column] = _parse_rich_text(child)
            elif child.tag.endswith("}v") and child.text:
                values[column] = (
                    shared_strings[int(child.text)]
                    if cell.get("t") == "s"
                    else child.text
                )
    return values


def _parse_column_index(letters: str) -> int:
    return (
        reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
        - 1
    )


def _parse_rich_text(item: Element) -> str:
    """Return plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
