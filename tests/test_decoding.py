"""Tests for decoding individual files. Invalid test files are corrupted on purpose."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubweave.sources.decoding import decode_file
from pubweave.sources.delimited import parse_csv_records
from pubweave.sources.xlsx import read_sheet_rows
from tests.builders import make_sheet_xml, make_workbook

HEADERS = ["b", "A"]
VALID_WORKBOOK = make_workbook({"data": make_sheet_xml([["A", "b"], ["1", "2"]])})


def test_reads_all_cell_types():
    shared_strings = (
        '<si><t xml:space="preserve"> plain </t></si>'
        "<si><r><rPr><i/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>a_x000D_\nb _x005F_x000D_</t></si>"
    )
    rows = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c r="AA3" t="s"><v>2</v></c></row>'
        '<row><c><v>2019</v></c><c t="e"><v>#DIV/0!</v></c><c/><c t="str"><f>A1</f><v>x</v></c>'
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>'
    )
    assert list(
        read_sheet_rows(make_workbook({"data": rows}, shared_strings), "data")
    ) == [
        (3, {1: " plain ", 2: "rich", 26: "a\r\nb _x000D_"}),
        (4, {0: "2019", 1: "#DIV/0!", 3: "x", 4: "inline"}),
    ]


def test_duplicate_header_uses_leftmost_column():
    content = make_workbook(
        {"data": make_sheet_xml([["banner"], ["A", "x", "b", "A"], [1, 2, 3, 4]])}
    )
    assert decode_file(content, "data", 2, HEADERS)[1:] == [(3, "ok", None, ["3", "1"])]


@pytest.mark.parametrize(
    "content, status",
    [
        pytest.param(VALID_WORKBOOK, "ok", id="sound"),
        pytest.param(b"", "unreadable", id="empty"),
        pytest.param(b"<html>Sign in</html>", "unreadable", id="web page"),
        pytest.param(
            VALID_WORKBOOK[: len(VALID_WORKBOOK) // 2], "unreadable", id="cut short"
        ),
        pytest.param(
            make_workbook({"data": make_sheet_xml([["A"]]) + "<row>"}),
            "unreadable",
            id="bad XML",
        ),
        pytest.param(
            make_workbook({"other": "<row>"}), "unreadable", id="bad other sheet"
        ),
        pytest.param(
            make_workbook({"data": '<row r="2"/><row r="1"/>'}),
            "unreadable",
            id="disorder",
        ),
        pytest.param(
            make_workbook({"Data": ""}), "missing_sheet", id="sheet in other case"
        ),
        pytest.param(make_workbook({"data": ""}), "missing_columns", id="empty sheet"),
    ],
)
def test_reports_workbook_status(content, status):
    status_row, *records = decode_file(content, "data", 1, HEADERS)
    assert status_row[1] == status
    assert bool(records) == (status == "ok")


def test_missing_headers_are_listed_in_code_point_order():
    content = make_workbook({"data": make_sheet_xml([["a", "b "], ["A", "b"]])})
    assert decode_file(content, "data", 1, HEADERS) == [
        (None, "missing_columns", "A; b", None)
    ]


@settings(deadline=None, database=None)
@given(st.integers(0, len(VALID_WORKBOOK) - 1), st.binary(min_size=1, max_size=8))
def test_corrupt_workbook_does_not_raise(offset, noise):
    corrupted = VALID_WORKBOOK[:offset] + noise + VALID_WORKBOOK[offset + len(noise) :]
    assert decode_file(corrupted, "data", 1, HEADERS)[0][0] is None


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "cp1252"])
def test_decodes_csv_in_supported_encodings(encoding):
    text = 'banner\r\nA,b\r\n"Müller, ""€""\r\nend",c:\\\n\nonly one\n1\r2,'
    assert decode_file(text.encode(encoding), None, 2, HEADERS)[1:] == [
        (3, "ok", None, ["c:\\", 'Müller, "€"\r\nend']),
        (5, "wrong_field_count", "1 fields instead of 2", None),
        (6, "ok", None, ["", "1\r2"]),
    ]


@pytest.mark.parametrize(
    "tail", [b'"never closed,x', b'"closed"early,x', b"\x81\xff,x"]
)
def test_csv_with_invalid_quotes_or_bytes_returns_no_records(tail):
    [status_row] = decode_file(b"banner\nA,b\n1,2\n" + tail, None, 2, HEADERS)
    assert status_row[1] == "unreadable"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a é,"\\\r\n', max_size=6), min_size=1, max_size=4), max_size=5
    )
)
def test_csv_round_trip(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = [
        list(fields.values())
        for _, fields in parse_csv_records(buffer.getvalue().encode())
    ]
    assert parsed == records
