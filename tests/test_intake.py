"""Tests for ingesting export directories and archives with Spark."""

import csv
import html
import io
import json
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from pubweave import Merge
from pubweave.cli import parse_arguments
from pubweave.plans.intake import reading
from pubweave.plans.intake.whole_run import (
    merge_exports,
    merge_with_site_settings,
    merge_workbooks,
)
from pubweave.plans.steps import files
from pubweave.sources.delimited import decode_text
from pubweave.sources.exports import NULL_VALUES
from pubweave.sources.layouts import COMBINED_SCHEMA, DIMENSIONS, WOS
from tests.builders import (
    LOCAL_AUTHORS,
    dim,
    make_dimensions_df,
    make_export_workbook,
    wos,
    make_wos_df,
    write_files,
)
from tests.comparison import read_csv_rows, collect_sorted_rows


def parse_sheet_grid(content, sheet_name):
    """Extract cell text from the XML with regexes, keyed by row number and column letter."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_match = re.search(
        f'name="{sheet_name}"[^>]*r:id="(\\w+)"', parts["xl/workbook.xml"]
    )
    if not rel_match:
        return {}
    target = re.search(
        f'Id="{rel_match[1]}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    grid = {}
    sheet_xml = parts["xl/" + target.split("xl/")[-1]]
    cells = re.findall(r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml)
    for column, row, attributes, body in cells:
        markup = (
            shared_strings[int(re.sub("<.*?>", "", body))]
            if '"s"' in attributes
            else body
        )
        grid.setdefault(int(row), {})[column] = html.unescape(
            re.sub("<.*?>", "", markup)
        )
    return grid


def parse_csv_grid(content):
    try:
        records = list(
            csv.reader(io.StringIO(decode_text(content), newline=""), strict=True)
        )
    except (csv.Error, UnicodeError):
        return {}
    numbered = enumerate(records, 1)
    return {
        n: dict(enumerate(fields))
        for n, fields in numbered
        if len(fields) == len(records[1])
    }


def expected_records(data_dir, table, layout):
    """Return the sorted ``(file_id, position, *fields)`` tuples expected from an archive."""
    records = []
    for file in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        content = file["file_bytes"]
        grid = (
            parse_csv_grid(content)
            if "csv" in table
            else parse_sheet_grid(content, layout.sheets[0])
        )
        headers = grid.get(layout.header_rows[0], {})
        columns = {text: column for column, text in reversed(headers.items())}
        if not set(layout.headers) <= set(columns):
            continue
        for row_number, cells in grid.items():
            values = [
                parse_field_value(cells.get(columns[field.header], ""), field)
                for field in layout.fields
            ]
            if row_number > layout.header_rows[0] and any(
                value is not None for value in values
            ):
                records.append((file["file_id"], row_number, *values))
    return sorted(records)


def parse_field_value(text, field):
    if field.is_year:
        return int(text) if re.fullmatch("[0-9]{1,4}", text) else None
    return None if text in NULL_VALUES else text


@pytest.mark.parametrize(
    "job, table, layout",
    [
        (reading.read_wos_workbooks, "wos_workbooks", WOS),
        (reading.read_dim_workbooks, "dim_workbooks", DIMENSIONS),
        (reading.read_dim_csv_files, "dim_csv_files", DIMENSIONS),
        (files.scan_xlsx_sheet, "wos_workbooks", WOS),
        (files.scan_xlsx_header_offset, "dim_workbooks", DIMENSIONS),
    ],
)
def test_archive_records_match_reference_reader(spark, sample_dir, job, table, layout):
    expected = expected_records(sample_dir, table, layout)
    assert expected and collect_sorted_rows(job(spark, sample_dir)) == expected


def test_concatenated_exports_are_numbered_in_load_order(spark, sample_dir):
    records = expected_records(sample_dir, "wos_workbooks", WOS)
    assert collect_sorted_rows(
        files.scan_export_batches(spark, sample_dir).drop("exported_at")
    ) == [
        (row_number, record[0], *record[2:])
        for row_number, record in enumerate(records, 1)
    ]


def test_validation_accounts_for_every_file_and_row(spark, sample_dir, tmp_path):
    status_rows = reading.validate_workbooks(spark, sample_dir, str(tmp_path)).collect()
    for table, layout in {"wos_workbooks": WOS, "dim_workbooks": DIMENSIONS}.items():
        record_file_ids = [
            record[0] for record in expected_records(sample_dir, table, layout)
        ]
        file_ids = pq.read_table(f"{sample_dir}/{table}.parquet")["file_id"].to_pylist()
        source_rows = (row for row in status_rows if row.database == layout.name)
        counts = {row.file_id: row.data_rows or 0 for row in source_rows}
        assert counts == {
            file_id: record_file_ids.count(file_id) for file_id in file_ids
        }
    for row in status_rows:
        assert (row.data_rows is not None) == (row.status == "ok")
        assert (row.missing_headers is not None) == (row.status == "missing_columns")
    rejected = sorted(
        (row.file_name, row.status) for row in status_rows if row.status != "ok"
    )
    assert rejected and rejected == quarantined(tmp_path)


def test_merging_workbooks_equals_merging_their_records(spark, sample_dir):
    def read_records_with_ids(table, layout):
        records = enumerate(expected_records(sample_dir, table, layout))
        return [
            dict(zip(layout.columns, record[2:]), record_id=n) for n, record in records
        ]

    expected_df = Merge(
        make_wos_df(spark, read_records_with_ids("wos_workbooks", WOS)),
        make_dimensions_df(spark, read_records_with_ids("dim_workbooks", DIMENSIONS)),
    ).combined
    columns = COMBINED_SCHEMA.names[1:]
    assert collect_sorted_rows(
        merge_workbooks(spark, sample_dir), *columns
    ) == collect_sorted_rows(expected_df, *columns)


def test_merge_exports_end_to_end(spark, tmp_path):
    input_files = {
        "wos/saved (10).xlsx": make_export_workbook(
            [wos(0, "Shared", "10.1/late")], WOS
        ),
        "wos/saved (2).XLSX": make_export_workbook(
            [wos(0, "N/A"), wos(0, "Shared", "10.1/A")], WOS
        ),
        "wos/saved.xlsx": make_export_workbook(
            [wos(0, "Local", reprint_addresses="Oskmere, TV")], WOS
        ),
        "wos/unfinished.xlsx": b"PK, made up to look like a download that stopped",
        "wos/notes.txt": b"no export",
        "dim/found.xlsx": make_export_workbook(
            [
                dim(0, "Known", "10.1/a"),
                dim(0, "New", authors_affiliations=LOCAL_AUTHORS),
            ],
            DIMENSIONS,
        ),
    }
    write_files(tmp_path, input_files)

    output_dir = tmp_path / "out"
    combined_df = merge_exports(
        spark, str(tmp_path / "wos"), str(tmp_path / "dim"), str(output_dir)
    )
    columns = ("database", "file_id", "sheet_row", "article_title", "institution_ca")
    assert collect_sorted_rows(combined_df, *columns) == [
        ("Dimensions", 1, 4, "New", True),
        ("WoS", 1, 2, "Local", True),
        ("WoS", 2, 2, None, False),
        ("WoS", 2, 3, "Shared", False),
    ]
    row_counts = [
        len(read_csv_rows(output_dir / name))
        for name in ("wos_matched", "wos_unmatched", "combined")
    ]
    assert row_counts == [1, 2, 4]
    assert [
        list(map(int, row.values())) for row in read_csv_rows(output_dir / "report")
    ] == [[1, 2, 1, 1, 4, 1, 0, 0]]
    assert quarantined(output_dir) == [
        ("notes.txt", "skipped"),
        ("unfinished.xlsx", "unreadable"),
    ]


def quarantined(output_dir):
    return sorted(
        (row["file_name"], row["status"])
        for row in read_csv_rows(output_dir / "quarantine")
    )


@pytest.mark.parametrize("kind", ["xlsx", "csv"])
def test_every_input_file_is_read_or_quarantined(spark, tmp_path, kind):
    csv_content = f"About\n{','.join(DIMENSIONS.headers)}\n,Title{',' * 9}\n".encode()
    content = (
        csv_content
        if kind == "csv"
        else make_export_workbook([dim(0, "Title")], DIMENSIONS)
    )
    skipped_files = [
        f".~a.{kind}",
        f"_b.{kind}",
        f"_old/d.{kind}",
        f"empty.{kind}",
        "savedrecs.xls",
    ]
    input_files = dict.fromkeys(
        [f"a.{kind}", f"2021/late [1]/c 5%.{kind}", *skipped_files], content
    )
    write_files(tmp_path / "in box", input_files | {f"empty.{kind}": b""})

    records_df = reading.read_exports(
        spark, f"{tmp_path}/in box/", DIMENSIONS, kind, str(tmp_path)
    )
    assert collect_sorted_rows(records_df, "file_id", "title") == [
        (1, "Title"),
        (2, "Title"),
    ]
    assert quarantined(tmp_path) == [(name, "skipped") for name in skipped_files]
    assert len({row["detail"] for row in read_csv_rows(tmp_path / "quarantine")}) == 3


def test_cli_accepts_multiple_sheets_header_rows_and_affiliations(spark, tmp_path):
    authors = "Ng, A (Lorbelis College); Ott, B (Lorbelis Field Station)"
    input_files = {
        "wos/a.xlsx": make_export_workbook(
            [wos(0, "Kept", document_type="Review")], WOS.placed(["Export"], [3])
        ),
        "wos/b.xlsx": make_export_workbook([wos(0, "Usual")], WOS),
        "wos/c.xlsx": make_export_workbook(
            [wos(0, "Too low")], WOS.placed(["Export"], [4])
        ),
        "dim/d.xlsx": make_export_workbook(
            [dim(0, "Both", authors_affiliations=authors)], DIMENSIONS
        ),
        "rules.json": b'{"institution": {"affiliation": ["Lorbelis College", "Field Station"]}}',
    }
    write_files(tmp_path, input_files)
    options = parse_arguments(
        f"merge --wos {tmp_path}/wos --wos-sheets savedrecs Export --wos-header-rows 1 3 "
        f"--dimensions {tmp_path}/dim --rules {tmp_path}/rules.json --rows-per-file 1 "
        f"--output {tmp_path}/out".split()
    )
    options.action(spark, options)
    combined_rows = read_csv_rows(tmp_path / "out/combined")
    assert [(row["article_title"], row["institution_ca"]) for row in combined_rows] == [
        ("Kept", "false"),
        ("Usual", "false"),
        ("Both", "true"),
    ]
    assert quarantined(tmp_path / "out") == [("c.xlsx", "missing_columns")]


def test_site_settings_only_add_files_and_local_authors(spark, sample_dir):
    columns = ("database", "file_id", "sheet_row", "institution_ca")
    default_flags = {
        row[:3]: row[3]
        for row in collect_sorted_rows(merge_workbooks(spark, sample_dir), *columns)
    }
    site_df = merge_with_site_settings(
        spark, sample_dir, wos_layout=WOS, dimensions_layout=DIMENSIONS
    )
    site_flags = {row[:3]: row[3] for row in collect_sorted_rows(site_df, *columns)}
    assert site_flags.keys() == default_flags.keys()
    assert {
        (default_flags[k], site_flags[k])
        for k in default_flags
        if default_flags[k] != site_flags[k]
    } <= {(None, True)}
    assert set(collect_sorted_rows(site_df, "sheet_name", "header_row")) == {
        ("savedrecs", 1),
        ("Sheet1", 2),
    }


def test_cli_merges_csv_only_input_with_custom_rules(spark, tmp_path, capsys):
    (tmp_path / "wos").mkdir()
    (tmp_path / "dim").mkdir()
    record = dim(0, "Zürich", authors_affiliations="Ng, A (Lorbelis College)")
    with (tmp_path / "dim/found.csv").open("w", encoding="cp1252", newline="") as file:
        values = map(record.get, DIMENSIONS.columns)
        csv.writer(file).writerows([["About"], DIMENSIONS.headers, values])
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"institution": {"affiliation": "Lorbelis College"}})
    )

    options = parse_arguments(
        f"merge --wos {tmp_path}/wos --dimensions {tmp_path}/dim --dimensions-format csv "
        f"--rules {rules_path} --output {tmp_path}/out".split()
    )
    options.action(spark, options)
    [paper] = read_csv_rows(tmp_path / "out/combined")
    assert (paper["article_title"], paper["institution_ca"]) == ("Zürich", "true")
    assert re.search(r"inferred +1\n", capsys.readouterr().out)
