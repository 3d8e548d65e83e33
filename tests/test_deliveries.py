"""Tests for the contents of CSV outputs, as seen by a non-Spark reader."""

import codecs

import pytest

from pubweave import Merge
from pubweave.plans.merge.deliveries import deliver_combined, write_wos_outputs
from pubweave.plans.merge.jobs import deliver_in_load_order
from pubweave.plans.reports.extracts import EXTRACTS, read_extracts, write_extracts
from pubweave.sources.layouts import COMBINED_SCHEMA
from tests.builders import dim, wos, make_wos_df, write_tables
from tests.comparison import read_csv_rows, collect_sorted_rows
from tests.traffic import generate_incompressible_text, shuffles

# Synthetic titles covering CSV edge cases.
TITLES = [
    'a, "b"',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    'b\\"slash\\',
    "#é𝒜",
    "null",
]


def make_merge(spark, rows):
    return Merge(make_wos_df(spark, rows), None)


def test_combined_csv_files_have_bom_and_preserve_text(spark, tmp_path, many_tasks):
    combined_df = make_merge(
        spark, [wos(n, title) for n, title in enumerate(TITLES)]
    ).combined
    deliver_combined(combined_df, str(tmp_path))

    files = list((tmp_path / "combined").glob("*.csv"))
    assert len(files) > 1
    assert all(
        file.read_bytes().startswith(codecs.BOM_UTF8 + b"authors,") for file in files
    )
    rows = read_csv_rows(tmp_path / "combined")
    assert list(rows[0]) == COMBINED_SCHEMA.names[1:]
    assert sorted(row["article_title"] for row in rows) == sorted(TITLES)


def test_rerun_overwrites_outputs_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    initial_records = [wos(1, "Local", reprint_addresses="Oskmere, TV"), wos(2, "Far")]
    write_wos_outputs(make_merge(spark, initial_records).prepared_wos, str(tmp_path))
    [matched] = read_csv_rows(tmp_path / "wos_matched")
    assert len(matched) == 19
    assert (matched["article_title"], matched["institution_ca"]) == ("Local", "true")

    write_wos_outputs(make_merge(spark, [wos(3, "Later")]).prepared_wos, str(tmp_path))
    assert read_csv_rows(tmp_path / "wos_matched") == []
    assert [
        row["article_title"] for row in read_csv_rows(tmp_path / "wos_unmatched")
    ] == ["Later"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("taken", ["combined", "combined.parquet"])
def test_does_not_overwrite_directory_not_created_by_a_job(spark, tmp_path, taken):
    (tmp_path / taken).mkdir()
    (tmp_path / taken / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match=taken):
        deliver_combined(make_wos_df(spark, [wos(1, "Title")]), str(tmp_path))
    assert (tmp_path / taken / "notes.txt").read_text() == "mine"


def test_extracts_handle_any_publisher_name_and_overwrite_per_partition(
    spark, tmp_path
):
    publishers = [
        "A/B & C.",
        "A B C.",
        "..",
        "007",
        "ÉDITIONS 出版",
        "X" * 400,
        "A=B%20",
        None,
    ]
    records = [
        wos(n, TITLES[n], publisher=publisher) for n, publisher in enumerate(publishers)
    ]
    write_extracts(make_merge(spark, records).combined, str(tmp_path))
    expected = {name or "UNKNOWN": title for name, title in zip(publishers, TITLES)}
    stored = dict(
        collect_sorted_rows(
            read_extracts(spark, str(tmp_path)), "publisher_key", "article_title"
        )
    )
    assert stored == expected

    files_before = set((tmp_path / EXTRACTS).glob("*/*.csv"))
    assert len({file.parent for file in files_before}) == len(publishers)
    updated_records = [
        wos(1, "Revised", publisher="007"),
        wos(2, "Ignored", publisher=".."),
    ]
    write_extracts(
        make_merge(spark, updated_records).combined,
        str(tmp_path),
        publisher_keys=["007"],
    )
    stored = dict(
        collect_sorted_rows(
            read_extracts(spark, str(tmp_path)), "publisher_key", "article_title"
        )
    )
    assert stored == expected | {"007": "Revised"}
    assert len(files_before - set((tmp_path / EXTRACTS).glob("*/*.csv"))) == 1


def test_non_duplicate_records_are_shuffled_only_twice(spark, tmp_path):
    num_records, payload_size = 200, 10_000
    wos_records = [
        wos(n, f"W{n}", wos_id=generate_incompressible_text(n, payload_size))
        for n in range(num_records)
    ]
    dim_records = [
        dim(
            n,
            f"D{n}",
            dimensions_url=generate_incompressible_text(-n - 1, payload_size),
        )
        for n in range(num_records)
    ]
    data_dir = write_tables(
        tmp_path,
        [wos(num_records, "W0"), *wos_records],
        [dim(num_records, "w-1"), *dim_records],
    )
    with shuffles(spark) as shuffle_metrics:
        output_df = deliver_in_load_order(spark, data_dir, rows_per_file=30)
        rows = collect_sorted_rows(
            output_df, "list_name", "list_position", "wos_id", "dimensions_url"
        )
    unmatched = [(record["wos_id"], None) for record in wos_records]
    combined = unmatched + [(None, record["dimensions_url"]) for record in dim_records]
    expected = {"combined": combined, "unmatched": unmatched}
    assert rows == [
        (name, position, *ids)
        for name in expected
        for position, ids in enumerate(expected[name], 1)
    ]
    assert shuffle_metrics.bytes < 2.3 * 2 * num_records * payload_size
