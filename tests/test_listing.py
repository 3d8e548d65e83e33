"""Tests for recursive folder listing via Spark tasks or Hadoop, without collecting paths in Python."""

import os

import pytest

from pubweave.sources.listing import list_folder
from tests.builders import write_files
from tests.comparison import collect_sorted_rows

FILE_NAMES = [
    ".hidden",
    "_old/a.xlsx",
    "a/b/c/d/é 5%.xlsx",
    "a/empty",
    "late [1]/x.csv",
    "sums.crc",
]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    write_files(folder, dict.fromkeys([*FILE_NAMES, "a/.empty.crc"], b""))
    (folder / "a" / "unused").mkdir()
    return folder


@pytest.mark.parametrize("store", ["mounted", "behind Hadoop"])
def test_all_files_and_empty_folders_are_listed(spark, inbox, store):
    location = str(inbox)
    if store == "behind Hadoop":
        mount_key = "fs.viewfs.mounttable.listing.link./in"
        spark._jsc.hadoopConfiguration().set(mount_key, inbox.parent.as_uri())
        location = "viewfs://listing/in/in box"
    assert collect_sorted_rows(list_folder(spark, location)) == [
        (n,) for n in sorted([*FILE_NAMES, "a/unused"])
    ]
    assert collect_sorted_rows(list_folder(spark, f"{location}/absent")) == []


def test_large_mounted_folder_is_listed_on_executors(spark, tmp_path, monkeypatch):
    names = [f"{n % 9}/{n}.xlsx" if n % 5 == 0 else f"{n}.xlsx" for n in range(14_000)]
    write_files(tmp_path, dict.fromkeys(names, b""))
    with monkeypatch.context() as patch:
        patch.delattr(os, "scandir")
        patch.delattr("pubweave.workspace._joined_paths")
        listing_df = list_folder(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df) == [(name,) for name in sorted(names)]
