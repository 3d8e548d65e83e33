"""Tests that streaming jobs match batch results for any arrival order and after crash recovery."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from pubweave.cli import parse_arguments
from pubweave.plans.upkeep.store import PublicationStore
from pubweave.sources.layouts import DIMENSIONS, WOS
from pubweave.streaming import feeds
from pubweave.streaming.intake import (
    merge_raw_records,
    raw_records,
    read_rejected_workbooks,
)
from pubweave.streaming.lists import maintain_publications, maintain_wos_lists
from pubweave.streaming.monitors import monitor_arrival_lag, monitor_daily_intake
from pubweave.streaming.verdicts import maintain_verdicts
from tests.brute_force import generate_colliding_records, expected_publication_keys
from tests.builders import (
    make_arrow_table,
    timestamp_at_day,
    dim,
    make_export_workbook,
    make_records_table,
    wos,
    write_files,
)
from tests.comparison import collect_sorted_rows
from tests.test_intake import quarantined


class StreamingTestEnv:
    """Landing directories and a job directory for streaming tests."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")
        for name in ("wos", "dim", "lookups"):
            (root / name).mkdir()

    def deliver(self, wos_rows=(), dim_rows=()):
        self.land("wos", make_records_table(wos_rows, WOS))
        self.land("dim", make_records_table(dim_rows, DIMENSIONS))

    def land(self, feed, table):
        folder = self.root / feed
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")

    def feed(self, name, schema):
        return feeds.read_feed_stream(
            self.spark, str(self.root / name), schema, files_per_batch=1
        )

    def records(self):
        return self.feed("wos", feeds.WOS_RECORDS_SCHEMA), self.feed(
            "dim", feeds.DIMENSIONS_RECORDS_SCHEMA
        )

    def crash(self):
        """Simulate a crash after the last batch is written but before its checkpoint commit."""
        for commits_dir in (self.root / "job/checkpoints").glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in [
                commits_dir / str(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                file.unlink()


@pytest.fixture
def site(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return StreamingTestEnv(spark, tmp_path)


def test_late_record_moves_title_from_matched_to_unmatched(site):
    def run_stream():
        result_df = maintain_wos_lists(site.records()[0], site.folder).wait()
        return collect_sorted_rows(result_df, "record_id", "list_name")

    site.deliver([wos(5, "Title", reprint_addresses="Oskmere, TV"), wos(6, None)])
    assert run_stream() == [(5, "matched"), (6, "unmatched")]
    site.crash()
    site.deliver(
        [wos(1, "Title", document_type="Letter"), wos(2, "Title"), wos(7, None)]
    )
    assert run_stream() == [(2, "unmatched"), (6, "unmatched"), (7, "unmatched")]


def test_batches_are_merged_with_adaptive_execution_enabled(site, monkeypatch):
    def capture_aqe_setting(store, load_no, eligible_df):
        aqe_settings.append(
            eligible_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    aqe_settings = []
    monkeypatch.setattr(PublicationStore, "apply_eligible", capture_aqe_setting)
    site.deliver([wos(1, "a")])
    maintain_publications(*site.records(), site.folder).wait()
    assert aqe_settings == ["true"]


def test_streamed_publications_match_batch_merge(site):
    def run_stream():
        result_df = maintain_publications(*site.records(), site.folder).wait()
        return collect_sorted_rows(result_df, "database", "record_id")

    wos_rows, dim_rows = generate_colliding_records(seed=4, size=240)
    site.deliver(wos_rows[:40], dim_rows[:160])
    site.deliver(wos_rows[40:80], dim_rows[160:200])
    assert run_stream() == expected_publication_keys(wos_rows[:80], dim_rows[:200])
    site.crash()
    site.deliver(wos_rows[70:], dim_rows[190:])
    assert run_stream() == expected_publication_keys(wos_rows, dim_rows)


def test_late_records_update_counts_for_their_event_date(site):
    def run_stream():
        return collect_sorted_rows(
            monitor_daily_intake(*site.records(), site.folder).wait()
        )

    site.deliver(
        [wos(1, "a", exported_at=timestamp_at_day(0.99))],
        [dim(1, "a", "x", exported_at=timestamp_at_day(300))],
    )
    run_stream()
    site.crash()
    site.deliver(
        [wos(2, "b", "10.1/b", reprint_addresses="x"), wos(3, "c", document_type=None)]
    )
    assert run_stream() == [
        ("Dimensions", date(2023, 10, 28), 1, 1, 0, 1),
        ("WoS", date(2023, 1, 1), 3, 2, 1, 1),
    ]


def test_feeds_match_on_doi_regardless_of_arrival_lag(site):
    def run_stream():
        result_df = monitor_arrival_lag(*site.records(), site.folder).wait()
        return collect_sorted_rows(result_df, "doi", "status", "lag_seconds")

    early_timestamp = timestamp_at_day(1.5 / 86_400)
    site.deliver(
        [wos(1, "", "A", exported_at=timestamp_at_day(300))],
        [dim(1, "", "b", exported_at=early_timestamp)],
    )
    assert run_stream() == [("a", "wos_only", None), ("b", "dimensions_only", None)]
    site.crash()
    late_rows = [
        wos(2, "", "a", exported_at=timestamp_at_day(200)),
        wos(3, "", "B"),
        wos(4, ""),
    ]
    site.deliver(late_rows, [dim(2, "", "a")])
    assert run_stream() == [("a", "both", 200 * 86_400), ("b", "both", -1)]


def test_each_lookup_is_counted_exactly_once(site):
    def submit_lookups(*entries):
        rows = [(*entry[:3], None, None, None, entry[3]) for entry in entries]
        site.land("lookups", make_arrow_table(rows, feeds.LOOKUPS_SCHEMA))
        job = maintain_verdicts(site.feed("lookups", feeds.LOOKUPS_SCHEMA), site.folder)
        verdicts = collect_sorted_rows(
            job.wait(), "bare_doi", "lookups", "is_local", "lookup_id", "disputed"
        )
        assert collect_sorted_rows(job.quarantined(), "lookup_id", "doi") == [
            (3, "see email")
        ]
        return verdicts

    latest = (1, timestamp_at_day(9), "10.5555/A", True)
    invalid = (3, timestamp_at_day(1), "see email", True)
    assert submit_lookups(
        latest, (2, timestamp_at_day(1), "10.5555/b", None), invalid
    ) == [
        ("10.5555/a", 1, True, 1, False),
        ("10.5555/b", 1, None, None, False),
    ]
    site.crash()
    earlier = (4, timestamp_at_day(2), "doi:10.5555/a", False)
    assert submit_lookups(latest, invalid, earlier)[0] == (
        "10.5555/a",
        2,
        True,
        1,
        True,
    )


def test_watch_ingests_each_workbook_exactly_once(spark, site):
    def run_watch():
        cli_args = (
            f"--wos {site.root}/wos --dimensions {site.root}/dim --output {site.folder}"
        )
        options = parse_arguments(["watch", *cli_args.split()])
        options.action(spark, options)
        records_df = raw_records(spark, site.folder)
        return collect_sorted_rows(
            records_df, "file_name", "sheet_row", "article_title", "doi"
        )

    assert run_watch() == []
    workbook = make_export_workbook([wos(0, "One", "10.1/A")], WOS)
    (site.root / "wos/a.xlsx").write_bytes(workbook)
    (site.root / "dim/misplaced.xlsx").write_bytes(workbook)
    assert run_watch() == [("a.xlsx", 2, "One", "10.1/A")]
    site.crash()
    (site.root / "wos/copy.xlsx").write_bytes(workbook)
    (site.root / "dim/d.xlsx").write_bytes(
        make_export_workbook([dim(0, "Two")], DIMENSIONS)
    )
    os.utime(site.root / "dim/d.xlsx", (0, timestamp_at_day(0).timestamp()))
    assert run_watch() == [
        ("a.xlsx", 2, "One", "10.1/A"),
        ("copy.xlsx", 2, "One", "10.1/A"),
        ("d.xlsx", 3, "Two", None),
    ]
    rejected_df = read_rejected_workbooks(spark, site.folder)
    assert collect_sorted_rows(rejected_df, "file_name", "status") == [
        ("misplaced.xlsx", "missing_sheet")
    ]
    combined_df = merge_raw_records(raw_records(spark, site.folder)).combined
    assert collect_sorted_rows(combined_df, "record_id.file_name") == [
        ("a.xlsx",),
        ("d.xlsx",),
    ]


def test_watch_ingests_or_quarantines_every_file(spark, site):
    workbook = make_export_workbook([wos(0, "One")], WOS)
    input_files = dict.fromkeys(
        ["2021/c.xlsx", "_b.xlsx", "a.xlsx", "savedrecs.xls"], workbook
    )
    input_files |= {"empty.xlsx": b"", "no rows.xlsx": make_export_workbook([], WOS)}
    write_files(site.root / "wos", input_files)
    cli_args = (
        f"--wos {site.root}/wos --dimensions {site.root}/dim --output {site.folder}"
    )
    options = parse_arguments(["watch", *cli_args.split()])
    options.action(spark, options)
    assert collect_sorted_rows(raw_records(spark, site.folder), "file_name") == [
        ("2021/c.xlsx",),
        ("a.xlsx",),
    ]
    skipped = ["_b.xlsx", "empty.xlsx", "savedrecs.xls"]
    assert quarantined(site.root / "job") == [(name, "skipped") for name in skipped]
