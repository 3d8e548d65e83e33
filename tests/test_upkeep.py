"""Tests for versioned tables, incremental loads and lookups."""

import shutil
import sys
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave import Merge
from pubweave.operators.records import union_by_name
from pubweave.plans.upkeep.loads import incremental_merge
from pubweave.plans.upkeep.lookups import (
    apply_ca_lookups,
    apply_lookups,
    resolved_list_table,
    sync_publication_list,
)
from pubweave.plans.upkeep.store import PublicationStore
from pubweave.sources.layouts import COMBINED_SCHEMA, DIMENSIONS, WOS
from pubweave.sources.stored_table import LOOKUP_SETTINGS, VersionedTable
from tests.builders import (
    LOCAL_AUTHORS,
    make_arrow_table,
    timestamp_at_day,
    dim,
    make_dimensions_df,
    make_df,
    make_records_table,
    wos,
    make_wos_df,
    write_tables,
)
from tests.comparison import collect_sorted_rows
from tests.traffic import generate_incompressible_text, shuffles

SCHEMA = "id int, value string"
LOOKUP_SCHEMA = "lookup_id bigint, looked_up_at timestamp, doi string, is_local boolean"


def test_upserts_deletes_and_time_travel_across_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ("id",), compact_after=2
    )
    assert collect_sorted_rows(table.read()) == []
    table.commit(1, make_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    table.commit(
        2, make_df(spark, [(1, None)], SCHEMA), make_df(spark, [(2,), (9,)], "id int")
    )
    table.commit(5, make_df(spark, [(2, "back")], SCHEMA))
    table.commit(6, make_df(spark, [], SCHEMA), make_df(spark, [(3,)], "id int"))

    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "back")]
    assert collect_sorted_rows(table.read(as_of=2)) == [(1, None), (3, "c")]
    assert not table.commit(2, make_df(spark, [(7, "again")], SCHEMA))
    with pytest.raises(ValueError, match="out of order"):
        table.commit(3, make_df(spark, [], SCHEMA))


def test_small_commits_are_rolled_up_without_full_table_rewrite(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ("id",), compact_after=2
    )
    expected = dict.fromkeys(range(100), "first")
    table.commit(0, make_df(spark, expected.items(), SCHEMA))
    for version in range(1, 4):
        upserts = {0: f"v{version}", 100 + version: "new"}
        deletes_df = make_df(spark, [(version,)], "id int")
        table.commit(version, make_df(spark, upserts.items(), SCHEMA), deletes_df)
        expected |= upserts
        del expected[version]
        assert dict(collect_sorted_rows(table.read())) == expected
    assert [
        len(list(tmp_path.glob(f"*-{kind}-*"))) for kind in ("rollup", "snapshot")
    ] == [2, 0]


def test_incomplete_write_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ("id",))
    table.commit(1, make_df(spark, [(1, "a")], SCHEMA))
    [commit_dir] = tmp_path.iterdir()
    shutil.copytree(
        commit_dir,
        tmp_path / "2-changes-cut",
        ignore=shutil.ignore_patterns("*SUCCESS*"),
    )
    assert table.versions() == [1]
    assert table.commit(2, make_df(spark, [(2, "b")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_retrying_interrupted_load_restores_suppressed_records(
    spark, tmp_path, monkeypatch
):
    def collect_publications():
        return collect_sorted_rows(
            store.publications(), "database", "record_id", "article_title", "load_no"
        )

    store = PublicationStore(spark, str(tmp_path))
    dim_records = [
        dim(1, "Blocked", "10.1/a"),
        dim(2, "Lead-er", "10.1/b"),
        dim(3, "leader"),
    ]
    store.apply_load(
        1,
        make_wos_df(spark, [wos(5, "Early", "10.1/a")]),
        make_dimensions_df(spark, dim_records),
    )
    expected_after_first_load = [
        ("Dimensions", 2, "Lead-er", 1),
        ("WoS", 5, "Early", 1),
    ]
    assert collect_publications() == expected_after_first_load

    original_commit = VersionedTable.commit

    def interrupt_publications_commit(table, *args):
        if table.path.endswith("publications"):
            raise InterruptedError
        return original_commit(table, *args)

    # The lower ID wins title deduplication, changing which DOI suppresses a Dimensions record.
    second_load_df = make_wos_df(spark, [wos(4, "Early", "10.1/b"), wos(6, None)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", interrupt_publications_commit)
        store.apply_load(2, second_load_df, None)
    assert collect_publications() == expected_after_first_load
    with pytest.raises(ValueError, match="Load 2 was stopped"):
        store.apply_load(3, second_load_df, None)

    for load_no in (2, 2, 3):
        store.apply_load(load_no, second_load_df, None)
        assert collect_publications() == [
            ("Dimensions", 1, "Blocked", 1),
            ("Dimensions", 3, "leader", 1),
            ("WoS", 4, "Early", 2),
            ("WoS", 6, None, 2),
        ]


def test_small_load_skips_unrelated_files(spark, tmp_path):
    num_records = 6_000
    store = PublicationStore(spark, str(tmp_path))
    store.apply_load(
        1,
        None,
        make_dimensions_df(
            spark, (dim(n, f"T{n}", f"10.1/{n}") for n in range(num_records))
        ),
    )

    # The load affects two records. Temporarily corrupt every file without them so reading it fails.
    files = list(tmp_path.rglob("*.parquet"))
    unrelated_files = {
        file: file.read_bytes()
        for file in files
        if not {1, 2} & set(pq.ParquetFile(file).read()["record_id"].to_pylist())
    }
    assert len(unrelated_files) >= 0.75 * len(files)
    for file in unrelated_files:
        file.write_bytes(b"not Parquet")
    store.apply_load(2, make_wos_df(spark, [wos(7, "t-1", "10.1/2")]), None)
    for file, content in unrelated_files.items():
        file.write_bytes(content)

    expected = [("Dimensions", n) for n in range(num_records) if n not in (1, 2)] + [
        ("WoS", 7)
    ]
    assert (
        collect_sorted_rows(store.publications(), "database", "record_id") == expected
    )


def make_numbered_papers(spark, ids_df, layout, title_prefix):
    """Build a realistically sized record for each paper number. Even-numbered papers have a DOI."""
    source_columns = {field.aligned: field.column for field in layout.fields}
    paper_number = F.col("paper").cast("string")
    padding = F.concat(
        *(F.sha2(F.concat(paper_number, F.lit(salt)), 512) for salt in "abcd")
    )
    field_exprs = {
        "article_title": F.concat(title_prefix, F.md5(paper_number)),
        "doi": F.when(
            F.col("paper") % 2 == 0, F.concat(F.lit("10.5555/"), paper_number)
        ),
        "document_type": F.lit("Article"),
        "addresses": padding,
    }
    empty_df = spark.createDataFrame(make_records_table([], layout))
    aliased_exprs = (
        expr.alias(source_columns[name]) for name, expr in field_exprs.items()
    )
    return union_by_name(empty_df, ids_df.select("record_id", *aliased_exprs))


@pytest.mark.skipif(
    sys.platform != "linux", reason="needs the kernel's count of bytes read"
)
def test_loading_full_export_avoids_full_scan_of_large_store(spark, tmp_path):
    def get_bytes_read():
        """Return the total bytes read by the JVM, including shuffle reads and class loading."""
        pid = spark._jvm.java.lang.ProcessHandle.current().pid()
        return int(Path(f"/proc/{pid}/io").read_text().split()[1])

    initial_df = spark.range(1_000_000).selectExpr("id AS record_id", "id AS paper")
    initial_df = make_numbered_papers(spark, initial_df, DIMENSIONS, F.lit("On "))
    # The export mixes new papers with ones that match stored records by title, DOI or both.
    export_df = spark.range(1_000).selectExpr("id AS record_id", "id * 1999 AS paper")
    title_prefix = F.when(F.col("paper") % 3 > 0, "ON ").otherwise("Of ")
    export_df = make_numbered_papers(spark, export_df, WOS, title_prefix)
    store = PublicationStore(spark, str(tmp_path))
    store.apply_load(1, None, initial_df)
    store_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    baseline_bytes = get_bytes_read()
    store.apply_load(2, export_df, None)
    load_bytes = get_bytes_read() - baseline_bytes

    def compute_fingerprint(df):
        return df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*COMBINED_SCHEMA.names))
        ).first()

    fingerprint = compute_fingerprint(store.publications())
    full_scan_bytes = get_bytes_read() - baseline_bytes - load_bytes
    assert load_bytes < 0.15 * store_bytes < 0.7 * store_bytes < full_scan_bytes
    assert (
        fingerprint == compute_fingerprint(Merge(export_df, initial_df).combined)
        and fingerprint[0] < 1_000_600
    )


def test_find_returns_same_rows_with_page_pruning_and_scan(spark, configure, tmp_path):
    configure(LOOKUP_SETTINGS)
    schema = StructType.fromDDL(SCHEMA)
    table = VersionedTable(spark, str(tmp_path), schema, ("id",), bucket_by="value")
    table.commit(1, make_df(spark, [(n, f"v{n // 2}") for n in range(9_000)], SCHEMA))
    table.commit(
        2, make_df(spark, [(-1, "v7")], SCHEMA), make_df(spark, [(0, "v0")], SCHEMA)
    )
    lookup_keys_df = make_df(
        spark, [(None,), *((f"v{7 * n}",) for n in range(900))], "value string"
    )
    expected = [(-1, "v7")] + [
        (n, f"v{n // 2}") for n in range(1, 9_000) if n // 2 % 7 == 0
    ]
    for table_variant in table, replace(table, max_lookups=10):
        assert collect_sorted_rows(table_variant.find(lookup_keys_df)) == expected
    assert collect_sorted_rows(table.find(lookup_keys_df.limit(0))) == []


def test_bucket_assignment_is_independent_of_load_size(spark, tmp_path):
    def load_and_get_buckets(num_records):
        store_dir = tmp_path / str(num_records)
        records_df = make_dimensions_df(
            spark, (dim(n, f"T{n}", f"10.1/{n}") for n in range(num_records))
        )
        PublicationStore(spark, str(store_dir)).apply_load(1, None, records_df)
        ids_by_file = {
            file: pq.ParquetFile(file).read()["record_id"]
            for file in store_dir.rglob("*.parquet")
        }
        return sorted(
            file.parent.name
            for file in ids_by_file
            if 0 in ids_by_file[file].to_pylist()
        )

    single_record_buckets = load_and_get_buckets(1)
    assert len(
        single_record_buckets
    ) == 2 and single_record_buckets == load_and_get_buckets(300)


def test_rejects_store_without_fixed_buckets(spark, tmp_path):
    (tmp_path / "publications" / "0000000001-changes-0" / "_bucket=1").mkdir(
        parents=True
    )
    with pytest.raises(ValueError, match="without fixed buckets"):
        PublicationStore(spark, str(tmp_path))


def test_rejects_store_without_title_digests(spark, tmp_path):
    (tmp_path / "doi_index").mkdir()
    with pytest.raises(ValueError, match="without title digests"):
        PublicationStore(spark, str(tmp_path))


def test_large_load_does_not_shuffle_unchanged_stored_records(spark, tmp_path):
    num_records = VersionedTable.max_lookups + 900
    text_length = 4_000
    dim_records = [
        dim(
            n,
            f"D{n}",
            f"10.1/{n}",
            authors=generate_incompressible_text(n, text_length),
            exported_at=timestamp_at_day(1),
        )
        for n in range(num_records)
    ]
    # 1% of the stored records are superseded by a title match, and another 1% by a DOI match.
    wos_records = [
        wos(
            n,
            f"W{n}" if n % 100 else f"d-{n}",
            f"10.1/{n}" if n % 100 == 1 else f"10.2/{n}",
        )
        | {"exported_at": timestamp_at_day(3)}
        for n in range(num_records)
    ]
    data_dir = write_tables(tmp_path, wos_records, dim_records)
    store_dir = str(tmp_path / "store")
    with shuffles(spark) as metrics:
        merged_df = incremental_merge(
            spark, data_dir, output_dir=store_dir, cutoff=timestamp_at_day(2)
        )
    assert collect_sorted_rows(merged_df.groupBy("load_no").count()) == [
        (1, num_records - 100),
        (2, num_records),
    ]
    stored_df = PublicationStore(spark, store_dir).publications().drop("load_no")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        Merge.from_tables(spark, data_dir).combined, *stored_df.columns
    )
    assert metrics.bytes < 1.5 * num_records * text_length


def test_large_load_sorts_with_more_partitions_than_configured(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 1})
    ids_df = spark.range(200_000).selectExpr("id AS record_id", "id AS paper")
    store = PublicationStore(spark, str(tmp_path))
    with shuffles(spark) as metrics:
        store.apply_load(
            1, None, make_numbered_papers(spark, ids_df, DIMENSIONS, F.lit("On "))
        )
    assert store.publications().count() == 200_000
    assert metrics.most_bytes_read < 0.4 * metrics.bytes


def test_read_shuffles_only_rows_with_multiple_versions(spark, tmp_path):
    num_records, text_length = 1_000, 1_000
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ("id",))
    expected = {}
    for version in range(3):
        ids = range(version * num_records - 10, (version + 1) * num_records)
        upserts = {
            n: generate_incompressible_text((version, n), text_length) for n in ids
        }
        deleted_id = ids[0] - 1
        deletes_df = make_df(spark, [(deleted_id,)], "id int")
        table.commit(version, make_df(spark, upserts.items(), SCHEMA), deletes_df)
        expected |= upserts
        expected.pop(deleted_id, None)
    with shuffles(spark) as metrics:
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert metrics.bytes < 0.1 * len(expected) * text_length


def test_lookup_job_reruns_preserve_previous_results(spark, tmp_path):
    def run_lookup_job(records, *lookup_rows):
        lookups = make_arrow_table(lookup_rows, LOOKUP_SCHEMA)
        data_dir = write_tables(tmp_path, [], records, ca_lookups=lookups)
        resolved_df = apply_ca_lookups(spark, data_dir, output_dir=data_dir)
        return collect_sorted_rows(
            resolved_df, "record_id", "institution_ca", "lookup_id"
        )

    dim_records = [
        dim(1, "One", "10.5555/a"),
        dim(2, "Two", "10.5555/b"),
        dim(3, "Three"),
    ]
    table = resolved_list_table(spark, str(tmp_path))
    first_lookup = (1, timestamp_at_day(1), "10.5555/a", True)
    for _ in range(2):
        assert run_lookup_job(dim_records, first_lookup) == [
            (1, True, 1),
            (2, None, None),
            (3, None, None),
        ]
    assert table.versions() == [1, 2]
    assert run_lookup_job(dim_records, (2, timestamp_at_day(2), "10.5555/b", False))[
        :2
    ] == [(1, True, 1), (2, False, 2)]
    assert table.versions() == [1, 2, 3]
    updated_records = [
        dim(1, "One, retitled", "10.5555/a"),
        dim(2, "Two", "10.5555/other"),
    ]
    assert run_lookup_job(updated_records) == [(1, True, 1), (2, None, None)]


def test_lookups_skip_inferred_records_and_are_idempotent(spark, tmp_path):
    dim_records = [
        dim(1, "Open", "10.5555/A"),
        dim(2, "Inferred", "10.5555/b", authors_affiliations=LOCAL_AUTHORS),
        dim(3, "Never looked up", None),
    ]
    table = resolved_list_table(spark, str(tmp_path))
    sync_publication_list(
        table, Merge(None, make_dimensions_df(spark, dim_records)).combined
    )
    lookup_rows = [
        (1, timestamp_at_day(2), "doi:10.5555/a", True),
        (2, timestamp_at_day(2), "10.5555/a ", False),
        (3, timestamp_at_day(9), "10.5555/a", None),
        (4, timestamp_at_day(1), "10.5555/b", False),
        (5, timestamp_at_day(1), None, True),
    ]
    lookups_df = make_df(spark, lookup_rows, LOOKUP_SCHEMA)
    assert (apply_lookups(table, lookups_df), apply_lookups(table, lookups_df)) == (
        1,
        0,
    )
    assert table.versions() == [1, 2]
    assert collect_sorted_rows(
        table.read(), "record_id", "institution_ca", "basis", "lookup_id"
    ) == [
        (1, False, "lookup", 2),
        (2, True, "inferred", None),
        (3, None, "unresolved", None),
    ]
    assert (
        apply_lookups(
            table,
            make_df(
                spark, [(6, timestamp_at_day(1), "10.5555/a", True)], LOOKUP_SCHEMA
            ),
        )
        == 0
    )
    assert (
        apply_lookups(
            table,
            make_df(
                spark, [(7, timestamp_at_day(3), "10.5555/a", True)], LOOKUP_SCHEMA
            ),
        )
        == 1
    )
