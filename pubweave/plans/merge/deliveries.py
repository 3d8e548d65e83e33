"""Write the merge's output files. A rerun overwrites them.

If ``rows_per_file`` is set, each list is split into files of at most that many rows. Read in file
name order, the rows are in load order: WoS first, then by ``record_id``. Otherwise the sort is
skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pubweave.functions.status import source_rank
from pubweave.operators.attribution import split_by_ca_flag
from pubweave.operators.dedup import keep_first_in_place
from pubweave.plans.merge.report import REPORT_SCHEMA, report_from_stages
from pubweave.plans.merge.stages import (
    Merge,
    deduplicate_by_exact_title,
    list_publications,
    without_known_dois,
)
from pubweave.session import run_concurrently
from pubweave.sources.csv_output import sort_for_output, read_csv, write_csv
from pubweave.sources.tables import write_table
from pubweave.workspace import drop_scratch_tables, materialize

MATCHED = "wos_matched"
UNMATCHED = "wos_unmatched"
COMBINED = "combined"
REPORT = "report"

_PREPARED_WOS = "prepared_wos"


def write_wos_outputs(prepared_wos: DataFrame, output_dir: str) -> DataFrame:
    """Write the WoS records with and without a local corresponding author as two CSV folders.

    The records are materialized once in the ``prepared_wos`` table, and the returned DataFrame
    reads from that table.
    """
    stored = write_table(prepared_wos, output_dir, _PREPARED_WOS)
    _write_wos_lists(stored, output_dir, None)
    return stored


def deliver_combined(
    combined: DataFrame, output_dir: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write the publication list as a table for downstream jobs and as CSV for spreadsheets."""
    stored = write_table(combined, output_dir, COMBINED)
    _write_list(stored, output_dir, COMBINED, rows_per_file)
    return stored


def deliver_all(
    merge: Merge, output_dir: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write both WoS lists, the publication list and the run report; return the publication list.

    Each source's intermediate results are materialized and reused for all outputs. Full records
    are shuffled by title only if they may have a duplicate.
    """
    wos = deduplicate_by_exact_title(merge.eligible_wos, keep_first_in_place)
    wos = write_table(wos, output_dir, _PREPARED_WOS)
    dimensions = deduplicate_by_exact_title(
        merge.eligible_dimensions, keep_first_in_place
    )
    new_dimensions = materialize(without_known_dois(dimensions, wos), "new-dimensions")
    publications = list_publications(
        wos, new_dimensions, merge.rules, keep_first_in_place
    )
    combined, _, _ = run_concurrently(
        wos.sparkSession,
        partial(deliver_combined, publications, output_dir, rows_per_file),
        partial(_write_wos_lists, wos, output_dir, rows_per_file),
        partial(
            write_csv,
            report_from_stages(wos, new_dimensions, merge.rules),
            output_dir,
            REPORT,
        ),
    )
    drop_scratch_tables(new_dimensions)
    return combined


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the run report written by :func:`deliver_all`."""
    return read_csv(spark, output_dir, REPORT, REPORT_SCHEMA)


def _write_wos_lists(
    stored: DataFrame, output_dir: str, rows_per_file: int | None
) -> None:
    for name, records in zip((MATCHED, UNMATCHED), split_by_ca_flag(stored)):
        _write_list(records, output_dir, name, rows_per_file)


def _write_list(
    records: DataFrame, output_dir: str, name: str, rows_per_file: int | None
) -> None:
    if rows_per_file is not None:
        records = sort_for_output(records, [source_rank(), "record_id"], rows_per_file)
    write_csv(
        records.drop("record_id"), output_dir, name, name == COMBINED, rows_per_file
    )
