"""End-to-end pipeline from raw export files to all merge outputs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pubweave.operators.records import union_by_name
from pubweave.plans.intake.reading import (
    QUARANTINE,
    read_export_lines,
    to_merge_input,
    workbook_archive,
)
from pubweave.plans.merge.deliveries import deliver_all
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, HOME_INSTITUTION, MergeRules
from pubweave.session import run_concurrently
from pubweave.sources.csv_output import write_csv
from pubweave.sources.exports import faults
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout
from pubweave.workspace import materialize, resolve_output_dir

# The example site combines some exports manually and counts its laboratory's authors as local.
SITE_WOS = WOS.placed(["savedrecs", "Export"], [1, 2])
SITE_DIMENSIONS = DIMENSIONS.placed(["Sheet1", "Export"], [2, 1])
SITE_RULES = MergeRules(
    replace(
        HOME_INSTITUTION,
        affiliation=("Tarvenna State University", "Oskmere Laboratory"),
    )
)


def merge_exports(
    spark: SparkSession,
    wos_folder: str | None,
    dimensions_folder: str | None,
    output_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    dimensions_format: str = "xlsx",
    wos_layout: ExportLayout = WOS,
    dimensions_layout: ExportLayout = DIMENSIONS,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Merge two folders of exports and write all results to ``output_dir``.

    Either folder may be ``None``, empty, or a ``.parquet`` archive of files. The outputs are the
    CSV folders ``wos_matched``, ``wos_unmatched``, ``combined``, ``report`` and ``quarantine``,
    and the tables ``prepared_wos`` and ``combined``. A rerun overwrites them all. The layouts
    specify which sheets and rows to search for headers. If ``rows_per_file`` is set, the lists
    are written in load order.

    Returns the publication list, with the ``file_id``, ``sheet_row``, ``sheet_name`` and
    ``header_row`` of each retained record.
    """
    sources = {
        wos_layout: (wos_folder, "xlsx"),
        dimensions_layout: (dimensions_folder, dimensions_format),
    }
    decode_tasks = {
        layout: partial(
            materialize, read_export_lines(spark, folder, layout, file_format), "lines"
        )
        for layout, (folder, file_format) in sources.items()
        if folder is not None
    }
    lines_by_layout = dict(
        zip(decode_tasks, run_concurrently(spark, *decode_tasks.values()))
    )
    merge_inputs = {
        layout: to_merge_input(lines, layout)
        for layout, lines in lines_by_layout.items()
    }
    merge = Merge(
        merge_inputs.get(wos_layout), merge_inputs.get(dimensions_layout), rules
    )
    rejected_df = union_by_name(*map(faults, lines_by_layout.values())).hint(
        "rebalance"
    )
    combined, _ = run_concurrently(
        spark,
        partial(deliver_all, merge, output_dir, rows_per_file),
        partial(write_csv, rejected_df, output_dir, QUARANTINE),
    )
    return combined.select("record_id.*", "*").drop("record_id")


def merge_workbooks(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the archived workbooks of both sources."""
    return merge_exports(
        spark,
        workbook_archive(data_dir, WOS),
        workbook_archive(data_dir, DIMENSIONS),
        resolve_output_dir(spark, output_dir),
        rules,
    ).drop("sheet_name", "header_row")


def merge_with_site_settings(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = SITE_RULES,
    output_dir: str | None = None,
    wos_layout: ExportLayout = SITE_WOS,
    dimensions_layout: ExportLayout = SITE_DIMENSIONS,
) -> DataFrame:
    """Run the full pipeline with site-specific sheet names, header rows and affiliation names."""
    combined = merge_exports(
        spark,
        workbook_archive(data_dir, WOS),
        workbook_archive(data_dir, DIMENSIONS),
        resolve_output_dir(spark, output_dir),
        rules,
        wos_layout=wos_layout,
        dimensions_layout=dimensions_layout,
    )
    lineage_cols = ("database", "file_id", "sheet_row", "sheet_name", "header_row")
    paper_cols = ("doi", "article_title", "publisher", "publication_year", "addresses")
    return combined.select(*lineage_cols, *paper_cols, "institution_ca", "suspicious")
