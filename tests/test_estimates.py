"""Tests for the error bounds of sketches and samples, and for totals on empty input."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pubweave import Merge
from pubweave.plans.audits.ca_rules import evaluate_inference, count_rule_hits
from pubweave.plans.audits.fields import profile_fields
from pubweave.plans.reports.authors import approx_author_count_quantiles
from pubweave.plans.reports.coverage import approx_source_overlap, estimate_overlap
from pubweave.plans.reports.publishers import count_output
from pubweave.plans.worklists.unmatched import unmatched_review_sample
from pubweave.sources.layouts import WOS
from pubweave.sql_definitions import build_definition_sql
from tests.builders import make_dimensions_df, make_wos_df
from tests.comparison import query_tables, collect_sorted_rows


def query_definition(data_dir, name):
    return query_tables(data_dir, build_definition_sql(name)).to_pylist()


def test_overlap_estimates_per_prefix(spark, awkward_dir):
    dois_by_prefix = defaultdict(list)
    for row in query_definition(awkward_dir, "aligned_records"):
        for prefix in (row["bare_doi"].split("/")[0], "all") if row["bare_doi"] else ():
            dois_by_prefix[prefix].append((row["database"], row["bare_doi"]))
    estimates = collect_sorted_rows(approx_source_overlap(spark, awkward_dir))
    assert [row[:2] for row in estimates] == sorted(
        (key, len(rows)) for key, rows in dois_by_prefix.items()
    )
    for prefix, _, *counts in estimates:
        for sources, count in zip(
            [{"WoS"}, {"Dimensions"}, {"WoS", "Dimensions"}], counts
        ):
            exact_count = len(
                {doi for source, doi in dois_by_prefix[prefix] if source in sources}
            )
            assert count == pytest.approx(exact_count, rel=0.05)


def test_overlap_estimates_when_cardinality_exceeds_sketch_size(spark):
    def make_doi_df(start, end):
        return spark.range(start, end).select(
            F.concat(F.lit("10.5555/"), "id").alias("doi")
        )

    for _, record_count, *counts in collect_sorted_rows(
        estimate_overlap(make_doi_df(0, 200_000), make_doi_df(150_000, 400_000))
    ):
        assert record_count == 450_000
        assert counts == pytest.approx([200_000, 250_000, 400_000], rel=0.03)


def test_author_count_quantiles(spark, awkward_dir):
    counts_by_group = defaultdict(list)
    for row in query_definition(awkward_dir, "merge_publications"):
        if row["author_full_names"] is not None:
            status = {True: "local", False: "not_local", None: "unresolved"}[
                row["institution_ca"]
            ]
            author_count = sum(
                bool(name.strip(" ")) for name in row["author_full_names"].split(";")
            )
            counts_by_group[row["database"], row["publication_year"], status].append(
                author_count
            )
    rows = collect_sorted_rows(approx_author_count_quantiles(spark, awkward_dir))
    stats_by_group = {row[:3]: row[3:] for row in rows}
    assert stats_by_group.keys() == counts_by_group.keys()
    for group, (paper_count, max_authors, *quantiles) in stats_by_group.items():
        sorted_counts = sorted(counts_by_group[group])
        assert (paper_count, max_authors) == (len(sorted_counts), sorted_counts[-1])
        for probability, author_count in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * paper_count), 1)
            assert (
                author_count
                in sorted_counts[
                    min_rank - 1 : math.ceil((probability + 0.01) * paper_count)
                ]
            )


def test_summaries_return_rows_for_empty_input(spark):
    wos_df = make_wos_df(spark, [])
    dimensions_df = make_dimensions_df(spark, [])
    merge = Merge(wos_df, dimensions_df)
    assert collect_sorted_rows(count_output(merge.combined)) == [
        ("all", None, None, 0, 0, 0, 0, 0, 0)
    ]
    assert collect_sorted_rows(estimate_overlap(wos_df, dimensions_df)) == [
        ("all", 0, 0, 0, 0)
    ]
    assert [row[2:] for row in collect_sorted_rows(profile_fields(wos_df, WOS))] == [
        (0, 0, 0, None)
    ] * 17
    assert [row[1:] for row in collect_sorted_rows(evaluate_inference(merge))] == [
        (0, 0, 0, 0, None, None)
    ] * 2
    rule_hits_df = count_rule_hits(merge.prepared_wos, merge.rules.institution)
    assert collect_sorted_rows(rule_hits_df, "hits", "sole_hits") == [(0, 0)] * 4
