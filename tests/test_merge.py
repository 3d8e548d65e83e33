"""Tests for the merge against hand-computed outcomes. All records and addresses are fictional."""

from dataclasses import replace

import pytest

from pubweave import DEFAULT_RULES, Institution, Merge, MergeRules, TypeRule
from pubweave.plans.merge.fates import trace_record_outcomes
from pubweave.plans.merge.report import run_report
from pubweave.sources.layouts import COMBINED_SCHEMA
from pubweave.sources.tables import MissingColumnsError
from tests.brute_force import generate_colliding_records, expected_publication_keys
from tests.builders import (
    HOME,
    LOCAL_AUTHORS,
    EXTERNAL_AUTHORS,
    dim,
    make_dimensions_df,
    wos,
    make_wos_df,
)
from tests.comparison import get_physical_plan, collect_sorted_rows


def paper(record_id, title, doi, affiliations=EXTERNAL_AUTHORS, **fields):
    return dim(record_id, title, doi, authors_affiliations=affiliations, **fields)


# Each record is paired with its drop reason or, if retained, its flags (institution_ca, suspicious).
WOS_CASES = [
    (
        wos(1, "Soil-Carbon Dynamics", "10.1/A", email_addresses="a@TARVENNA.EXAMPLE"),
        (True, 0),
    ),
    (
        wos(2, "Maize", "10.1/b", document_type="Review", reprint_addresses=HOME),
        (True, 0),
    ),
    (
        wos(3, "Rare Earth Magnets", "10.1/c", email_addresses="c@osklab.example"),
        (True, 0),
    ),
    (
        wos(4, "Swine Health", None, reprint_addresses="Other Lab, OSKMERE, TV 70411"),
        (True, 0),
    ),
    (
        wos(5, "Erosion", "10.1/e", document_type="article", reprint_addresses="Far"),
        (False, 0),
    ),
    (wos(6, "Unknown Contact", "10.1/f"), (False, 0)),
    (wos(7, "Prairie History", "10.1/g", document_type="Book Review"), "type"),
    (
        wos(8, "River History", "10.1/h", document_type="Book Review; Early Access"),
        (False, 0),
    ),
    (wos(9, "Maize Yield", "10.1/i", document_type="Editorial Material"), "type"),
    (wos(10, "No Type", "10.1/j", document_type=None), "type"),
    (wos(11, "Soil-Carbon Dynamics", "10.1/k"), "title"),
    (
        wos(12, "soil_carbon dynamics", "10.1/l", email_addresses="l@tarvenna.example"),
        "cleaned",
    ),
    (wos(13, "Maize Yield", "10.1/m"), (False, 0)),
    (wos(14, "RETRACTED: Cold Fusion", "10.1/M"), (False, 1)),
]
DIM_CASES = [
    (paper(1, "Another Title For A", "10.1/a", LOCAL_AUTHORS), "doi"),
    (paper(2, "Wind Turbines", "10.2/B", LOCAL_AUTHORS), (True, 0)),
    (
        paper(3, "Solar Cells", "10.2/c", f"Ng, A ({HOME}); {EXTERNAL_AUTHORS}"),
        (None, 0),
    ),
    (paper(4, "Quantum Dots", None, f"Ng, A (Oskmere Laboratory; {HOME})"), (True, 0)),
    (paper(5, "Soil\N{HYPHEN}Carbon Dynamics", "10.2/e", LOCAL_AUTHORS), "cleaned"),
    (paper(6, "Soil Carbon Dynamics", "10.2/f"), (None, 0)),
    (paper(7, "Wind Turbines", "10.2/g"), "title"),
    (paper(8, "A Chapter", "10.2/h", publication_type="Chapter"), "type"),
    (paper(9, "Prairie History", "10.1/G", LOCAL_AUTHORS), (True, 0)),
    (paper(10, "Front Cover: Zeolites", "10.2/j"), (None, 1)),
    (paper(11, "Response to Ng et al.", "10.2/k"), (None, 0)),
    (paper(12, "Titelbild: Zeolithe", "10.2/l"), (None, 0)),
    (paper(13, "Newsletter Readership", "10.2/m"), (None, 1)),
    (paper(14, "Unparsed Authors", "10.2/n", "Ng, A; Ott, B"), (True, 0)),
    (paper(15, "Nested Brackets", "10.2/o", f"Ng, A ({HOME} (TSU))"), (None, 0)),
    (paper(16, "Empty Affiliation", "10.2/p", f"Ott, B (); Ng, A ({HOME})"), (None, 0)),
    (paper(17, "Lower Case Place", "10.2/q", LOCAL_AUTHORS.lower()), (None, 0)),
    (paper(18, "Same DOI New Title", "10.2/b"), (None, 0)),
    (paper(19, "Another Title For A", "10.2/s", LOCAL_AUTHORS), "title"),
    (paper(20, "Trailing Author", "10.2/t", f"Ng, A ({HOME}); Ott, B"), (True, 0)),
    (paper(21, "Soil\N{EN DASH}Carbon Dynamics", "10.2/u"), (None, 0)),
]
EXPECTED_OUTCOMES = {
    (database, record["record_id"]): outcome
    for database, cases in {"WoS": WOS_CASES, "Dimensions": DIM_CASES}.items()
    for record, outcome in cases
}


def make_merge(spark, wos_rows, dim_rows, rules=DEFAULT_RULES):
    return Merge(
        make_wos_df(spark, wos_rows), make_dimensions_df(spark, dim_rows), rules
    )


def make_merge_from_cases(spark, rules=DEFAULT_RULES):
    return make_merge(
        spark, [row for row, _ in WOS_CASES], [row for row, _ in DIM_CASES], rules
    )


def collect_flags(merge):
    rows = collect_sorted_rows(
        merge.combined, "database", "record_id", "institution_ca", "suspicious"
    )
    return {row[:2]: row[2:] for row in rows}


def report(merge):
    return tuple(run_report(merge).first())


RETAINED_OUTCOMES = {
    key: outcome
    for key, outcome in EXPECTED_OUTCOMES.items()
    if isinstance(outcome, tuple)
}


def test_retained_records_have_expected_flags(spark):
    assert collect_flags(make_merge_from_cases(spark)) == RETAINED_OUTCOMES


def test_outcomes_identify_drop_reason_and_winning_record(spark):
    columns = ("database", "record_id", "fate", "winner_database", "winner_record_id")
    outcomes = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            trace_record_outcomes(make_merge_from_cases(spark)), *columns
        )
    }
    assert {
        key: outcome[0] for key, outcome in outcomes.items()
    } == EXPECTED_OUTCOMES | dict.fromkeys(RETAINED_OUTCOMES, "kept")
    assert outcomes["Dimensions", 19] == ("title", "Dimensions", 1)
    assert outcomes["Dimensions", 1] == ("doi", "WoS", 1)
    assert outcomes["Dimensions", 5] == ("cleaned", "WoS", 1)


def test_report_counts(spark):
    assert report(make_merge_from_cases(spark)) == (5, 5, 9, 17, 25, 5, 3, 11)


@pytest.mark.parametrize(
    "correction, changes",
    [
        ("exclude_by_substring", {("WoS", 8): None}),
        ("fold_terms", {("Dimensions", 11): (None, 1), ("Dimensions", 12): (None, 1)}),
        (
            "require_parsed_authors",
            {("Dimensions", 14): (None, 0), ("Dimensions", 20): (None, 0)},
        ),
    ],
)
def test_each_correction_changes_only_targeted_records(spark, correction, changes):
    corrected = collect_flags(
        make_merge_from_cases(spark, replace(DEFAULT_RULES, **{correction: True}))
    )
    assert corrected == {
        key: value for key, value in (RETAINED_OUTCOMES | changes).items() if value
    }


def test_doi_urls_match_only_with_unwrap_dois_enabled(spark):
    sources = [wos(1, "One", "10.5555/X")], [
        dim(1, "Two", "https://doi.example/10.5555/x ")
    ]
    assert len(collect_flags(make_merge(spark, *sources))) == 2
    assert (
        len(collect_flags(make_merge(spark, *sources, MergeRules(unwrap_dois=True))))
        == 1
    )


def test_custom_institution_and_document_types(spark):
    rules = MergeRules(
        institution=Institution("Other University", reprint_needles=("far",)),
        wos_types=TypeRule(include=("Article", "Editorial")),
    )
    flags = collect_flags(make_merge_from_cases(spark, rules))
    assert (flags["WoS", 1], flags["WoS", 5]) == ((False, 0), (True, 0))
    assert (flags["Dimensions", 2], flags["Dimensions", 6]) == ((None, 0), (True, 0))
    assert ("WoS", 9) in flags and ("WoS", 2) not in flags


def test_null_titles_and_affiliations_are_retained_unflagged(spark):
    merge = make_merge(
        spark, [wos(1, None), wos(2, None)], [dim(1, None), dim(2, None)]
    )
    assert list(collect_flags(merge).values()) == [
        (None, 0),
        (None, 0),
        (False, 0),
        (False, 0),
    ]


def test_either_source_may_be_absent(spark):
    only_wos = Merge(make_wos_df(spark, [wos(1, "A-b"), wos(2, "ab")]), None)
    only_dimensions = Merge(
        None, make_dimensions_df(spark, [paper(1, "A", "10.1/a", LOCAL_AUTHORS)])
    )
    assert report(only_wos) == (0, 2, 0, 0, 1, 0, 0, 0)
    assert report(only_dimensions) == (0, 0, 0, 1, 1, 1, 0, 0)
    for merge in (only_wos, only_dimensions):
        assert merge.combined.schema.simpleString() == COMBINED_SCHEMA.simpleString()
    with pytest.raises(ValueError, match="at least one source"):
        Merge(None, None)


def test_empty_sources_report_zero_counts(spark):
    assert report(make_merge(spark, [], [])) == (0,) * 8


def test_error_lists_missing_columns(spark):
    merge = Merge(make_wos_df(spark, []).drop("doi", "issn"), None)
    with pytest.raises(
        MissingColumnsError, match="WoS input lacks required columns: issn, doi"
    ):
        merge.combined.collect()


def test_deduplication_is_independent_of_partitioning(spark, many_tasks):
    wos_rows, dim_rows = generate_colliding_records(seed=1, size=300)
    merge = Merge(
        make_wos_df(spark, wos_rows).repartition(5),
        make_dimensions_df(spark, dim_rows).repartition(3),
    )
    assert list(collect_flags(merge)) == expected_publication_keys(wos_rows, dim_rows)


def test_plan_deduplicates_before_each_shuffle_and_prunes_unused_columns(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_physical_plan(
        Merge.from_tables(spark, sample_dir).combined.select("record_id")
    )
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        == 3
    )
    assert "addresses" not in plan and "affiliations" not in plan
