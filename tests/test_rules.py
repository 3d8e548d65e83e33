"""Tests that settings are validated up front and regex affiliations behave like literal names."""

import re

import pytest

from pubweave import DEFAULT_RULES, Institution, Merge, MergeRules, TypeRule
from pubweave.functions.status import RECORD_KEY
from pubweave.operators.attribution import aggregate_all_local, explode_authors
from pubweave.plans.merge.jobs import EXAMPLE_PATTERN, merge_with_affiliation_pattern
from tests.builders import dim, make_dimensions_df
from tests.comparison import read_csv_rows, collect_sorted_rows


def test_rules_from_json():
    rules = MergeRules.from_dict(
        {
            "institution": {
                "affiliation": "Lorbelis College",
                "email_needles": ["@lc.example"],
            },
            "wos_types": {"include": ["Article"]},
            "unwrap_dois": True,
        }
    )
    assert rules == MergeRules(
        Institution("Lorbelis College", ("@lc.example",)),
        TypeRule(("Article",)),
        unwrap_dois=True,
    )
    assert rules.institution.email_domains == ("lc.example",)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"affiliation": ""},
        {"affiliation": "X", "affiliation_pattern": ""},
        {"affiliation": "X", "email_needles": "@x.example"},
        {"affiliation": "X", "reprint_needles": [""]},
    ],
)
def test_rejects_search_terms_that_would_match_everything(settings):
    with pytest.raises(ValueError):
        Institution(**settings)


def test_case_folding_enables_capitalised_search_terms():
    assert "titelbild" not in DEFAULT_RULES.search_terms
    assert {"response to", "titelbild"} <= set(DEFAULT_RULES.corrected().search_terms)


def test_affiliation_pattern_matches_variants_and_excludes_longer_names(spark):
    pattern = r"^Lorbelis\sUniv(ersity)?\b(?! Press)"
    cases = {
        "Ng, A (Lorbelis University); Ott, B (Lorbelis Univ.)": True,
        "Ng, A (Lorbelis Univ); Ott, B (Field Station)": True,
        "Ng, A (Lorbelis University); Ott, B (Lorbelis University Press)": None,
        "Ng, A (North Lorbelis University)": None,
        "Ng, A (lorbelis university)": None,
    }
    settings = {"affiliation": "Field Station", "affiliation_pattern": pattern}
    rules = MergeRules.from_dict({"institution": settings})
    papers = [
        dim(n, f"T{n}", authors_affiliations=authors)
        for n, authors in enumerate([*cases, None])
    ]
    records_df = make_dimensions_df(spark, papers)
    flags = collect_sorted_rows(
        Merge(None, records_df, rules).combined, "record_id", "institution_ca"
    )
    assert flags == list(enumerate([*cases.values(), None]))

    authors_df = explode_authors(records_df, "authors_affiliations")
    verdicts_df = aggregate_all_local(
        authors_df, Institution(affiliation_pattern=pattern)
    )
    assert collect_sorted_rows(verdicts_df.filter("all_local"), "record_id") == [(0,)]


def test_pattern_job_keeps_default_records_and_flags_match_python_regex(
    spark, sample_dir, tmp_path
):
    def all_affiliations_match(addresses):
        matches = (re.search(r"(.*)\s\((.*)", entry) for entry in addresses.split(");"))
        return (
            all(re.search(EXAMPLE_PATTERN, match[2]) for match in matches if match)
            or None
        )

    result_df = merge_with_affiliation_pattern(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    baseline = collect_sorted_rows(
        Merge.from_tables(spark, sample_dir).combined, *RECORD_KEY, "institution_ca"
    )
    assert collect_sorted_rows(result_df, *RECORD_KEY, "default_ca") == baseline
    assert len(read_csv_rows(tmp_path / "combined")) == len(baseline)
    inferred = result_df.filter(
        "database = 'Dimensions' AND addresses IS NOT NULL"
    ).collect()
    assert all(
        row.institution_ca == all_affiliations_match(row.addresses) for row in inferred
    )
    assert any(row.institution_ca != row.default_ca for row in inferred)
    with pytest.raises(
        ValueError, match="Not a valid regular expression: Unclosed group"
    ):
        merge_with_affiliation_pattern(spark, sample_dir, pattern="Univ(ersity")
