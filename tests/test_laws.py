"""Cross-job consistency checks, so that no job is validated only against its own SQL definition."""

from collections import Counter
from types import SimpleNamespace

import pytest


@pytest.fixture
def results(job_run):
    def collect_job_results(*names):
        runs = [job_run(name) for name in names]
        return [
            [SimpleNamespace(**row) for row in run.result()[1].to_pylist()]
            for run in runs
        ]

    return collect_job_results


def total(rows, *columns):
    return sum(getattr(row, column) or 0 for row in rows for column in columns)


def sum_by_keys(rows, column, *keys):
    sums = Counter()
    for row in rows:
        sums[tuple(getattr(row, key) for key in keys)] += getattr(row, column)
    return sums


def get_record_keys(rows):
    return {(row.database, row.record_id) for row in rows}


def test_audits_account_for_every_record(results):
    (
        [report],
        publications,
        outcomes,
        funnel,
        type_counts,
        registry,
        readmitted,
        fields,
        rules,
    ) = results(
        "merge_report",
        "merge_publications",
        "record_fates",
        "export_funnel",
        "document_type_census",
        "known_doi_registry",
        "rejected_records_returning",
        "field_completeness",
        "ca_rule_evidence",
    )
    assert get_record_keys(
        row for row in outcomes if row.fate == "kept"
    ) == get_record_keys(publications)
    steps = ("dropped_type", "dropped_title", "dropped_doi", "dropped_cleaned", "kept")
    assert total(funnel, *steps) == total(type_counts, "records") == len(outcomes)
    assert total([row for row in fields if row.column_name == "doi"], "records") == len(
        outcomes
    )
    assert (
        total([row for row in type_counts if row.admitted], "combined")
        == report.combined
    )
    assert total(registry, "wos_rows") == report.known_dois
    assert {row.wos_fate for row in readmitted} <= {"type", "title"}
    assert {("Dimensions", row.dim_record_id) for row in readmitted} <= get_record_keys(
        publications
    )
    assert total(rules, "sole_hits") <= report.wos_matched <= total(rules, "hits")


def test_conflict_reports_are_consistent_with_source_records(results):
    eligible, shared_titles, duplicate_dois, crosswalk, clusters = results(
        "eligible_records",
        "titles_with_many_dois",
        "repeated_dois_after_merge",
        "publisher_crosswalk",
        "duplicate_clusters",
    )
    for title in shared_titles:
        matching = [row for row in eligible if row.title_cleaned == title.title_cleaned]
        assert title.records == len(matching) and 2 <= title.dois <= len(
            {row.doi for row in matching}
        )
    assert set(sum_by_keys(duplicate_dois, "preferred", "bare_doi").values()) == {1}
    assert all(row.agreement == row.votes / row.shared_dois for row in crosswalk)
    cluster_sizes = Counter((row.head_database, row.head_record_id) for row in clusters)
    for row in clusters:
        head_key = row.head_database, row.head_record_id
        assert row.cluster_size == cluster_sizes[head_key]
        assert (row.database, row.record_id) not in cluster_sizes.keys() - {head_key}


def test_worklists_match_merge_report_counts(results):
    [report], publications, inferred, unresolved, flagged, missed, prepared = results(
        "merge_report",
        "merge_publications",
        "inferred_ca_papers",
        "unresolved_ca_worklist",
        "suspicious_title_worklist",
        "missed_ca_candidates",
        "prepare_wos",
    )
    assert (len(inferred), len(unresolved)) == (report.inferred, report.unresolved)
    assert get_record_keys(flagged) == get_record_keys(
        row for row in publications if row.suspicious
    )
    unmatched_ids = {row.record_id for row in prepared if not row.institution_ca}
    assert missed and {row.record_id for row in missed} <= unmatched_ids


def test_report_totals_reconcile_with_publications(results):
    publications, output, open_access_mix, gaps, extracts, estimates = results(
        "merge_publications",
        "output_by_publisher_year",
        "open_access_mix",
        "journal_coverage_gaps",
        "publisher_extracts",
        "expected_local_output",
    )
    assert set(sum_by_keys(output, "papers", "grain").values()) == {len(publications)}
    statuses = ("local_stated", "local_inferred", "not_local", "unresolved")
    assert all(total([row], *statuses) == row.papers for row in output)
    shares = sum_by_keys(open_access_mix, "share", "publisher_key", "publication_year")
    assert list(shares.values()) == pytest.approx([1] * len(shares))
    assert total(open_access_mix, "papers") == total(publications, "institution_ca")
    assert all(row.added_local <= row.added <= row.dim_rows for row in gaps)
    assert get_record_keys(extracts) == get_record_keys(publications)
    assert total(estimates, "papers") == len(publications)
    for _, _, known, unresolved, estimate, _ in (
        vars(row).values() for row in estimates
    ):
        assert known <= estimate <= known + unresolved


def test_consortium_shares_sum_to_one_and_rollups_include_members(results):
    attributions, shares, rollups = results(
        "attribute_all_institutions",
        "consortium_publisher_report",
        "institution_tree_rollup",
    )
    per_publisher = sum_by_keys(shares, "cost_share", "publisher_key")
    assert list(per_publisher.values()) == pytest.approx([1] * len(per_publisher))
    assert total(shares, "papers") == len(attributions)
    paper_counts = Counter(row.institution_id for row in attributions)
    for row in rollups:
        assert (
            paper_counts[row.institution_id]
            == row.own_papers
            <= row.family_papers
            <= len(attributions)
        )


def test_every_payment_is_counted_once(results):
    matches, fees, extended, publications, unreported = results(
        "match_paid_articles",
        "fees_by_ca_status",
        "merge_three_sources",
        "merge_publications",
        "unreported_fee_candidates",
    )
    unmatched_without_doi = [
        row for row in matches if row.matched_by == "none" and row.paid_doi is None
    ]
    assert (
        total(fees, "payments")
        == len(matches)
        == total(extended, "payments") + len(unmatched_without_doi)
    )
    assert get_record_keys(
        row for row in extended if row.database != "Paid"
    ) == get_record_keys(publications)
    assert unreported and not get_record_keys(unreported) & get_record_keys(matches)


def test_maintenance_jobs_are_consistent_with_full_merge(results):
    publications, incremental, changes, filled, history = results(
        "merge_publications",
        "incremental_merge",
        "merge_changes_between_runs",
        "merge_fill_missing_fields",
        "wos_record_history",
    )
    assert (
        get_record_keys(incremental)
        == get_record_keys(filled)
        == get_record_keys(publications)
    )
    added_keys = get_record_keys(row for row in changes if row.change_kind == "added")
    assert get_record_keys(row for row in incremental if row.load_no == 2) <= added_keys
    assert get_record_keys(changes) & get_record_keys(publications) == added_keys
    current_ids = [row.wos_id for row in history if row.valid_to is None]
    assert sorted(current_ids) == sorted({row.wos_id for row in history})


def test_author_rows_reconcile_with_affiliation_verdicts(results):
    authors, verdicts = results("author_affiliations", "affiliation_verdicts")
    assert total(verdicts, "pieces") == len(authors)
    assert total(verdicts, "located") == sum(
        row.location is not None for row in authors
    )
    assert all(row.all_local for row in verdicts if row.all_local_strict)


def test_source_comparisons_are_consistent_with_source_records(results):
    eligible, conflicts, accuracy, resolutions, worklist = results(
        "eligible_records",
        "source_conflicts_by_doi",
        "inference_accuracy",
        "resolve_ca_from_named_authors",
        "unresolved_ca_worklist",
    )
    records = {(row.database, row.record_id): row for row in eligible}
    for row in conflicts:
        wos_row = records["WoS", row.wos_record_id]
        dim_row = records["Dimensions", row.dim_record_id]
        assert wos_row.doi == dim_row.doi == row.doi
        assert row.title_differs or row.journal_differs or row.year_differs
        assert (
            not row.year_differs or wos_row.publication_year != dim_row.publication_year
        )
    assert all(
        row.confirmed <= min(row.claimed, row.truly_local) <= row.papers
        for row in accuracy
    )
    unresolved_ids = {
        row.record_id for row in resolutions if row.institution_ca is None
    }
    assert unresolved_ids < {row.record_id for row in worklist}


def test_rankings_and_forecasts_are_bounded_by_local_paper_counts(results):
    open_access_mix, journals, forecasts, roster, [report] = results(
        "open_access_mix",
        "top_journals_per_publisher",
        "forecast_ca_output",
        "corresponding_author_roster",
        "merge_report",
    )
    local_counts = sum_by_keys(open_access_mix, "papers", "publisher_key")
    assert journals and sum_by_keys(journals, "papers", "publisher_key") <= local_counts
    assert all(
        row.history_papers + row.actual <= local_counts[row.publisher_key,]
        for row in forecasts
    )
    assert roster and all(
        row.publishers <= row.papers <= report.wos_matched for row in roster
    )
