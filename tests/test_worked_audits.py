"""Tests for audit and linkage jobs on small synthetic datasets with hand-computed results."""

from pubweave.plans.affiliations import spellings
from pubweave.plans.audits.ca_rules import email_domain_candidates
from pubweave.plans.audits.fields import identifier_faults
from pubweave.plans.learning.non_articles import suggest_suspicious_terms
from pubweave.plans.linkage.journals import journal_identity_clusters
from pubweave.plans.linkage.works import near_duplicate_titles
from pubweave.plans.reports.coverage import source_overlap_by_year
from tests.builders import make_arrow_table, timestamp_at_day, dim, wos, write_tables
from tests.comparison import collect_sorted_rows

LOCAL_ADDRESS_FIELDS = {"reprint_addresses": "Oskmere, TV"}


def test_only_wrapped_identifiers_are_repaired(spark, tmp_path):
    wos_records = [
        wos(1, "Sound", "10.5555/A", issn="0000-0019", eissn="0000-006X"),
        wos(2, "Wrapped", "doi:10.5555/AB cd", issn="0000-0018", eissn="0000-006x"),
    ]
    dim_records = [
        dim(1, "Missing"),
        dim(2, "Short prefix", "10.55/a"),
        dim(3, "Padded", "10.5555/b\n"),
    ]
    assert collect_sorted_rows(
        identifier_faults(spark, write_tables(tmp_path, wos_records, dim_records))
    ) == [
        ("Dimensions", 1, "doi", "missing", None, None),
        ("Dimensions", 2, "doi", "malformed", "10.55/a", None),
        ("Dimensions", 3, "doi", "wrapped", "10.5555/b\n", "10.5555/b"),
        ("WoS", 2, "doi", "wrapped", "doi:10.5555/AB cd", "10.5555/ab"),
        ("WoS", 2, "eissn", "malformed", "0000-006x", None),
        ("WoS", 2, "issn", "check_digit", "0000-0018", None),
    ]


def test_suggests_unknown_email_domains_from_records_with_local_address(
    spark, tmp_path
):
    wos_records = [
        wos(
            1,
            "One",
            email_addresses="a@Lab.example ; b@c@lab.example; nobody; d@",
            **LOCAL_ADDRESS_FIELDS
        ),
        wos(2, "Two", email_addresses="e@lab.example; f@far.example"),
        wos(3, "Three", email_addresses="g@tarvenna.example", **LOCAL_ADDRESS_FIELDS),
        wos(4, "One", email_addresses="h@repeated.example", **LOCAL_ADDRESS_FIELDS),
        wos(5, "No mail", **LOCAL_ADDRESS_FIELDS),
    ]
    candidates_df = email_domain_candidates(spark, write_tables(tmp_path, wos_records))
    assert collect_sorted_rows(candidates_df) == [("lab.example", 2, 1, 1, 0.5)]


def test_doi_is_counted_once_in_earliest_year(spark, tmp_path):
    wos_records = [
        wos(1, "Shared", "10.5555/A", publication_year=2021),
        wos(2, "Ours", "10.5555/b", publication_year=2020),
        wos(3, "Ours again", "10.5555/b"),
        wos(4, "No DOI", publication_year=2019),
    ]
    dim_records = [
        dim(1, "Shared", "10.5555/a", pub_year=2020),
        dim(2, "Undated", "10.5555/c"),
        dim(3, "No article", "10.5555/b", pub_year=2018, publication_type="Chapter"),
    ]
    overlap_df = source_overlap_by_year(
        spark, write_tables(tmp_path, wos_records, dim_records)
    )
    assert collect_sorted_rows(overlap_df) == [
        (None, 0, 0, 1, 0.0),
        (2020, 1, 1, 0, 1.0),
    ]


def test_counts_every_affiliation_mention_case_sensitively(spark, tmp_path):
    author_lists = [
        "Ng, A (Lab; Clinic); Ott, B (Lab)",
        "Poe, C (lab); Roe, D ()",
        None,
    ]
    dim_records = [
        dim(n, "Same", authors_affiliations=authors)
        for n, authors in enumerate(author_lists)
    ]
    affiliations_df = spellings.frequent_affiliations(
        spark, write_tables(tmp_path, [], dim_records)
    )
    assert collect_sorted_rows(affiliations_df) == [
        ("Clinic", 1, 4),
        ("Lab", 2, 4),
        ("lab", 1, 4),
    ]


def test_institution_spelling_variants_are_counted_once_per_record(spark, tmp_path):
    author_lists = [
        "Ng, A (Lorbel Univ; LORBEL UNIV; Lrobel Univ); Ott, B (Lrobel Univ)"
    ] * 2
    author_lists.append("Poe, C (Lörbel Univ; Lorbel Inst)")
    dim_records = [
        dim(n, "Same", authors_affiliations=authors)
        for n, authors in enumerate(author_lists)
    ]
    schema = "institution_id long, institution_name string"
    institutions = make_arrow_table([(1, "Lorbel Univ"), (2, None)], schema)
    data_dir = write_tables(tmp_path, [], dim_records, institutions=institutions)
    assert collect_sorted_rows(
        spellings.affiliation_spelling_variants(spark, data_dir)
    ) == [
        ("LORBEL UNIV", 1, 0, 2),
        ("Lrobel Univ", 1, 2, 2),
        ("Lörbel Univ", 1, 1, 1),
    ]


def test_journals_are_clustered_transitively_by_issn(spark, tmp_path):
    journal_rows = [
        ("3333-333x", "2222 2222", "OLD NAME", 2018),
        ("1111-1111", "2222-2222", "NEW NAME", 2020),
        ("1111-1111", None, None, 2022),
        ("1111-1111", "11111111", "UNDATED", None),
        ("4444-4444", "unknown", None, 2020),
    ]
    fields = ("issn", "eissn", "source_title", "publication_year")
    wos_records = [
        wos(n, "Same", **dict(zip(fields, row))) for n, row in enumerate(journal_rows)
    ]
    assert collect_sorted_rows(
        journal_identity_clusters(spark, write_tables(tmp_path, wos_records))
    ) == [
        ("11111111", "11111111", 4, "NEW NAME"),
        ("22222222", "11111111", 4, "NEW NAME"),
        ("3333333X", "11111111", 4, "NEW NAME"),
        ("44444444", "44444444", 1, None),
    ]


def test_pairs_titles_with_identical_or_similar_token_sets(spark, tmp_path):
    wos_records = [
        wos(7, "Drift of nitrogen in soils"),
        wos(8, "Winter flight among alpine moths"),
    ]
    dim_records = [
        dim(1, "Nitrogen in soils: drift of"),
        dim(2, "Drift of nitrogen in upland soils"),
        dim(3, "Winter flight among small alpine moths"),
        dim(4, "Winter flight among lowland bats"),
        dim(5, "Four words too few"),
        dim(6, "Too few: four words"),
    ]
    assert collect_sorted_rows(
        near_duplicate_titles(spark, write_tables(tmp_path, wos_records, dim_records))
    ) == [
        ("Dimensions", 1, "Dimensions", 2, 5 / 6),
        ("WoS", 7, "Dimensions", 1, 1.0),
        ("WoS", 7, "Dimensions", 2, 5 / 6),
        ("WoS", 8, "Dimensions", 3, 5 / 6),
    ]


def test_suggests_terms_from_latest_label_per_record(spark, tmp_path):
    titles = ["Gazette one", "GAZETTE two gazette", "Gazette: one", "Soil one", None]
    labels = [
        (0, False),
        (1, True),
        (1, False),
        (2, False),
        (2, None),
        (3, True),
        (4, False),
    ]
    reviews = make_arrow_table(
        [
            (n, timestamp_at_day(n), *label)
            for n, label in enumerate([*labels, (99, False)])
        ],
        "review_id long, reviewed_at timestamp, dim_record_id long, is_article boolean",
    )
    dim_records = [dim(n, title) for n, title in enumerate(titles)]
    data_dir = write_tables(tmp_path, [], dim_records, title_reviews=reviews)
    assert collect_sorted_rows(suggest_suspicious_terms(spark, data_dir)) == [
        ("gazette", 3, 3, 1.0)
    ]
