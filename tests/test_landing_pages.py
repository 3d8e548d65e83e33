"""Tests for parsing landing pages and resolving corresponding-author flags from all evidence."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

import pyarrow.parquet as pq

from pubweave import Merge
from pubweave.functions.markup import corresponding_authors
from pubweave.plans.upkeep.landing_pages import (
    to_lookups,
    extract_ca_from_landing_pages,
    resolve_from_pages,
)
from pubweave.plans.upkeep.lookups import (
    apply_lookups,
    resolved_list_table,
    sync_publication_list,
)
from pubweave.plans.upkeep.settlement import settle_ca_from_all_evidence
from pubweave.rules import HOME_INSTITUTION
from pubweave.sources.tables import read_table
from tests.builders import (
    HOME,
    LOCAL_AUTHORS,
    make_arrow_table,
    timestamp_at_day,
    dim,
    make_dimensions_df,
    make_df,
    wos,
    write_tables,
)
from tests.comparison import read_csv_rows, collect_sorted_rows
from tests.test_upkeep import LOOKUP_SCHEMA

PAGE_SCHEMA = (
    "fetch_id bigint, doi string, fetched_at timestamp, http_status int, html string"
)
META_NAMES = ["citation_author", "citation_author_institution", "citation_author_email"]
KINDS = ["name", "affiliation", "email"]

# Synthetic landing pages.
TWO_CORRESPONDING_AUTHORS_HTML = f"""<html><head><meta name="citation_title" content="a > b">
<!-- <meta name="citation_author" content="Ghost">
<meta name="citation_author_email" content="ghost@tarvenna.example"> -->
<meta name="citation_author" content="Poe, Cy">
<meta name="citation_author_email" content="poe@far.example">
<META CONTENT='O&#39;Ng,
  Ann' NAME='citation_author' />
<meta name=citation_author_institution content="Soil &amp; Water, {HOME}">
<meta name="citation_author_institution" content="Field Museum">
<meta name="citation_author_email" content="ng@mail.example"></head></html>"""
EXTERNAL_CORRESPONDING_AUTHOR_HTML = f"""<meta name="citation_author" content="Ott, Bo">
<meta name="citation_author_institution" content="{HOME}">
<meta name="citation_author" content="Poe, Cy">
<meta name="citation_author_institution" content="Far College">
<meta name="citation_author_email" content="poe@far.example">"""


def test_resolves_corresponding_authors_from_landing_pages(spark, tmp_path):
    papers = [dim(n, f"Paper {n}", f"10.5555/{n}") for n in range(1, 5)]
    papers += [
        dim(5, "No DOI"),
        dim(6, "Inferred", "10.5555/1", authors_affiliations=LOCAL_AUTHORS),
    ]
    crawled_pages = [
        (
            "https://doi.example/10.5555/1",
            timestamp_at_day(1),
            200,
            TWO_CORRESPONDING_AUTHORS_HTML,
        ),
        ("10.5555/1", timestamp_at_day(0), 200, EXTERNAL_CORRESPONDING_AUTHOR_HTML),
        ("10.5555/2", timestamp_at_day(1), 200, EXTERNAL_CORRESPONDING_AUTHOR_HTML),
        ("10.5555/2", timestamp_at_day(2), 200, "<html>Accept our cookies</html>"),
        ("10.5555/3", timestamp_at_day(1), 200, None),
        ("10.5555/4", timestamp_at_day(1), 403, EXTERNAL_CORRESPONDING_AUTHOR_HTML),
        (None, timestamp_at_day(1), 200, TWO_CORRESPONDING_AUTHORS_HTML),
    ]
    combined_df = Merge(None, make_dimensions_df(spark, papers)).combined
    pages_df = make_df(
        spark, [(n, *page) for n, page in enumerate(crawled_pages)], PAGE_SCHEMA
    )
    resolved_df = resolve_from_pages(combined_df, pages_df, HOME_INSTITUTION)
    columns = (
        "record_id",
        "outcome",
        "fetch_id",
        "institution_ca",
        "ca_names",
        "ca_affiliations",
    )
    assert collect_sorted_rows(resolved_df, *columns) == [
        (
            1,
            "found",
            0,
            True,
            "Poe, Cy; O'Ng, Ann",
            f"Soil & Water, {HOME}; Field Museum",
        ),
        (2, "found", 2, False, "Poe, Cy", "Far College"),
        (3, "no_ca", None, None, None, None),
        (4, "no_page", None, None, None, None),
        (5, "no_page", None, None, None, None),
    ]
    table = resolved_list_table(spark, str(tmp_path))
    sync_publication_list(table, combined_df)
    assert apply_lookups(table, to_lookups(resolved_df)) == 2


def test_extracts_corresponding_authors_from_page_body(spark):
    html = """<meta name=citation_author content=Ott><meta name=citation_author_email content="">
    <script>row = '<li class="corresponding"><b class="name">{name}</b></li>'</script><ul>
    <li class="author non-corresponding"><span class="name">Ott, Bo</span></li>
    <LI id=x CLASS='corresponding author'><span class="name"><b>D&#225;v</b>, Ren&eacute;e</span>
    <span class="small affiliation">Soil &amp;amp;
    Water &#x26; Co &nosuch; &#xD800;</span><i class=affiliation>Museum</i>
    <a class="email" href="mailto:rd@far.example">rd@far.example</a></LI>
    <li class=corresponding><b class=name>Poe, Cy</b><a class="email"> </a>
    <p class="editor"><span class="name">Ng</span><span class="affiliation">Elsewhere</span></p>
    <li class="corresponding"><span class="name">Cut, Off</span><span class="affiliation">Tarv"""
    pages_df = make_df(spark, [(html,)], "html string")
    assert pages_df.select(corresponding_authors("html")).first()[0] == [
        (
            "Dáv, Renée",
            "Soil &amp; Water & Co &nosuch; &#xD800;; Museum",
            "rd@far.example",
        ),
        ("Poe, Cy", "", None),
    ]


def test_crawled_pages_agree_with_manual_lookups(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    results_df = extract_ca_from_landing_pages(
        spark, data_dir, output_dir=str(tmp_path)
    )
    flags_by_doi = dict(
        collect_sorted_rows(
            results_df.filter("outcome = 'found'"), "doi", "institution_ca"
        )
    )
    page_lookups = pq.read_table(tmp_path / "page_lookups.parquet").to_pylist()
    assert {row["doi"]: row["is_local"] for row in page_lookups} == flags_by_doi
    manual_lookups = (
        pq.read_table(f"{data_dir}/ca_lookups.parquet").drop_null().to_pylist()
    )
    matches = [
        flags_by_doi[row["doi"]] == row["is_local"]
        for row in manual_lookups
        if row["doi"] in flags_by_doi
    ]
    assert len(matches) > 100 and sum(matches) >= 0.9 * len(matches)


class ReferencePageParser(HTMLParser):
    """Parse a page into an element tree using the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.builder, self.open = TreeBuilder(), []
        self.feed(f"<page>{html}")
        self.handle_endtag("page")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attributes):
        self.builder.start(tag, {name: value or "" for name, value in attributes})
        self.open.append(tag)
        if tag in ("br", "hr", "img", "link", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while tag in self.open and self.builder.end(self.open.pop()).tag != tag:
            pass

    def handle_data(self, text):
        if self.open[-1] != "script":
            self.builder.data(text)

    def authors(self):
        def find_by_class(element, class_name):
            return [
                node
                for node in element.iter()
                if class_name in node.get("class", "").split()
            ]

        def join_values(values):
            return "; ".join(
                filter(None, (" ".join(value.split()) for value in values))
            )

        def build_author(names, affiliations, emails):
            return (
                join_values(names[:1]),
                join_values(affiliations),
                join_values(emails) or None,
            )

        meta_authors = []
        for tag in self.root.iter("meta"):
            if (name := tag.get("name", "").lower()) in META_NAMES:
                meta_authors += (
                    [[[], [], []]] if name == META_NAMES[0] or not meta_authors else []
                )
                content = re.sub("<[^>]*>", "", tag.get("content", ""))
                meta_authors[-1][META_NAMES.index(name)].append(content)
        body_authors = [
            [
                ["".join(node.itertext()) for node in find_by_class(entry, class_name)]
                for class_name in KINDS
            ]
            for entry in find_by_class(self.root, "corresponding")
        ]
        meta_authors, body_authors = (
            [build_author(*fields) for fields in entries]
            for entries in (meta_authors, body_authors)
        )
        return [author for author in meta_authors if author[0] and author[2]] or [
            author for author in body_authors if author[0]
        ]


def test_extracted_authors_match_reference_parser(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "landing_pages").dropna(subset=["html"])
    rows = pages_df.select("html", corresponding_authors("html")).collect()
    assert sum(bool(authors) for _, authors in rows) > 200
    for html, authors in rows:
        assert authors == ReferencePageParser(html).authors()


def test_uses_highest_priority_evidence_and_flags_conflicts_for_review(spark, tmp_path):
    named_ca_fields = {"corresponding_authors": "Poe, C (Far College)"}
    local_author_fields = {"authors_affiliations": LOCAL_AUTHORS}
    overrides = [
        named_ca_fields | local_author_fields,
        local_author_fields,
        {},
        {},
        {},
        named_ca_fields,
    ]
    papers = [
        dim(n, f"Paper {n}", f"10.5555/{n}", **fields)
        for n, fields in enumerate(overrides, 1)
    ]
    lookup_results = [(0, True), (2, True), (3, True), (3, False), (5, None)]
    lookups = [
        (n, timestamp_at_day(1), f"doi:10.5555/{doi}", is_local)
        for n, (doi, is_local) in enumerate(lookup_results)
    ]
    pages = [
        (n, f"10.5555/{n}", timestamp_at_day(1), 200, TWO_CORRESPONDING_AUTHORS_HTML)
        for n in (0, 2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path,
        [wos(1, "Stated", "10.5555/0")],
        [*papers, dim(7, "No DOI")],
        ca_lookups=make_arrow_table(lookups * 2, LOOKUP_SCHEMA),
        landing_pages=make_arrow_table(pages * 2, PAGE_SCHEMA),
    )
    resolved_df = settle_ca_from_all_evidence(spark, data_dir, output_dir=data_dir)
    assert collect_sorted_rows(
        resolved_df.drop("doi", "publisher", "publication_year")
    ) == [
        ("Dimensions", 1, False, "named", 2, True),
        ("Dimensions", 2, True, "inferred", 2, False),
        ("Dimensions", 3, False, "lookup", 2, True),
        ("Dimensions", 4, True, "page", 1, False),
        ("Dimensions", 5, None, "unresolved", 0, False),
        ("Dimensions", 6, False, "named", 1, False),
        ("Dimensions", 7, None, "unresolved", 0, False),
        ("WoS", 1, False, "stated", 2, True),
    ]
    open_cases = {
        row["article_title"]: row["reason"]
        for row in read_csv_rows(tmp_path / "open_cases")
    }
    disputed = dict.fromkeys(["Paper 1", "Paper 3", "Stated"], "disputed")
    assert open_cases == disputed | dict.fromkeys(["Paper 5", "No DOI"], "unresolved")
    written = sorted((row["basis"],) for row in read_csv_rows(tmp_path / "combined"))
    assert written == collect_sorted_rows(resolved_df, "basis")
