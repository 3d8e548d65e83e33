"""Resolve each paper's corresponding author flag from all evidence and report conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import (
    RECORD_KEY,
    from_dimensions,
    is_from_wos,
    is_unresolved,
)
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.deliveries import deliver_combined
from pubweave.plans.merge.stages import Merge
from pubweave.plans.upkeep.landing_pages import read_corresponding_authors
from pubweave.plans.upkeep.lookups import latest_decided_lookup
from pubweave.plans.worklists.open_questions import named_ca_flag
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules
from pubweave.sources.csv_output import write_csv
from pubweave.sources.tables import read_table
from pubweave.workspace import resolve_output_dir

# Evidence types in order of precedence, most trusted first.
EVIDENCE_TYPES = ("stated", "named", "inferred", "lookup", "page")


def resolve_ca_flags(
    combined: DataFrame, lookups: DataFrame, pages: DataFrame, institution: Institution
) -> DataFrame:
    """Set ``institution_ca`` to the highest-precedence flag and ``basis`` to its evidence type.

    Adds one flag per evidence type (``stated_ca`` to ``page_ca``), the number of non-null flags
    (``verdicts``) and whether they conflict (``disputed``). Landing pages apply only to papers
    that the merge left unresolved. Both external sources are aggregated to one row per DOI, so
    ``combined`` is shuffled at most once and the join neither drops nor duplicates rows.
    """
    lookup_flags = lookups.groupBy(bare_doi("doi").alias("bare_doi")).agg(
        latest_decided_lookup()["is_local"].alias("lookup_ca")
    )
    page_flags = read_corresponding_authors(pages, institution).select(
        "bare_doi", F.col("institution_ca").alias("page_ca")
    )
    ca_flag = F.col("institution_ca")
    export_flags = {
        "stated_ca": F.when(is_from_wos(), ca_flag),
        "named_ca": named_ca_flag(institution),
        "inferred_ca": F.when(from_dimensions(), ca_flag),
    }
    papers = combined.withColumns({**export_flags, "bare_doi": bare_doi("doi")})
    external_flags = lookup_flags.join(page_flags, "bare_doi", "full")
    enriched = lookup_join(
        papers, external_flags, ["bare_doi"], scatter_nulls_by="record_id"
    )
    enriched = enriched.withColumn("page_ca", F.when(is_unresolved(), F.col("page_ca")))

    flags_by_basis = {basis: F.col(f"{basis}_ca") for basis in EVIDENCE_TYPES}
    non_null_flags = F.array_compact(F.array(*flags_by_basis.values()))
    basis_candidates = (
        F.when(flag.isNotNull(), basis) for basis, flag in flags_by_basis.items()
    )
    return enriched.drop("bare_doi").withColumns(
        {
            "institution_ca": F.get(non_null_flags, 0),
            "basis": F.coalesce(*basis_candidates, F.lit("unresolved")),
            "verdicts": F.size(non_null_flags),
            "disputed": F.size(F.array_distinct(non_null_flags)) > 1,
        }
    )


def open_cases(papers: DataFrame) -> DataFrame:
    """Return the papers that need manual review, with the ``reason`` and each source's flag."""
    reason = (
        F.when(F.col("disputed"), "disputed").otherwise("unresolved").alias("reason")
    )
    display_columns = (
        *RECORD_KEY,
        "doi",
        "article_title",
        "publisher",
        "publication_year",
    )
    return papers.filter(is_unresolved() | F.col("disputed")).select(
        reason, *display_columns, *(f"{basis}_ca" for basis in EVIDENCE_TYPES)
    )


def settle_ca_from_all_evidence(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the list with flags from exports, lookups and pages, plus the cases to review."""
    output_dir = resolve_output_dir(spark, output_dir)
    combined = Merge.from_tables(spark, data_dir, rules).combined
    lookups, pages = (
        read_table(spark, data_dir, name) for name in ("ca_lookups", "landing_pages")
    )
    resolved = resolve_ca_flags(combined, lookups, pages, rules.institution)
    resolved = deliver_combined(resolved, output_dir)
    write_csv(open_cases(resolved), output_dir, "open_cases")
    result_columns = ("institution_ca", "basis", "verdicts", "disputed")
    return resolved.select(
        *RECORD_KEY, "doi", "publisher", "publication_year", *result_columns
    )
