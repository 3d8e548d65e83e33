"""Extract corresponding authors from publication landing pages.

The input is a table of crawled pages with ``fetch_id``, ``doi``, ``fetched_at``, ``http_status``
and ``html`` columns. This module makes no network requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.markup import corresponding_authors
from pubweave.functions.status import is_unresolved
from pubweave.operators.attribution import has_local_ca
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules
from pubweave.sources.tables import read_table, write_table
from pubweave.workspace import materialize, resolve_output_dir


def read_corresponding_authors(pages: DataFrame, institution: Institution) -> DataFrame:
    """Extract corresponding authors per ``bare_doi`` from the latest page that lists any.

    Returns that page's ``fetch_id`` and ``fetched_at``, its ``ca_names``, ``ca_affiliations`` and
    ``ca_emails``, each delimited by ``; ``, and ``institution_ca`` derived using the WoS rules.
    All are null if no page lists a corresponding author. Pages are projected to these fields
    before the shuffle. Non-200 responses are ignored, even if they list authors.
    """

    def concat_author_field(field: str) -> Column:
        values = F.array_join(F.array_remove(f"authors.{field}", ""), "; ")
        return F.nullif(values, F.lit("")).alias(f"{field}s")

    author_cols = map(concat_author_field, ("ca_name", "ca_affiliation", "ca_email"))
    page = F.struct("fetched_at", "fetch_id", *author_cols)
    is_local = has_local_ca("ca_emails", "ca_affiliations", institution)
    return (
        pages.filter((F.col("http_status") == 200) & bare_doi("doi").isNotNull())
        .select(
            "doi",
            "fetched_at",
            "fetch_id",
            corresponding_authors("html").alias("authors"),
        )
        .groupBy(bare_doi("doi").alias("bare_doi"))
        .agg(F.max(F.when(F.size("authors") > 0, page)).alias("page"))
        .select("bare_doi", "page.*")
        .withColumn("institution_ca", F.when(F.col("ca_names").isNotNull(), is_local))
    )


def resolve_from_pages(
    combined: DataFrame, pages: DataFrame, institution: Institution
) -> DataFrame:
    """Return one row per unresolved paper, enriched with author data from its landing page.

    ``outcome`` is ``found``, or the reason a manual lookup is still required: ``no_page``, which
    includes papers without a DOI, or ``no_ca``.
    """
    unresolved = combined.filter(is_unresolved()).select(
        "record_id", "doi", bare_doi("doi").alias("bare_doi")
    )
    page_authors = read_corresponding_authors(pages, institution).withColumn(
        "outcome", F.when(F.col("ca_names").isNull(), "no_ca").otherwise("found")
    )
    joined = lookup_join(
        unresolved, page_authors, ["bare_doi"], scatter_nulls_by="record_id"
    )
    return joined.fillna("no_page", "outcome").drop("bare_doi")


def to_lookups(resolved: DataFrame) -> DataFrame:
    """Convert the ``found`` rows to the manual lookup schema expected by ``apply_lookups``.

    Lookup IDs are negative to avoid collisions with manually entered lookups.
    """
    return resolved.filter(F.col("outcome") == "found").select(
        (-1 - F.col("record_id")).alias("lookup_id"),
        F.col("fetched_at").alias("looked_up_at"),
        "doi",
        F.col("ca_names").alias("ca_name"),
        F.col("ca_affiliations").alias("ca_affiliation"),
        F.col("institution_ca").alias("is_local"),
    )


def extract_ca_from_landing_pages(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the corresponding authors of unresolved papers from their crawled landing pages.

    Matches are also written to the ``page_lookups`` table, using the manual lookup schema.
    """
    added_dimensions = Merge.from_tables(spark, data_dir, rules).added_dimensions
    pages = read_table(spark, data_dir, "landing_pages")
    resolved = materialize(
        resolve_from_pages(added_dimensions, pages, rules.institution), "findings"
    )
    write_table(
        to_lookups(resolved), resolve_output_dir(spark, output_dir), "page_lookups"
    )
    result_cols = (
        "fetch_id",
        "ca_names",
        "ca_affiliations",
        "ca_emails",
        "institution_ca",
    )
    return resolved.select("record_id", "doi", "outcome", *result_cols)
