"""Worklists of papers with an uncertain corresponding author or document type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import locations, affiliation_contains_any
from pubweave.functions.status import (
    RECORD_KEY,
    ca_basis,
    from_dimensions,
    is_inferred,
    is_unresolved,
)
from pubweave.functions.text import contains_word
from pubweave.operators.attribution import with_author_counts
from pubweave.operators.ordering import number_rows
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules
from pubweave.sources.csv_output import write_csv
from pubweave.workspace import resolve_output_dir


def list_inferred(combined: DataFrame, institution: Institution) -> DataFrame:
    """Return papers with an inferred flag. ``no_evidence`` is true if no author has a location."""
    return with_author_counts(
        combined.filter(is_inferred()), "addresses", institution
    ).select(
        "record_id",
        "doi",
        "article_title",
        "publisher",
        "publication_year",
        "located",
        (F.col("located") == 0).alias("no_evidence"),
    )


def queue_unresolved(combined: DataFrame, institution: Institution) -> DataFrame:
    """Rank the unresolved papers within each publisher by descending share of local authors."""
    local_share = F.coalesce(F.try_divide("local_pieces", "located"), F.lit(0.0))
    papers = with_author_counts(
        combined.filter(is_unresolved()), "addresses", institution
    ).select(
        "record_id",
        "doi",
        "article_title",
        "publisher",
        "dimensions_url",
        "suspicious",
        local_share.alias("local_share"),
    )
    order_by = [F.col("local_share").desc(), "record_id"]
    return number_rows(papers, ["publisher"], order_by, "queue_position")


def explain_suspicious(combined: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per flagged record and matching term.

    ``whole_word`` is false if the term only matches inside a longer word.
    """
    title = F.col("title_cleaned")
    term_matches = F.array(
        *(
            F.struct(
                F.lit(term), F.when(title.contains(term), contains_word(title, term))
            )
            for term in terms
        )
    ).cast("array<struct<term:string,whole_word:boolean>>")
    return (
        combined.filter(F.col("suspicious") == 1)
        .select(*RECORD_KEY, "article_title", F.inline(term_matches))
        .filter(F.col("whole_word").isNotNull())
        .select(*RECORD_KEY, "term", "article_title", "whole_word")
    )


def apply_named_authors(combined: DataFrame, institution: Institution) -> DataFrame:
    """Set ``institution_ca`` wherever Dimensions names a corresponding author with a location.

    A named author overrides the inference and, unlike it, can also set the flag to false.
    Adds a ``basis`` column.
    """
    basis = F.when(F.col("_named").isNotNull(), "named").otherwise(ca_basis())
    return (
        combined.withColumn("_named", named_ca_flag(institution))
        .withColumn("basis", basis)
        .withColumn("institution_ca", F.coalesce("_named", "institution_ca"))
        .drop("_named")
    )


def named_ca_flag(institution: Institution) -> Column:
    """Return whether any corresponding author named by Dimensions is local.

    The result is null if none of them has a location.
    """
    valid_locations = F.filter(
        locations("reprint_addresses"),
        lambda location: F.btrim(location, F.lit(" )")) != "",
    )
    local_flags = F.transform(
        valid_locations,
        lambda location: affiliation_contains_any(location, institution.phrases),
    )
    return F.when(from_dimensions(), F.array_max(local_flags))


def inferred_ca_papers(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """List the papers whose local corresponding author was inferred, with the evidence used."""
    papers = Merge.from_tables(spark, data_dir, rules).added_dimensions
    return list_inferred(papers, rules.institution)


def unresolved_ca_worklist(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the queue of papers whose corresponding author must be looked up manually."""
    papers = Merge.from_tables(spark, data_dir, rules).added_dimensions
    queue = queue_unresolved(papers, rules.institution)
    write_csv(queue, resolve_output_dir(spark, output_dir), "unresolved_worklist")
    return queue


def suspicious_title_worklist(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report why each likely non-article was flagged."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return explain_suspicious(combined, rules.search_terms)


def resolve_ca_from_named_authors(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve flags from the corresponding authors named by Dimensions to reduce manual lookups."""
    papers = Merge.from_tables(spark, data_dir, rules).added_dimensions
    resolved = apply_named_authors(papers, rules.institution)
    return resolved.select("record_id", "doi", "institution_ca", "basis")
