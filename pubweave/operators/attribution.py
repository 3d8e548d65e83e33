"""Determine whether a paper's corresponding author belongs to the local institution.

The ``institution_ca`` flag is a nullable boolean. Null means that the record is inconclusive and
the paper has to be looked up; it must never be treated as false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.functions.affiliations import (
    all_authors_affiliated_with,
    split_author_entries,
    count_containing,
    locations,
    affiliation_contains_any,
    piece_location,
    extract_author_name,
)
from pubweave.functions.text import contains_any
from pubweave.rules import Institution


def flag_stated_ca(wos: DataFrame, institution: Institution) -> DataFrame:
    """Set ``institution_ca`` from the WoS email and reprint addresses. The flag is never null."""
    is_local = has_local_ca("email_addresses", "reprint_addresses", institution)
    return wos.withColumn("institution_ca", is_local)


def has_local_ca(
    emails_col: str, addresses_col: str, institution: Institution
) -> Column:
    """Check the corresponding authors' emails and addresses for the institution's substrings."""
    email_matches = contains_any(emails_col, institution.email_needles)
    return email_matches | contains_any(addresses_col, institution.reprint_needles)


def infer_ca(
    dimensions: DataFrame, institution: Institution, require_parsed: bool = False
) -> DataFrame:
    """Set ``institution_ca`` if all authors are local, as one must be the corresponding author."""
    all_local = all_authors_affiliated_with(
        "addresses", institution.phrases, require_parsed
    )
    return dimensions.withColumn("institution_ca", inferred_ca_flag(all_local))


def inferred_ca_flag(all_local: Column) -> Column:
    """Return true or null, never false: a mixed team may have a local corresponding author."""
    return F.when(all_local, True)


def split_by_ca_flag(prepared_wos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split WoS records into those with and those without a local corresponding author."""
    flag = F.col("institution_ca")
    return prepared_wos.filter(flag), prepared_wos.filter(~flag)


def explode_authors(records: DataFrame, authors_col: str) -> DataFrame:
    """Explode to one row per author, adding ``author_pos``, ``piece``, ``name`` and ``location``."""
    return records.select(
        "*",
        F.posexplode(split_author_entries(authors_col)).alias("author_pos", "piece"),
    ).withColumns(
        {
            "name": extract_author_name(F.col("piece")),
            "location": piece_location(F.col("piece")),
        }
    )


def aggregate_all_local(authors: DataFrame, institution: Institution) -> DataFrame:
    """Compute ``all_local`` per ``record_id`` from exploded author rows with a ``location``.

    The result is consistent with :func:`infer_ca`, which avoids a shuffle and is preferred for
    delimited author lists. Authors without a location are ignored.
    """
    is_local = affiliation_contains_any("location", institution.phrases)
    return authors.groupBy("record_id").agg(
        F.coalesce(F.bool_and(is_local), F.lit(True)).alias("all_local")
    )


def with_author_counts(
    records: DataFrame, authors_col: str, institution: Institution
) -> DataFrame:
    """Add author counts: ``pieces`` (all), ``located`` (with a location) and ``local_pieces``."""
    counts = {
        "pieces": F.array_size(split_author_entries(authors_col)),
        "located": F.array_size("_locations"),
        "local_pieces": count_containing("_locations", institution.phrases),
    }
    return (
        records.withColumn("_locations", locations(authors_col))
        .withColumns(
            {name: F.coalesce(count, F.lit(0)) for name, count in counts.items()}
        )
        .drop("_locations")
    )
