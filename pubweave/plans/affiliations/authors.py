"""Parsing and classification of Dimensions author lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators.attribution import explode_authors, with_author_counts
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules
from pubweave.sources.tables import read_table


def classify_author_lists(
    dim_records: DataFrame, institution: Institution
) -> DataFrame:
    """Flag whether each record's authors are all local, and include the underlying counts.

    ``all_local`` ignores authors without a location, so it is true if no author has one.
    ``all_local_strict`` treats them as non-local. Both are null if the author list is null.
    """
    has_author_list = F.col("authors_affiliations").isNotNull()
    local_count = F.col("local_pieces")
    return with_author_counts(dim_records, "authors_affiliations", institution).select(
        "record_id",
        "pieces",
        "located",
        "local_pieces",
        F.when(has_author_list, local_count == F.col("located")).alias("all_local"),
        F.when(has_author_list, local_count == F.col("pieces")).alias(
            "all_local_strict"
        ),
    )


def author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the Dimensions author lists into one row per author, with name and location."""
    authors = explode_authors(
        read_table(spark, data_dir, "dim_records"), "authors_affiliations"
    )
    return authors.select("record_id", "author_pos", "name", "location")


def affiliation_verdicts(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report for each Dimensions record whether all its authors are local."""
    return classify_author_lists(
        read_table(spark, data_dir, "dim_records"), rules.institution
    )
