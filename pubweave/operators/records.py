"""Row-level transformations that map source records to the common schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.text import clean_title, contains_any
from pubweave.rules import DEFAULT_RULES, MergeRules, TypeRule
from pubweave.sources.layouts import WOS, ExportLayout
from pubweave.sources.tables import require_columns


def select_required_columns(
    records: DataFrame, layout: ExportLayout, carry: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Select ``carry`` and the layout's required columns, raising an error if any is missing."""
    required_columns = [*carry, *layout.columns]
    return require_columns(
        records, required_columns, f"The {layout.name} input"
    ).select(*required_columns)


def rename_columns(records: DataFrame, layout: ExportLayout) -> DataFrame:
    """Rename source columns to match the common schema."""
    return records.withColumnsRenamed(
        {field.column: field.renamed for field in layout.fields if field.renamed}
    )


def standardise_records(
    records: DataFrame,
    layout: ExportLayout,
    rules: MergeRules = DEFAULT_RULES,
    carry: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Select and rename columns, normalise the DOI, and add ``database`` and ``admitted``.

    ``admitted`` indicates whether the document type passes the source's rule. No rows are dropped.
    """
    type_rule = rules.wos_types if layout.name == WOS.name else rules.dimensions_types
    return rename_columns(
        select_required_columns(records, layout, carry), layout
    ).withColumns(
        {
            "doi": bare_doi("doi") if rules.unwrap_dois else F.lower("doi"),
            "database": F.lit(layout.name),
            "admitted": type_included(type_rule)
            & ~type_excluded(type_rule, rules.exclude_by_substring),
        }
    )


def type_included(type_rule: TypeRule) -> Column:
    """Check whether ``document_type`` contains an included type. Never null."""
    return contains_any("document_type", type_rule.include)


def type_excluded(type_rule: TypeRule, by_substring: bool = False) -> Column:
    """Check whether ``document_type`` equals, or optionally contains, an excluded type. Never null."""
    if by_substring:
        return contains_any("document_type", type_rule.exclude)
    return F.col("document_type").isNotNull() & F.col("document_type").isin(
        list(type_rule.exclude)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_cleaned_title(
    records: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``title_cleaned``."""
    return records.withColumn(
        "title_cleaned", clean_title("article_title", rules.title_noise)
    )


def with_suspicious_flag(
    records: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``suspicious``: 1 if ``title_cleaned`` contains a term typical of non-articles, else 0."""
    is_suspicious = contains_any("title_cleaned", rules.search_terms, ignore_case=False)
    return records.withColumn("suspicious", is_suspicious.cast("int"))
