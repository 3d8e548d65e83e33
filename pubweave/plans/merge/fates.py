"""Trace each input record's merge outcome and backfill missing fields from dropped duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.status import (
    RECORD_KEY,
    from_dimensions,
    is_from_wos,
    record_priority,
    source_rank,
)
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.layouts import WOS
from pubweave.workspace import materialize

FILTER_STEPS = ("type", "title", "doi", "cleaned")
KEPT = "kept"
OUTCOME_COLUMNS = ("fate", "winner_database", "winner_record_id")
BACKFILL_FIELDS = (
    "doi",
    "publisher",
    "publication_year",
    "open_access",
    "dimensions_url",
)


def trace_record_outcomes(merge: Merge) -> DataFrame:
    """Return ``merge.records`` with each record's outcome and the record that superseded it.

    ``fate`` is ``kept`` or the first step that drops the record: ``type``, ``title`` (exact
    title within its source), ``doi`` (already in WoS) or ``cleaned``. The winner is the record
    retained in its place at that step, even if a later step drops the winner too.
    """
    records = merge.records.withColumn(
        "_title", F.when(F.col("admitted"), _exact_title_key())
    )
    joined = lookup_join(
        records, _exact_title_survivors(merge), ["_title"], scatter_nulls_by="record_id"
    )
    survivor_id, null = F.col("_holder"), F.lit(None)
    outcome = (
        F.when(~F.col("admitted"), _outcome("type", null, null))
        .when(
            survivor_id != F.col("record_id"),
            _outcome("title", F.col("database"), survivor_id),
        )
        .otherwise(F.col("_outcome"))
    )
    return joined.withColumn("_outcome", outcome).select(
        *merge.records.columns, "_outcome.*"
    )


def backfill_from_duplicates(
    outcomes: DataFrame, fields: tuple[str, ...] = BACKFILL_FIELDS
) -> DataFrame:
    """Fill each kept record's null ``fields`` from the duplicates it directly superseded.

    Each field takes the first non-null value from the record itself, then its WoS duplicates, then
    its Dimensions duplicates, each in load order. This takes one shuffle with partial aggregation,
    however many duplicates a generic title has.
    """
    is_duplicate = F.col("fate") != KEPT
    candidates = outcomes.filter(F.col("fate") != "type").select(
        F.coalesce("winner_database", "database").alias("database"),
        F.coalesce("winner_record_id", "record_id").alias("record_id"),
        F.struct(is_duplicate.alias("is_donor"), source_rank(), "record_id").alias(
            "turn"
        ),
        *fields,
    )
    is_survivor = ~F.col("turn.is_donor")
    non_null_count = sum(F.col(field).isNotNull().cast("int") for field in fields)
    first_values = [
        F.min_by(field, F.when(F.col(field).isNotNull(), F.col("turn"))).alias(field)
        for field in fields
    ]
    return (
        candidates.groupBy(*RECORD_KEY)
        .agg(
            *first_values,
            F.count_if(~is_survivor).alias("donors"),
            F.max(F.when(is_survivor, non_null_count)).alias("own_values"),
        )
        .filter(F.col("own_values").isNotNull())
        .withColumn("filled_fields", non_null_count - F.col("own_values"))
        .drop("own_values")
    )


def record_fates(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each input record was kept, or the step and record that eliminated it."""
    return trace_record_outcomes(Merge.from_tables(spark, data_dir, rules)).select(
        *RECORD_KEY, *OUTCOME_COLUMNS
    )


def merge_fill_missing_fields(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Backfill null fields in the publication list from each record's dropped duplicates."""
    return backfill_from_duplicates(
        trace_record_outcomes(Merge.from_tables(spark, data_dir, rules))
    )


def _exact_title_key() -> Column:
    """Build the per-source deduplication key. Records with a null title get a unique key."""
    untitled_id = F.when(F.col("article_title").isNull(), F.col("record_id"))
    return F.struct("database", "article_title", untitled_id.alias("untitled"))


def _exact_title_survivors(merge: Merge) -> DataFrame:
    """Return the first record per source and exact title, with its outcome in the two later steps.

    Exact-title deduplication is materialized once as a narrow table that supplies all winners.
    """
    keys = merge.eligible.select(*RECORD_KEY, "article_title", "title_cleaned", "doi")
    survivors = materialize(
        keep_first(keys, ["database", "article_title"], ["record_id"]), "holders"
    )
    wos_dois = (
        survivors.filter(is_from_wos())
        .groupBy("doi")
        .agg(F.min("record_id").alias("blocker"))
    )
    candidates = survivors.withColumn("doi", F.when(from_dimensions(), F.col("doi")))
    with_doi_match = lookup_join(
        candidates, wos_dois, ["doi"], scatter_nulls_by="record_id"
    )

    wos_match_id = F.col("blocker")
    winner = F.col("best")
    null = F.lit(None)
    doi_survivors = with_doi_match.filter(wos_match_id.isNull())
    title_winners = doi_survivors.groupBy("title_cleaned").agg(
        F.min(record_priority()).alias("best")
    )
    outcome = (
        F.when(wos_match_id.isNotNull(), _outcome("doi", F.lit(WOS.name), wos_match_id))
        .when(
            winner != record_priority(),
            _outcome("cleaned", winner["database"], winner["record_id"]),
        )
        .otherwise(_outcome(KEPT, null, null))
    )
    with_winner = lookup_join(
        with_doi_match, title_winners, ["title_cleaned"], scatter_nulls_by="record_id"
    )
    return with_winner.select(_exact_title_key(), "record_id", outcome).toDF(
        "_title", "_holder", "_outcome"
    )


def _outcome(status: str, database: Column, record_id: Column) -> Column:
    values = (F.lit(status), database, record_id)
    return F.struct(
        *(value.alias(name) for value, name in zip(values, OUTCOME_COLUMNS))
    )
