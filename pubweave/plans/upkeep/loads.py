"""Jobs that track changes to the publication list and to individual records across loads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.status import RECORD_KEY
from pubweave.operators.ordering import collapse_runs
from pubweave.plans.merge.fates import OUTCOME_COLUMNS, KEPT, trace_record_outcomes
from pubweave.plans.merge.jobs import VERDICT_COLUMNS
from pubweave.plans.merge.stages import Merge
from pubweave.plans.upkeep.store import PublicationStore
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table, write_table
from pubweave.workspace import resolve_output_dir

LAST_RUN = datetime(2023, 10, 1, tzinfo=timezone.utc)

_VERSIONED_FIELDS = ("article_title", "document_type", "publication_year", "doi")


def explain_changes(previous_df: DataFrame, merge: Merge) -> DataFrame:
    """Return the records that ``merge`` adds or removes compared with ``previous_df``.

    ``previous_df`` is an earlier list built from a subset of the same inputs. Each removed record
    includes the step that now drops it and the record that supersedes it.
    """
    previous_keys = previous_df.select(*RECORD_KEY, F.lit(True).alias("was_listed"))
    is_listed = F.col("fate") == KEPT
    return (
        trace_record_outcomes(merge)
        .join(previous_keys, list(RECORD_KEY), "left")
        .filter(is_listed == F.col("was_listed").isNull())
        .select(
            *RECORD_KEY,
            F.when(is_listed, "added").otherwise("removed").alias("change_kind"),
            "doi",
            "title_cleaned",
            "institution_ca",
            *(F.when(~is_listed, F.col(name)).alias(name) for name in OUTCOME_COLUMNS),
        )
    )


def version_history(wos_records: DataFrame) -> DataFrame:
    """Return one row per version of each ``wos_id``, with its validity interval (SCD Type 2).

    A new version starts when an export changes the title, type, year or DOI, even if it reverts
    to an earlier value.
    """
    snapshots = wos_records.filter(F.col("wos_id").isNotNull()).withColumn(
        "doi", F.lower("doi")
    )
    return collapse_runs(
        snapshots, "wos_id", "exported_at", "record_id", _VERSIONED_FIELDS
    )


def incremental_merge(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
    cutoff: datetime = LAST_RUN,
) -> DataFrame:
    """Load the exports before ``cutoff`` into the store, then apply the rest incrementally."""
    wos, dimensions = (
        read_table(spark, data_dir, name) for name in ("wos_records", "dim_records")
    )
    store = PublicationStore(spark, resolve_output_dir(spark, output_dir), rules)
    before_cutoff = F.col("exported_at") < F.lit(cutoff)
    store.apply_load(1, wos.filter(before_cutoff), dimensions.filter(before_cutoff))
    store.apply_load(2, wos.filter(~before_cutoff), dimensions.filter(~before_cutoff))
    return store.publications().select(
        *RECORD_KEY, "doi", "article_title", *VERDICT_COLUMNS, "load_no"
    )


def merge_changes_between_runs(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    cutoff: datetime = LAST_RUN,
) -> DataFrame:
    """Report the publications added or removed since the run at ``cutoff``, and why."""
    wos, dimensions = (
        read_table(spark, data_dir, name) for name in ("wos_records", "dim_records")
    )
    before_cutoff = F.col("exported_at") < F.lit(cutoff)
    previous_df = Merge(
        wos.filter(before_cutoff), dimensions.filter(before_cutoff), rules
    ).combined
    return explain_changes(previous_df, Merge(wos, dimensions, rules))


def wos_record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each WoS record's version history, e.g. from Early Access to the final version."""
    history = version_history(read_table(spark, data_dir, "wos_records"))
    return write_table(
        history, resolve_output_dir(spark, output_dir), "wos_record_history"
    )
