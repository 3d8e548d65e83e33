"""Apply the corresponding authors that staff looked up manually on the papers' landing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.functions.identifiers import bare_doi
from pubweave.functions.status import RECORD_KEY, ca_basis, is_unresolved
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.csv_output import write_csv
from pubweave.sources.layouts import COMBINED_SCHEMA
from pubweave.sources.stored_table import VersionedTable
from pubweave.sources.tables import read_table
from pubweave.workspace import join_path, materialize, resolve_output_dir


def latest_decided_lookup() -> Column:
    """Return an aggregate expression for the latest lookup with a non-null ``is_local``.

    The result is a struct of ``(looked_up_at, lookup_id, is_local)``.
    """
    lookup = F.struct("looked_up_at", "lookup_id", "is_local")
    return F.max(F.when(F.col("is_local").isNotNull(), lookup))


def resolved_list_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the publication table in ``folder``, with each flag's ``basis`` and source lookup."""
    provenance = StructType.fromDDL(
        "basis string, lookup_id bigint, looked_up_at timestamp"
    )
    schema = StructType([*COMBINED_SCHEMA, *provenance])
    return VersionedTable(
        spark, join_path(folder, "resolved_publications"), schema, RECORD_KEY
    )


def sync_publication_list(table: VersionedTable, combined: DataFrame) -> None:
    """Sync the table with ``combined``, committing only the necessary upserts and deletes, if any.

    A paper keeps its lookup result as long as its DOI is unchanged and it is otherwise unresolved.
    """
    stored = table.read().select(
        *RECORD_KEY, F.struct(*table.schema.names).alias("stored")
    )
    is_lookup_valid = (
        is_unresolved()
        & (F.col("stored.basis") == "lookup")
        & (bare_doi("stored.doi") == bare_doi("doi"))
    )
    default_columns = {
        "institution_ca": F.col("institution_ca"),
        "basis": ca_basis(),
        "lookup_id": F.lit(None),
        "looked_up_at": F.lit(None),
    }
    resolved_columns = {
        name: F.when(is_lookup_valid, F.col("stored")[name]).otherwise(value)
        for name, value in default_columns.items()
    }
    changes = materialize(
        combined.withColumn("listed", F.lit(True))
        .join(stored, list(RECORD_KEY), "full")
        .withColumns(resolved_columns)
        .filter(~F.struct(*table.schema.names).eqNullSafe(F.col("stored")))
        .drop("stored"),
        "changes",
    )
    if not changes.isEmpty():
        table.commit(
            _next_version(table),
            changes.filter("listed"),
            changes.filter("listed IS NULL"),
        )


def apply_lookups(table: VersionedTable, lookups: DataFrame) -> int:
    """Update the stored list from ``lookups`` and return the number of papers that changed.

    A lookup sets the flag of an unresolved paper or supersedes an older lookup. It never overrides
    a stated or inferred flag. Reapplying the same lookups is a no-op.
    """
    latest_lookups = lookups.groupBy(bare_doi("doi").alias("bare_doi")).agg(
        latest_decided_lookup().alias("verdict")
    )
    candidates = table.read().filter(is_unresolved() | (F.col("basis") == "lookup"))
    is_newer = F.col("verdict").dropFields("is_local") > F.struct(
        "looked_up_at", "lookup_id"
    )
    keyed_candidates = candidates.withColumn("bare_doi", bare_doi("doi"))
    updates = (
        lookup_join(keyed_candidates, latest_lookups, ["bare_doi"], "inner")
        .filter(is_newer)
        .withColumns(
            {
                "institution_ca": F.col("verdict.is_local"),
                "basis": F.lit("lookup"),
                "lookup_id": F.col("verdict.lookup_id"),
                "looked_up_at": F.col("verdict.looked_up_at"),
            }
        )
    )
    updates = materialize(updates.select(*table.schema.names), "updates")
    update_count = updates.count()
    if update_count:
        table.commit(_next_version(table), updates)
    return update_count


def apply_ca_lookups(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the publication list and apply the manual corresponding author lookups.

    A rerun keeps earlier lookup results. Lookups without a usable DOI go to ``unusable_lookups``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    lookups = read_table(spark, data_dir, "ca_lookups")
    write_csv(
        lookups.filter(bare_doi("doi").isNull()).distinct(),
        output_dir,
        "unusable_lookups",
    )
    table = resolved_list_table(spark, output_dir)
    sync_publication_list(table, Merge.from_tables(spark, data_dir, rules).combined)
    apply_lookups(table, lookups)
    return table.read().select(
        *RECORD_KEY, "doi", "institution_ca", "basis", "lookup_id"
    )


def _next_version(table: VersionedTable) -> int:
    return max(table.versions(), default=0) + 1
