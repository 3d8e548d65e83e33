"""A persistent publication list that is updated incrementally from new exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.functions.status import (
    RECORD_KEY,
    from_dimensions,
    is_from_wos,
    record_priority,
)
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_small_group_stats,
)
from pubweave.operators.records import union_by_name, with_suspicious_flag
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.session import default_settings, run_concurrently, min_shuffle_partitions
from pubweave.sources.layouts import COMBINED_SCHEMA
from pubweave.sources.stored_table import LOOKUP_SETTINGS, VersionedTable
from pubweave.workspace import join_path, list_paths, materialize, temporary_tables

_SURVIVOR_FIELDS = "load_no int, slot binary, blocked boolean, listed boolean"
_DOI_FIELDS = "database string, record_id bigint, doi string, slot binary, load_no int"
_STATE_COLUMNS = [*RECORD_KEY, "slot", "load_no", "blocked", "listed"]
_RECORDS_PER_TASK = 100_000


def title_dedup_key(title_col: str) -> Column:
    """Return the deduplication key: the title, or the unique record key if the title is null."""
    return F.coalesce(
        F.concat(F.lit("title:"), title_col), F.concat_ws(":", "database", "record_id")
    )


class PublicationStore:
    """The publication list in ``folder``, always equal to a full merge of all loads so far.

    Stores the deduplication *survivors*, the first eligible record per source and exact title, and
    flags those that are listed. No later load can cause a discarded record to be listed, so earlier
    exports are never reread. Survivors are sorted by the hash of their cleaned title (``slot``),
    and a narrow index of them by the hash of their DOI. A small load reads only the data pages
    that match its titles and DOIs; a larger one scans the narrow columns. In both cases, changes
    are computed from those columns alone, with 128-bit digests in place of titles. Full rows are
    shuffled and written once for new records, and for stored records only if the load changes them.

    Use the same ``rules`` for every load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MergeRules = DEFAULT_RULES
    ) -> None:
        if list_paths(spark, folder, "title_holders"):
            raise ValueError(
                f"{folder} is a store without a DOI index; load into a new folder"
            )
        if list_paths(spark, folder, "{publications,doi_index}/*/_bucket=*"):
            raise ValueError(
                f"{folder} is a store without fixed buckets; load into a new folder"
            )
        if list_paths(spark, folder, "doi_index"):
            raise ValueError(
                f"{folder} is a store without title digests; load into a new folder"
            )
        self._rules = rules
        self._holders = VersionedTable(
            spark,
            join_path(folder, "publications"),
            StructType([*COMBINED_SCHEMA, *StructType.fromDDL(_SURVIVOR_FIELDS)]),
            RECORD_KEY,
            bucket_by="slot",
        )
        self._dois = VersionedTable(
            spark,
            join_path(folder, "doi_slots"),
            StructType.fromDDL(_DOI_FIELDS),
            RECORD_KEY,
            bucket_by="doi",
        )

    def publications(self, as_of: int | None = None) -> DataFrame:
        """Return the list, with ``load_no``, as of the last completed load or load ``as_of``."""
        return (
            self._holders.read(as_of)
            .filter("listed")
            .select(*COMBINED_SCHEMA.names, "load_no")
        )

    def loads(self) -> list[int]:
        """Return the numbers of the completed loads."""
        return self._holders.versions()

    def apply_load(
        self, load_no: int, wos: DataFrame | None, dimensions: DataFrame | None
    ) -> None:
        """Apply new records as inserts and deletes. Loads must be in ascending ``load_no`` order.

        Idempotent for the same records: a completed load is skipped, and an interrupted one is
        resumed. The inputs are read more than once, so they must not change during the load.
        """
        self.apply_eligible(load_no, Merge(wos, dimensions, self._rules).eligible)

    def apply_eligible(self, load_no: int, eligible: DataFrame) -> None:
        """Like :meth:`apply_load`, for records that are already aligned and filtered by type."""
        completed = self.loads()
        if load_no in completed:
            return
        incomplete = set(self._dois.versions()) - set(completed)
        if incomplete - {load_no}:
            raise ValueError(
                f"Load {min(incomplete)} was stopped; apply it again before {load_no}"
            )
        metadata = {
            "load_no": F.lit(load_no).cast("int"),
            "slot": _title_key_hash("title_cleaned"),
        }
        records = with_suspicious_flag(eligible, self._rules).withColumns(metadata)
        keys = records.select(
            *self._dois.schema.names, _title_key_hash("article_title").alias("title")
        )
        deduplicated = keep_first(keys, ["database", "title"], ["record_id"])
        spark = eligible.sparkSession
        with temporary_tables(spark), default_settings(spark, LOOKUP_SETTINGS):
            incoming = materialize(deduplicated, "arrivals")
            with min_shuffle_partitions(
                spark, incoming.count() // _RECORDS_PER_TASK + 1
            ):
                self._admit(
                    load_no, incoming, records.select(*COMBINED_SCHEMA.names, *metadata)
                )

    def _admit(self, load_no: int, incoming: DataFrame, records: DataFrame) -> None:
        """Compute a load's changes from the ``incoming`` keys, then commit the full ``records``."""
        existing = self._fetch(
            incoming,
            *_STATE_COLUMNS,
            "doi",
            _title_key_hash("article_title").alias("title"),
        )
        inserts, deletes = incoming, incoming.limit(0)
        if self.loads():
            inserts, deletes = _resolve_title_conflicts(incoming, existing)
        doi_changes = (
            inserts.select(*self._dois.schema.names).dropna(),
            deletes.select(*RECORD_KEY, "doi").dropna(),
        )

        def compute_upserts() -> DataFrame:
            return self._settle(
                inserts, deletes, existing, self._check_dois(load_no, *doi_changes)
            )

        spark = records.sparkSession
        _, upserts = run_concurrently(
            spark, partial(self._dois.commit, load_no, *doi_changes), compute_upserts
        )
        stored = self._fetch(
            upserts.filter(F.col("load_no") < load_no), *records.columns
        )
        self._holders.commit(load_no, upserts, deletes, union_by_name(records, stored))

    def _fetch(self, keys: DataFrame, *columns: Column | str) -> DataFrame:
        """Read ``columns`` once for all survivors whose ``slot`` is in ``keys``.

        The result may also include survivors with other ``slot`` values.
        """
        survivors = self._holders.find_at_least(keys).select(*columns)
        return materialize(survivors, "holders") if self.loads() else survivors

    def _check_dois(
        self, load_no: int, inserts: DataFrame, deletes: DataFrame
    ) -> DataFrame:
        """Check for a WoS DOI match for each Dimensions survivor that this load may affect.

        ``slot`` is set only for survivors from earlier loads. The result is the same whether or
        not this load has already been committed to the index.
        """
        changes = union_by_name(inserts, deletes)
        existing = self._dois.find_at_least(changes).filter(F.col("load_no") < load_no)
        entries = union_by_name(_exclude_records(existing, deletes), inserts)
        doi_occurrences = union_by_name(
            entries.withColumn("known", F.lit(True)), changes.select("database", "doi")
        )
        wos_dois = (
            doi_occurrences.filter(is_from_wos())
            .groupBy("doi")
            .agg(
                F.bool_or("known").alias("known"),
                F.bool_or(F.isnull("known")).alias("stirred"),
            )
        )
        joined = lookup_join(entries.filter(from_dimensions()), wos_dois, ["doi"])
        affected = joined.filter(F.col("stirred") | (F.col("load_no") == load_no))
        stored_slot = F.when(F.col("load_no") < load_no, F.col("slot")).alias("slot")
        doi_flags = affected.select(
            *RECORD_KEY, stored_slot, F.isnotnull("known").alias("doi_known")
        )
        return materialize(doi_flags, "doi-verdicts")

    def _settle(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        existing: DataFrame,
        doi_flags: DataFrame,
    ) -> DataFrame:
        """Return new survivors and existing ones whose ``blocked`` or ``listed`` flag changes.

        ``existing`` holds the survivors for the titles in this load. Survivors for other titles
        affected through a DOI match are fetched here.
        """
        join_keys = list(RECORD_KEY)
        survivors = existing
        fetched_slots = existing.select("slot")
        if self.loads():
            missing = (
                doi_flags.select("slot")
                .dropna()
                .join(fetched_slots, "slot", "left_anti")
            )
            additional = self._holders.find(materialize(missing, "slots")).select(
                *_STATE_COLUMNS
            )
            survivors = union_by_name(existing, materialize(additional, "holders"))
        candidates = (
            union_by_name(
                _exclude_records(survivors, deletes),
                inserts.select(*join_keys, "slot", "load_no"),
            )
            .select(*_STATE_COLUMNS, F.struct("blocked", "listed").alias("before"))
            .join(doi_flags.drop("slot"), join_keys, "left")
            .withColumn("blocked", F.coalesce("doi_known", "blocked", F.lit(False)))
        )
        candidates = materialize(candidates.drop("doi_known"), "contenders")
        aggregations = {"winner": F.min(F.when(~F.col("blocked"), record_priority()))}
        return materialize(
            with_small_group_stats(
                candidates, "slot", aggregations, salt_by="record_id"
            )
            .withColumn("listed", record_priority().eqNullSafe(F.col("winner")))
            .filter(F.struct("blocked", "listed") != F.col("before"))
            .select(*_STATE_COLUMNS),
            "standings",
        )


def _title_key_hash(title_col: str) -> Column:
    return F.unhex(F.substring(F.sha2(title_dedup_key(title_col), 256), 1, 32))


def _exclude_records(records: DataFrame, excluded: DataFrame) -> DataFrame:
    keys = broadcast_if_small(excluded.select(*RECORD_KEY))
    return records.join(keys, list(RECORD_KEY), "left_anti")


def _resolve_title_conflicts(
    incoming: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming records to insert and the existing survivors that they replace.

    The lowest ``record_id`` is kept for each source and exact title.
    """
    existing_keys = existing.select(*RECORD_KEY, "title", "doi", "slot")
    incoming_keys = incoming.select(
        "database", "title", F.col("record_id").alias("challenger")
    )
    conflicts = materialize(
        existing_keys.join(incoming_keys, ["database", "title"]), "contests"
    )
    is_replaced = F.col("challenger") < F.col("record_id")
    rejected = (
        conflicts.filter(~is_replaced)
        .select("database", "challenger")
        .toDF(*RECORD_KEY)
    )
    return _exclude_records(incoming, rejected), conflicts.filter(is_replaced)
