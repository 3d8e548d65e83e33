"""Stages of the merge pipeline, exposed as lazy DataFrames.

::

    WoS -------- type filter - exact title dedup -+-----------------+
                                                  | known DOIs      +- cleaned title dedup - combined
    Dimensions - type filter - exact title dedup -+- DOI anti join -+

Step order affects the result: a record dropped by an early step cannot exclude another record
later. Deduplication keeps or drops whole records and never merges fields from a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.functions.status import RECORD_KEY, from_dimensions, source_rank
from pubweave.operators.attribution import flag_stated_ca, infer_ca
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import lookup_join
from pubweave.operators.records import (
    standardise_records,
    union_by_name,
    with_cleaned_title,
    with_suspicious_flag,
)
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.layouts import DIMENSIONS, WOS, ExportLayout
from pubweave.sources.tables import create_empty_df, read_table, require_columns


class Merge:
    """Lazily built stages of the two-source merge. Instantiation does not trigger a Spark job.

    Args:
        wos: Records with the required WoS columns and a ``record_id``, or ``None`` if absent.
        dimensions: The equivalent Dimensions records, or ``None`` if absent.
        rules: The institution, document types and corrections to apply.
        carry: Additional input columns to pass through to the output.

    ``record_id`` is unique within a source and defines the load order, so "first" means lowest.
    It can be any orderable type, such as a struct of file and row number.
    """

    def __init__(
        self,
        wos: DataFrame | None,
        dimensions: DataFrame | None,
        rules: MergeRules = DEFAULT_RULES,
        carry: Sequence[str] = (),
    ) -> None:
        if wos is None and dimensions is None:
            raise ValueError("A merge needs at least one source")
        self.rules = rules
        self._inputs = {WOS: wos, DIMENSIONS: dimensions}
        self._carry = ["record_id", *carry]

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: MergeRules = DEFAULT_RULES,
        carry: Sequence[str] = (),
    ) -> Merge:
        """Build a merge from the ``wos_records`` and ``dim_records`` tables in ``data_dir``."""
        wos = read_table(spark, data_dir, "wos_records")
        return cls(wos, read_table(spark, data_dir, "dim_records"), rules, carry)

    @classmethod
    def from_wos_table(
        cls, spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
    ) -> Merge:
        """Build a merge from the ``wos_records`` table only."""
        return cls(read_table(spark, data_dir, "wos_records"), None, rules)

    @classmethod
    def from_dimensions_table(
        cls, spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
    ) -> Merge:
        """Build a merge from the ``dim_records`` table only."""
        return cls(None, read_table(spark, data_dir, "dim_records"), rules)

    @cached_property
    def wos_records(self) -> DataFrame:
        """All standardised WoS records, with ``admitted`` and ``institution_ca``.

        Flags are computed before any shuffle, so a job that needs only the flag never shuffles
        the large address columns.
        """
        return flag_stated_ca(self._aligned(WOS), self.rules.institution)

    @cached_property
    def dimensions_records(self) -> DataFrame:
        """All standardised Dimensions records, with ``admitted`` and ``institution_ca``."""
        rules = self.rules
        return infer_ca(
            self._aligned(DIMENSIONS), rules.institution, rules.require_parsed_authors
        )

    @cached_property
    def records(self) -> DataFrame:
        """The union of all records from both sources, with ``title_cleaned``."""
        return with_cleaned_title(
            union_by_name(self.wos_records, self.dimensions_records), self.rules
        )

    @cached_property
    def eligible(self) -> DataFrame:
        """Records from both sources that pass their document type filter, including duplicates."""
        return _filter_admitted(self.records)

    @cached_property
    def eligible_wos(self) -> DataFrame:
        """WoS articles and reviews, including duplicates."""
        return _filter_admitted(self.wos_records)

    @cached_property
    def eligible_dimensions(self) -> DataFrame:
        """Dimensions articles, including duplicates."""
        return _filter_admitted(self.dimensions_records)

    @cached_property
    def prepared_wos(self) -> DataFrame:
        """Eligible WoS records deduplicated by exact title, keeping the first."""
        return deduplicate_by_exact_title(self.eligible_wos)

    @cached_property
    def prepared_dimensions(self) -> DataFrame:
        """Eligible Dimensions records deduplicated by exact title, keeping the first."""
        return deduplicate_by_exact_title(self.eligible_dimensions)

    @cached_property
    def known_dois(self) -> DataFrame:
        """One row per DOI in ``prepared_wos``, with the ID and flag of its first record."""
        return (
            self.prepared_wos.filter(F.col("doi").isNotNull())
            .groupBy("doi")
            .agg(
                F.count("*").alias("wos_rows"),
                F.min("record_id").alias("first_record_id"),
                F.min_by("institution_ca", "record_id").alias("stated_ca"),
            )
        )

    @cached_property
    def new_dimensions(self) -> DataFrame:
        """Prepared Dimensions records with no DOI match in ``prepared_wos``."""
        return without_known_dois(self.prepared_dimensions, self.prepared_wos)

    @cached_property
    def combined(self) -> DataFrame:
        """The publication list: one record per cleaned title, with the ``suspicious`` flag."""
        # The first WoS record per cleaned title is also the first for its exact title, so the
        # wide WoS rows can skip the exact-title shuffle. Only the DOI lookup needs it.
        return list_publications(self.eligible_wos, self.new_dimensions, self.rules)

    @cached_property
    def added_dimensions(self) -> DataFrame:
        """The Dimensions rows of ``combined``. Reads and shuffles only titles and DOIs from WoS."""
        wos = self.eligible_wos
        wos_titles = union_by_name(
            wos.limit(0), wos.select(*RECORD_KEY, "article_title")
        )
        publications = list_publications(wos_titles, self.new_dimensions, self.rules)
        return publications.filter(from_dimensions())

    def _aligned(self, layout: ExportLayout) -> DataFrame:
        records = self._inputs[layout]
        if records is None:
            other_source = next(df for df in self._inputs.values() if df is not None)
            carry_schema = (
                require_columns(other_source, self._carry, "The input")
                .select(*self._carry)
                .schema
            )
            records = create_empty_df(
                other_source.sparkSession, StructType([*carry_schema, *layout.schema])
            )
        return standardise_records(records, layout, self.rules, self._carry)


def deduplicate_by_exact_title(
    eligible: DataFrame, dedup_fn: Callable = keep_first
) -> DataFrame:
    """Keep the first record per exact title within a single source, using ``dedup_fn``."""
    return dedup_fn(eligible, ["article_title"], ["record_id"])


def without_known_dois(dimensions: DataFrame, prepared_wos: DataFrame) -> DataFrame:
    """Drop records whose DOI occurs in ``prepared_wos``. Records with a null DOI are kept."""
    wos_dois = prepared_wos.select("doi").distinct()
    return lookup_join(
        dimensions, wos_dois, ["doi"], "left_anti", scatter_nulls_by="record_id"
    )


def list_publications(
    wos: DataFrame,
    new_dimensions: DataFrame,
    rules: MergeRules,
    dedup_fn: Callable = keep_first,
) -> DataFrame:
    """Deduplicate by cleaned title, preferring WoS then load order, and flag suspicious titles."""
    candidates = with_cleaned_title(union_by_name(wos, new_dimensions), rules)
    deduplicated = dedup_fn(candidates, ["title_cleaned"], [source_rank(), "record_id"])
    return with_suspicious_flag(deduplicated, rules)


def _filter_admitted(records: DataFrame) -> DataFrame:
    return records.filter("admitted").drop("admitted")
