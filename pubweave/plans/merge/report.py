"""Run report with the counts used to validate a merge and estimate the remaining manual work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pubweave.functions.status import (
    from_dimensions,
    is_from_wos,
    is_inferred,
    is_unresolved,
    record_priority,
)
from pubweave.operators.records import (
    union_by_name,
    with_cleaned_title,
    with_suspicious_flag,
)
from pubweave.plans.merge.stages import Merge
from pubweave.rules import MergeRules

# Counts over the prepared WoS records and the new Dimensions records.
_CANDIDATE_COUNTS = {
    "wos_matched": lambda: is_from_wos() & F.col("institution_ca"),
    "wos_unmatched": lambda: is_from_wos() & ~F.col("institution_ca"),
    "known_dois": lambda: is_from_wos() & F.isnotnull("doi"),
    "new_records": from_dimensions,
}

# Counts over the publication list.
_LIST_COUNTS = {
    "combined": lambda: F.lit(True),
    "inferred": is_inferred,
    "suspicious": lambda: F.col("suspicious") == 1,
    "unresolved": is_unresolved,
}

_COUNTS = _CANDIDATE_COUNTS | _LIST_COUNTS
REPORT_SCHEMA = StructType([StructField(name, LongType()) for name in _COUNTS])


def run_report(merge: Merge) -> DataFrame:
    """Return all eight counts as one row, computed in a single pass. Counts are 0, never null.

    ``wos_matched``, ``wos_unmatched``, ``known_dois`` and ``new_records`` are computed before
    cleaned-title deduplication. ``combined``, ``inferred``, ``suspicious`` and ``unresolved`` are
    computed after it, so the two groups may not reconcile.
    """
    return report_from_stages(merge.prepared_wos, merge.new_dimensions, merge.rules)


def report_from_stages(
    prepared_wos: DataFrame, new_dimensions: DataFrame, rules: MergeRules
) -> DataFrame:
    """Build the same report as :func:`run_report` from two existing stages."""
    candidates = with_cleaned_title(union_by_name(prepared_wos, new_dimensions), rules)
    untitled_key = F.when(F.isnull("title_cleaned"), record_priority()).alias(
        "untitled"
    )
    winner = F.min(
        record_priority().withField("institution_ca", F.col("institution_ca"))
    )
    titles = candidates.groupBy("title_cleaned", untitled_key).agg(
        winner.alias("winner"),
        *(
            F.count_if(predicate()).alias(name)
            for name, predicate in _CANDIDATE_COUNTS.items()
        ),
    )
    return with_suspicious_flag(titles.select("*", "winner.*"), rules).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _CANDIDATE_COUNTS),
        *(
            F.count_if(predicate()).alias(name)
            for name, predicate in _LIST_COUNTS.items()
        ),
    )


def count_stage(stage: DataFrame, *names: str) -> DataFrame:
    """Compute only the named report counts, from the merge stage they apply to."""
    return stage.agg(*(F.count_if(_COUNTS[name]()).alias(name) for name in names))
