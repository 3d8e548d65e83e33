"""Measure the overlap between a cleaning pipeline's filters and their metrics in every order.

A pipeline log attributes each removal to the first filter a document fails, so its metrics depend
on filter order. Here each filter is evaluated once per document and sets one bit in a failure
bitmask. Documents are counted per bitmask, and the metrics for every order are derived from that
small aggregate.

The duplicate filter is the only one that depends on other rows. It uses a left semi self-join:
a document fails if another has the same hash, the same text and a smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import broadcast_if_small, lookup_join
from pubweave.workspace import materialize

_MAX_FILTERS = 7
_DOCUMENT_COLUMNS = ["doc_id", "part", "digest"]


@dataclass(frozen=True)
class FilterSet:
    """The filters to audit, each identified by a single letter.

    ``row_filters`` are predicates on a text and its word array that are true on failure.
    ``copy_filter`` names the deduplication filter, which keeps the smallest id for each text.
    """

    row_filters: Mapping[str, Callable[[Column, Column], Column]]
    copy_filter: str

    def __post_init__(self) -> None:
        names = [*self.row_filters, self.copy_filter]
        if sorted(names) != sorted(set(self.letters)) or len(names) > _MAX_FILTERS:
            raise ValueError(
                f"Name up to {_MAX_FILTERS} filters by distinct letters, not {names}"
            )

    @property
    def letters(self) -> str:
        """All filter letters, in bit order."""
        return "".join([*self.row_filters, self.copy_filter])

    def bit(self, letter: str) -> int:
        """Return the failure bit for the given filter."""
        return 1 << self.letters.index(letter)

    def bits(self, conditions: Mapping[str, Column]) -> Column:
        """Build a bitmask of the filters whose condition is true."""
        flags = (
            F.when(cond, self.bit(letter)).otherwise(0)
            for letter, cond in conditions.items()
        )
        return sum(flags, F.lit(0))


def is_short(text: Column, words: Column) -> Column:
    """Check whether the text has fewer than 200 words."""
    return F.size(words) < 200


def is_repetitive(text: Column, words: Column) -> Column:
    """Check whether fewer than half of the words are distinct."""
    return 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words)


def is_shouted(text: Column, words: Column) -> Column:
    """Check whether more than 2% of the code points are uppercase ASCII letters."""
    return 50 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text)


def has_symbols(text: Column, words: Column) -> Column:
    """Check whether the text contains symbols typical of markup or spam."""
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = FilterSet(
    {"A": is_short, "B": is_repetitive, "C": is_shouted, "D": has_symbols},
    copy_filter="E",
)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: FilterSet = STANDARD_FILTERS,
    part: str = "source",
) -> DataFrame:
    """Run :func:`find_failures`, :func:`count_combinations` and :func:`audit_orders` in order."""
    return audit_orders(
        count_combinations(find_failures(docs, filters, part), labels), filters
    )


def find_failures(
    docs: DataFrame, filters: FilterSet = STANDARD_FILTERS, part: str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and ``failures`` bitmask.

    Words are split on ASCII whitespace. Texts are never truncated; a null text or part is treated
    as empty. Rows with the same id, part and text are collapsed into one, counted in ``rows``, and
    not flagged as duplicates of each other. Null ids are not comparable, so those rows are never
    flagged as duplicates and never cause another row to be. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_digest(text).alias("digest"),
        text.alias("text"),
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    args = F.col("text"), F.col("words")
    mask = filters.bits(
        {letter: predicate(*args) for letter, predicate in filters.row_filters.items()}
    )
    evaluated = tokenized.select(
        *_DOCUMENT_COLUMNS, mask.alias("failures"), F.lit(1).alias("rows")
    )
    evaluated = materialize(evaluated, "row-failures")
    duplicate_cols = F.lit(filters.bit(filters.copy_filter)).alias("failures"), F.lit(
        0
    ).alias("rows")
    return (
        evaluated.unionByName(
            _find_duplicates(texts, evaluated).select(
                *_DOCUMENT_COLUMNS, *duplicate_cols
            )
        )
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.bit_or("failures").alias("failures"), F.sum("rows").alias("rows"))
        .drop("digest")
    )


def count_combinations(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total (``rows``), ``good`` and ``toxic`` documents per ``part`` and ``failures``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any label
    for its id has 1 in the corresponding column. Duplicate labels don't fan out the join, and a
    null id matches no label.
    """
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.bool_or(flags[name]).alias(name) for name in flags)
    )
    label_counts = (
        F.sum(F.when(F.col(name), F.col("rows")).otherwise(0)).alias(name)
        for name in flags
    )
    labelled = lookup_join(failures, doc_labels, ["doc_id"])
    return labelled.groupBy("part", "failures").agg(
        F.sum("rows").alias("rows"), *label_counts
    )


def audit_orders(
    combinations: DataFrame, filters: FilterSet = STANDARD_FILTERS
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and one-based ``step``.

    Counts the documents ``kept`` after the step, ``removed`` by it, failing its filter but removed
    earlier (``redundant``), and failing only that filter (``unique_fails``). ``good_lost`` and
    ``toxic_lost`` count removed documents by label. ``shapley`` sums the filter's removals over all
    orders, in which each of a document's failed filters comes first equally often. Empty input
    produces no rows.
    """
    letters, step = filters.letters, F.col("step")
    orders = F.split(F.lit("\n".join(map("".join, permutations(letters)))), "\n")
    positions = {letter: F.instr("filter_order", letter) for letter in letters}
    steps = (
        combinations.groupBy("part")
        .agg(
            F.collect_list(F.struct("failures", "rows", "good", "toxic")).alias(
                "counts"
            )
        )
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn(
            "own",
            filters.bits({letter: pos == step for letter, pos in positions.items()}),
        )
        .withColumn(
            "earlier",
            filters.bits({letter: pos < step for letter, pos in positions.items()}),
        )
    )
    step_bit = F.col("own")
    applied_mask = F.col("own") + F.col("earlier")

    def sum_where(
        mask: Column, expected: Column, get_value: Callable[[Column], Column]
    ) -> Column:
        matching = F.filter(
            "counts", lambda entry: entry["failures"].bitwiseAND(mask) == expected
        )
        return F.aggregate(
            matching, F.lit(0).cast("long"), lambda acc, entry: acc + get_value(entry)
        )

    def get_count(entry: Column) -> Column:
        return entry["rows"]

    def count_shapley_removals(entry: Column) -> Column:
        orders_per_filter = math.factorial(len(letters)) / F.bit_count(
            entry["failures"]
        )
        return get_count(entry) * orders_per_filter.cast("int")

    return steps.select(
        "part",
        "filter_order",
        "step",
        sum_where(applied_mask, F.lit(0), get_count).alias("kept"),
        sum_where(applied_mask, step_bit, get_count).alias("removed"),
        (
            sum_where(step_bit, step_bit, get_count)
            - sum_where(applied_mask, step_bit, get_count)
        ).alias("redundant"),
        sum_where(F.lit(-1), step_bit, get_count).alias("unique_fails"),
        sum_where(applied_mask, step_bit, lambda entry: entry["good"]).alias(
            "good_lost"
        ),
        sum_where(applied_mask, step_bit, lambda entry: entry["toxic"]).alias(
            "toxic_lost"
        ),
        sum_where(step_bit, step_bit, count_shapley_removals).alias("shapley"),
    )


def text_digest(text: Column) -> Column:
    """Hash a text to group duplicate candidates. Collisions are resolved by comparing the texts."""
    return F.xxhash64(text)


def _find_duplicates(texts: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the rows whose text also appears under a smaller id.

    Only texts whose hash has multiple ids are candidates. Comparing with the minimum id is enough,
    so the right side keeps only that id and each duplicate costs one comparison. Materializing both
    sides gives each a plain shuffle, which lets adaptive query execution split skewed partitions.
    """
    has_multiple_ids = (F.min("doc_id") < F.max("doc_id")).alias("several")
    shared_digests = (
        evaluated.groupBy("digest")
        .agg(has_multiple_ids)
        .filter("several")
        .select("digest")
    )
    shared_digests = broadcast_if_small(materialize(shared_digests, "shared-digests"))
    candidates = materialize(
        texts.join(shared_digests, "digest", "left_semi"), "possible-copies"
    )
    min_ids = candidates.groupBy("digest", "text").agg(F.min("doc_id").alias("doc_id"))
    min_ids = materialize(min_ids, "first-copies")
    keys_match = [candidates[name] == min_ids[name] for name in ("digest", "text")]
    return candidates.join(
        min_ids, [*keys_match, min_ids["doc_id"] < candidates["doc_id"]], "left_semi"
    )
