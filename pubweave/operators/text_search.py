"""Multi-pattern substring search and fuzzy matching using equi-joins on text fragments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join

ANCHOR_BYTES = 8
MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64


def find_substring_matches(
    texts: DataFrame,
    patterns: DataFrame,
    key_cols: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return matching rows of ``texts`` with the ``label`` of each pattern they contain.

    ``texts`` has ``scope`` and ``text`` and is keyed by ``key_cols``. ``patterns`` has ``scope``,
    ``needle`` (a literal substring) and ``label``. Patterns only match texts in the same scope,
    and empty patterns are ignored. The result may contain duplicate matches.

    Each pattern is indexed by its most selective byte n-gram. A text probes the index once per
    position and only candidates are verified, so cost is nearly independent of the pattern count.
    The index is broadcast if its measured size is within ``broadcast_bytes``, otherwise shuffled.
    """
    patterns = patterns.filter(F.col("needle") != "").withColumn(
        "_width", F.least(F.octet_length("needle"), F.lit(ANCHOR_BYTES))
    )
    widths, index_bytes = patterns.agg(
        F.collect_set("_width"), F.sum(F.octet_length("needle") + _ROW_OVERHEAD_BYTES)
    ).first()
    index = _anchor_index(patterns)
    probes = _with_anchors(
        texts.withColumn("_width", F.explode(F.lit(sorted(widths)).cast("array<int>"))),
        "text",
    )
    if (index_bytes or 0) <= broadcast_bytes:
        candidates = probes.join(F.broadcast(index), "_anchor")
    else:
        anchor_matches = lookup_join(
            probes.select(*key_cols, "_anchor"), index, ["_anchor"], "inner"
        )
        candidates = texts.join(anchor_matches, list(key_cols))
    return candidates.filter(F.contains("text", "needle")).select(
        *texts.columns, "label"
    )


def within_edit_distance(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Join ``texts`` to ``names`` where the Levenshtein distance is at most ``max_distance``.

    Compares the columns ``text`` and ``name`` and adds their ``distance``. Each name is split into
    ``max_distance + 1`` segments, one of which must appear unchanged near the same position in any
    match (Li et al., 2011, "Pass-Join"). Joining on segments finds every pair without a cross join.
    """
    alignments = [
        F.expr(
            f"named_struct('_longer', {length_diff}, '_part', {segment_index}, '_shift', {shift})"
        )
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    probes = texts.select("*", F.inline(F.array(*alignments))).withColumn(
        "_segment",
        _segment(
            "text", F.length("text") - F.col("_longer"), F.col("_shift"), max_distance
        ),
    )
    index = (
        names.withColumn("_part", F.explode(F.lit(list(range(max_distance + 1)))))
        .withColumn(
            "_segment", _segment("name", F.length("name"), F.lit(0), max_distance)
        )
        .drop("_part")
    )
    return (
        lookup_join(probes, index, ["_segment"], "inner")
        .select(*texts.columns, *names.columns)
        .withColumn("distance", F.levenshtein("text", "name", max_distance))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _with_anchors(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into n-grams of ``_width`` bytes, adding each hash as ``_anchor``."""
    last_start = F.length("_bytes") - F.col("_width") + 1
    return (
        df.withColumn("_bytes", F.col(column).cast("binary"))
        .withColumn(
            "_at", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumn("_anchor", F.xxhash64("scope", F.substr("_bytes", "_at", "_width")))
    )


def _anchor_index(patterns: DataFrame) -> DataFrame:
    """Index each pattern by its least frequent anchor."""
    anchors = _with_anchors(patterns, "needle")
    anchor_counts = anchors.groupBy("_anchor").count()
    return (
        lookup_join(anchors, anchor_counts, ["_anchor"], "inner")
        .groupBy("scope", "needle", "label")
        .agg(F.min_by("_anchor", F.struct("count", "_at")).alias("_anchor"))
        .drop("scope")
    )


def _segment(
    column: str, name_length: Column, shift: Column, max_distance: int
) -> Column:
    """Hash segment ``_part`` for a name of ``name_length``, offset by ``shift`` characters."""
    segment_index = F.col("_part")
    start, end = (
        F.floor(name_length * n / (max_distance + 1)).cast("int")
        for n in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        name_length, segment_index, F.substr(column, start + shift + 1, end - start)
    )
