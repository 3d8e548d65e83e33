"""Search and normalise titles and names."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pubweave.rules import TITLE_NOISE, Pattern

UNKNOWN = "UNKNOWN"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def contains_pattern(
    text: Column | str, pattern: str | Pattern, ignore_case: bool = False
) -> Column:
    """Check whether the text contains a literal substring or regex match; null for null text.

    Regex character classes are Unicode-aware, and only line feeds count as line terminators.
    """
    if isinstance(pattern, Pattern):
        return as_column(text).rlike(
            ("(?iUd)" if ignore_case else "(?Ud)") + _validate_pattern(pattern)
        )
    if ignore_case:
        return F.upper(text).contains(pattern.upper())
    return as_column(text).contains(pattern)


def contains_any(
    text: Column | str, patterns: Iterable[str | Pattern], ignore_case: bool = True
) -> Column:
    """Check whether :func:`contains_pattern` matches any of the patterns; false for null text."""
    has_match = any_of(
        contains_pattern(text, pattern, ignore_case) for pattern in patterns
    )
    return as_column(text).isNotNull() & has_match


def contains_word(text: Column | str, term: str) -> Column:
    """Check whether the literal term occurs with no letter directly before or after it."""
    return as_column(text).rlike(rf"(?:\A|\P{{L}}){re.escape(term)}(?!\p{{L}})")


def clean_title(title: Column | str, noise: str = TITLE_NOISE) -> Column:
    """Lowercase the title and remove ``noise`` characters to form the merge's last match key."""
    # One byte-level replace per character is several times faster than a single translate.
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), noise, F.lower(title)
    )


def title_key(title: Column | str) -> Column:
    """Lowercase the title and keep only letters and digits, to match manually entered titles."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}0-9]+", "")


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+"), 0)


def character_grams(text: Column | str, width: int = 3) -> Column:
    """Return the distinct character n-grams of ``width`` code points."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays; null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )


def split_entries(text: Column | str) -> Column:
    """Split a ``;``-separated list, trimming spaces and dropping empty entries."""
    return F.array_remove(
        F.transform(F.split(text, ";"), lambda entry: F.trim(entry)), ""
    )


def label_key(label: Column | str) -> Column:
    """Trim and uppercase a publisher or currency for grouping; ``UNKNOWN`` if null or blank."""
    return F.coalesce(F.nullif(F.trim(F.upper(label)), F.lit("")), F.lit(UNKNOWN))


def journal_key(source_title: Column | str) -> Column:
    """Normalise a journal name so that it matches across both sources."""
    return F.replace(F.trim(F.upper(source_title)), F.lit("&"), F.lit("AND"))


def _validate_pattern(pattern: Pattern) -> str:
    """Return the regex after compiling it in the JVM to catch errors before any job starts."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern.regex)
    except IllegalArgumentException as error:
        raise ValueError(f"Not a valid regular expression: {error}") from None
    return pattern.regex
