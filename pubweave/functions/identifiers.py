"""Extract, normalise and validate DOIs and ISSNs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.functions.text import as_column

DOI_PATTERN = r"10\.[0-9]{4,9}/[!-~]+"
ISSN_PATTERN = r"[0-9]{4}-[0-9]{3}[0-9X]"


def bare_doi(text: Column | str) -> Column:
    """Extract and lowercase the first DOI in the text; null if there is none."""
    return F.lower(F.regexp_substr(text, F.lit(DOI_PATTERN)))


def doi_fault(doi: Column | str) -> Column:
    """Return ``missing``, ``wrapped`` (embedded in other text) or ``malformed``; null if valid."""
    doi = as_column(doi)
    return (
        F.when(doi.isNull(), "missing")
        .when(_is_full_match(doi, DOI_PATTERN), None)
        .when(doi.rlike(DOI_PATTERN), "wrapped")
        .otherwise("malformed")
    )


def issn_fault(issn: Column | str) -> Column:
    """Return the error code ``malformed`` or ``check_digit``; null for a valid or null ISSN."""
    issn = as_column(issn)
    weighted_sum = sum(
        (F.ascii(F.substring(issn, position, 1)) - ord("0")) * weight
        for position, weight in zip((1, 2, 3, 4, 6, 7, 8), range(8, 1, -1))
    )
    last_char = F.substring(issn, 9, 1)
    check_digit = F.when(last_char == "X", 10).otherwise(F.ascii(last_char) - ord("0"))
    return F.when(~_is_full_match(issn, ISSN_PATTERN), "malformed").when(
        (weighted_sum + check_digit) % 11 != 0, "check_digit"
    )


def serial_number(issn: Column | str) -> Column:
    """Normalise an ISSN to its eight-character form; null if it is malformed."""
    compact = F.regexp_replace(F.upper(issn), "[- ]", "")
    return F.regexp_substr(compact, F.lit(r"\A[0-9]{7}[0-9X]\z"))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
