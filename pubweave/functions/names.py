"""Normalised keys for matching spelling variants of person and organisation names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with a stroke, which Unicode doesn't decompose, mapped to their ASCII equivalents.
_STROKED_TO_ASCII = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}

# Patterns for each institution type, covering both the full word and its WoS abbreviation.
_INSTITUTION_TYPES = {
    "academy": "acad(emy)?",
    "centre": "center|centre|ctr",
    "college": "coll(ege)?",
    "hospital": "hosp(ital)?",
    "institute": "inst(itut[eo]?)?",
    "laboratory": "lab(oratory)?",
    "school": "sch(ool)?",
    "station": "station|stn",
    "university": "univ(ersi[a-z]*)?",
}
# Other words that WoS omits or abbreviates.
_STOP_WORDS = "and|at|de|for|of|the|med(ical)?|national|natl|res(earch)?|technol(ogy)?"


def _build_accent_map() -> dict[str, str]:
    latin_chars = (chr(code_point) for code_point in range(0xC0, 0x250))
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in latin_chars
        if char.islower()
    }
    return {
        char: base for char, base in base_chars.items() if base.isascii()
    } | _STROKED_TO_ASCII


_ACCENT_MAP = _build_accent_map()


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents from Latin letters."""
    accented = "".join(_ACCENT_MAP)
    unaccented = "".join(_ACCENT_MAP.values())
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(F.lower(text), accented, unaccented)
    )


def person_key(name: Column | str) -> Column:
    """Normalise ``Surname, Given M.`` to ``surname,given m``, without accents, hyphens or dots."""
    normalised = F.regexp_replace(
        F.regexp_replace(fold_case_and_accents(name), r"[^\p{L},.\s]", ""),
        r"[.\s]+",
        " ",
    )
    return F.regexp_replace(F.trim(normalised), " ?, ?", ",")


def extract_surname(key: Column | str) -> Column:
    """Extract the surname from a :func:`person_key`."""
    return F.substring_index(key, ",", 1)


def extract_surname_and_initial(key: Column | str) -> Column:
    """Extract the surname and first initial, which all variants of a :func:`person_key` share."""
    return F.regexp_extract(key, "^[^,]*,?.?", 0)


def strip_middle_names(key: Column | str) -> Column:
    """Truncate a :func:`person_key` after the first given name."""
    return F.regexp_extract(key, "^[^,]*,?[^ ]*", 0)


def surname_and_initials(key: Column | str) -> Column:
    """Abbreviate every given name in a :func:`person_key` to its initial."""
    return F.regexp_replace(key, r"(,|\G )([^ ])[^ ]*", "$1$2")


def given_name(key: Column | str) -> Column:
    """Extract the first given name from a :func:`person_key`; null if absent or only an initial."""
    return F.nullif(F.regexp_extract(key, "^[^,]*,([^ ]{2,})", 1), F.lit(""))


def organisation_key(name: Column | str) -> Column:
    """Build a match key from a name's concatenated distinctive words and its institution type.

    ``Univ Lorbelis`` matches ``University of Lorbelis``, but not ``Lorbelis Hosp``.
    The key is empty if the name has no distinctive words.
    """
    generic_words = "|".join([_STOP_WORDS, *_INSTITUTION_TYPES.values()])

    def build_key(normalised: Column) -> Column:
        core_name = F.regexp_replace(
            normalised, rf"(?:[^\p{{L}}0-9]++|^)(?:(?:{generic_words})\b)?", ""
        )
        type_labels = (
            F.when(normalised.rlike(rf"\b(?:{pattern})\b"), label)
            for label, pattern in _INSTITUTION_TYPES.items()
        )
        return F.when(
            core_name != "", F.concat_ws("/", core_name, *type_labels)
        ).otherwise(core_name)

    # A single-element array ensures the name is normalised only once, even inside another lambda.
    return F.transform(F.array(fold_case_and_accents(name)), build_key)[0]
