"""Parse author lists and addresses.

Dimensions formats author lists as ``Name (Affiliation); Name (Affiliation; Affiliation)``. A list
is split into one *entry* per author, with a *name* and a *location* (the raw affiliation list).
All expressions operate on arrays within a row, so querying a paper's authors needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.functions.text import any_of, as_column, contains_pattern, split_entries
from pubweave.rules import Pattern

# Split name and location at the last opening parenthesis preceded by whitespace. The flags make
# \s match Unicode spaces and treat only line feeds as line terminators. Matches always begin at a
# line start, so the explicit anchor keeps the search linear on long entries without a parenthesis.
_NAME_AND_LOCATION = r"(?Udm)^(.*)\s\((.*)"

_CORRESPONDING_MARKER = "(corresponding author)"


def split_author_entries(packed: Column | str) -> Column:
    """Split a list into one entry per author, keeping empty entries; null for null input."""
    return F.split(packed, r"\);")


def extract_author_name(piece: Column) -> Column:
    """Extract the untrimmed text before the location; null if the entry has no location."""
    return _extract_group(piece, 1)


def piece_location(piece: Column) -> Column:
    """Extract the untrimmed text after the opening parenthesis; null (not '') without one."""
    suffix = F.substring_index(piece, " (", -1)
    is_simple = piece.contains(" (") & ~piece.contains("\n") & ~suffix.contains("(")
    # Fast path: nearly all entries are simple, and substring_index is much cheaper than the regex.
    return F.when(is_simple, suffix).otherwise(_extract_group(piece, 2))


def locations(packed: Column | str) -> Column:
    """Return each author's location, skipping authors without one."""
    return F.array_compact(F.transform(split_author_entries(packed), piece_location))


def split_affiliations(location: Column) -> Column:
    """Split a location into affiliations, trimming spaces and closing parentheses."""
    trimmed = F.transform(
        F.split(location, ";"), lambda affiliation: F.btrim(affiliation, F.lit(" )"))
    )
    return F.array_remove(trimmed, "")


def places(packed: Column | str) -> Column:
    """Return all affiliations in an author list, including duplicates."""
    return split_affiliations(F.array_join(locations(packed), ";"))


def affiliation_contains_any(
    affiliation: Column | str, phrases: Sequence[str | Pattern]
) -> Column:
    """Check whether the affiliation contains any phrase (case-sensitive); null for null input."""
    return any_of(contains_pattern(affiliation, phrase) for phrase in phrases)


def count_containing(texts: Column | str, phrases: Sequence[str | Pattern]) -> Column:
    """Count the array elements that contain any of the phrases."""
    return F.array_size(
        F.filter(texts, lambda text: affiliation_contains_any(text, phrases))
    )


def all_authors_affiliated_with(
    packed: Column | str, phrases: Sequence[str | Pattern], require_parsed: bool = False
) -> Column:
    """Check whether every author's location contains one of the phrases; null for a null list.

    An author without a location is skipped, or fails the check if ``require_parsed`` is set.
    """
    packed = as_column(packed)
    allow_unparsed = F.lit(not require_parsed)
    all_match = F.forall(
        split_author_entries(packed),
        lambda piece: F.coalesce(
            affiliation_contains_any(piece_location(piece), phrases), allow_unparsed
        ),
    )
    if any(isinstance(phrase, Pattern) for phrase in phrases):
        # An anchored pattern may match a location without matching the whole list.
        return all_match
    # Fast path: most lists have a location but contain none of the phrases, so skip the split.
    return F.when(
        packed.contains(" (") & ~affiliation_contains_any(packed, phrases), False
    ).otherwise(all_match)


def parse_author_affiliations(packed: Column | str) -> Column:
    """Parse a Dimensions author list into ``(name, places)`` structs with trimmed names."""
    return F.transform(
        split_author_entries(packed),
        lambda piece: _author_struct(
            F.trim(F.substring_index(extract_author_name(piece), ";", -1)),
            split_affiliations(piece_location(piece)),
        ),
    )


def wos_author_seats(addresses: Column | str) -> Column:
    """Parse WoS addresses into ``(name, places)`` structs.

    An author may appear more than once. The affiliation is the address up to its first comma.
    """

    def parse_block(block: Column) -> Column:
        affiliations = F.array(F.trim(F.substring_index(block, "]", -1)))
        names = split_entries(F.substring_index(block, "]", 1))
        return F.transform(names, lambda name: _author_struct(name, affiliations))

    blocks = F.regexp_extract_all(addresses, F.lit(r"\[([^\[\]]*\][^,;\[\]]*)"), 1)
    return F.flatten(F.transform(blocks, parse_block))


def parse_bracketed_addresses(addresses: Column | str) -> Column:
    """Extract addresses from a WoS list formatted as ``[Name; Name] Address; [Name] Address``."""
    return F.regexp_extract_all(addresses, F.lit(r"\]([^\[\]]*)"), 1)


def parse_reprint_entries(reprint_addresses: Column | str) -> Column:
    """Parse ``Name; Name (corresponding author), Address.; ...`` into ``(names, address)`` structs."""
    marked_entries = F.filter(
        F.split(reprint_addresses, r"\.;"),
        lambda piece: piece.contains(_CORRESPONDING_MARKER),
    )
    return F.transform(marked_entries, _parse_reprint_entry)


def parse_reprint_affiliations(reprint_addresses: Column | str) -> Column:
    """Return ``(name, places)`` for each corresponding author in :func:`parse_reprint_entries`."""

    def to_author_structs(entry: Column) -> Column:
        affiliation = F.substring_index(F.btrim(entry["address"], F.lit(", ")), ",", 1)
        return F.transform(
            entry["names"], lambda name: _author_struct(name, F.array(affiliation))
        )

    return F.flatten(
        F.transform(parse_reprint_entries(reprint_addresses), to_author_structs)
    )


def extract_reprint_organisations(reprint_addresses: Column | str) -> Column:
    """Extract the leading organisation of each reprint address, lowercased and deduplicated."""
    marker = re.escape(_CORRESPONDING_MARKER)
    return _distinct_normalised(
        F.regexp_extract_all(reprint_addresses, F.lit(f"{marker},([^,;]*)"), 1)
    )


def email_domains(email_addresses: Column | str) -> Column:
    """Extract the domain after the last ``@`` of each address, lowercased and deduplicated."""
    return _distinct_normalised(
        F.regexp_extract_all(email_addresses, F.lit(r"@([^@;]*+)(?!@)"), 1)
    )


def _distinct_normalised(texts: Column) -> Column:
    normalised = F.transform(texts, lambda text: F.lower(F.trim(text)))
    return F.array_distinct(F.array_remove(normalised, ""))


def _author_struct(name: Column, places: Column) -> Column:
    return F.struct(name.alias("name"), places.alias("places"))


def _parse_reprint_entry(piece: Column) -> Column:
    address_start = F.instr(piece, _CORRESPONDING_MARKER) + len(_CORRESPONDING_MARKER)
    return F.struct(
        split_entries(F.substring_index(piece, _CORRESPONDING_MARKER, 1)).alias(
            "names"
        ),
        F.substr(piece, address_start).alias("address"),
    )


def _extract_group(piece: Column, group: int) -> Column:
    # regexp_extract returns '' for both no match and an empty group; an array distinguishes them.
    return F.get(F.regexp_extract_all(piece, F.lit(_NAME_AND_LOCATION), group), 0)
