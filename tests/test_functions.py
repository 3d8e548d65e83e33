"""Tests for column expressions. All names and identifiers are synthetic."""

import itertools
import re

from pyspark.sql import functions as F

from pubweave.functions import affiliations, identifiers, names, text
from tests.builders import make_df


def evaluate(spark, expression, values):
    """Return a dict mapping each input value to the expression's result."""
    df = make_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", expression(F.col("value"))).collect())


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_name_and_location_split_at_last_parenthesis_after_whitespace(spark):
    alphabet = "a (\n\r\N{NO-BREAK SPACE}"
    segments = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    parsed = evaluate(
        spark,
        lambda segment: F.array(
            affiliations.extract_author_name(segment),
            affiliations.piece_location(segment),
        ),
        segments,
    )
    for segment in segments:
        match = re.search(r"(.*)\s\((.*)", segment)
        assert parsed[segment] == (
            list(match.groups()) if match else [None, None]
        ), repr(segment)


def test_long_affiliation_segment_is_fully_parsed(spark):
    filler = "Ng, A; " * 100_000
    assert_evaluates_to(
        spark, affiliations.locations, {filler: [], f"{filler}\t(End)": ["End)"]}
    )


def test_places_trims_values_and_preserves_duplicates(spark):
    assert_evaluates_to(
        spark,
        affiliations.places,
        {
            "A (X; Y); B ( X ;); C (Z (W))": ["X", "Y", "X", "W"],
            "A ()": [],
            "A": [],
            None: None,
        },
    )


def test_wos_addresses_map_authors_to_organisations(spark):
    addresses = "[Ng, Ann; Ott, Bo] Univ X, Dept Y, Town; [Ng, Ann] Z Lab, Town"
    author_affiliations = evaluate(spark, affiliations.wos_author_seats, [addresses])[
        addresses
    ]
    assert [tuple(entry) for entry in author_affiliations] == [
        ("Ng, Ann", ["Univ X"]),
        ("Ott, Bo", ["Univ X"]),
        ("Ng, Ann", ["Z Lab"]),
    ]


def test_contains_any_matches_literally_and_never_returns_null(spark):
    assert_evaluates_to(
        spark,
        lambda value: text.contains_any(value, ["a.b", "straße"]),
        {"xA.By": True, "axb": False, "STRASSE": True, "": False, None: False},
    )
    assert_evaluates_to(
        spark, lambda value: text.contains_any(value, []), {"anything": False}
    )


def test_contains_word_treats_non_letters_as_word_boundaries(spark):
    assert_evaluates_to(
        spark,
        lambda value: text.contains_word(value, "letter"),
        {
            "letter": True,
            "2letter.": True,
            "newsletter": False,
            "𝒜letter": False,
            "letteré": False,
        },
    )


def test_clean_title_removes_only_hyphens_and_underscores(spark):
    assert_evaluates_to(
        spark,
        text.clean_title,
        {
            "A-b_c\N{HYPHEN}d": "abcd",
            " É\N{EN DASH}x ": " é\N{EN DASH}x ",
            "ΟΔΟΣ": "οδος",
            None: None,
        },
    )


def test_character_ngrams_use_code_points(spark):
    assert_evaluates_to(
        spark, text.character_grams, {"a𝒜bc": ["a𝒜b", "𝒜bc"], "aaaa": ["aaa"], "ab": []}
    )


def test_bare_doi(spark):
    assert_evaluates_to(
        spark,
        identifiers.bare_doi,
        {
            " doi:10.5555/AB.c 10.5555/x": "10.5555/ab.c",
            "10.55/x": None,
            "": None,
            None: None,
        },
    )


def test_identifier_validation_errors(spark):
    assert_evaluates_to(
        spark,
        identifiers.doi_fault,
        {
            "10.5555/x": None,
            "10.5555/x\n": "wrapped",
            "10.5555/": "malformed",
            None: "missing",
        },
    )
    assert_evaluates_to(
        spark,
        identifiers.issn_fault,
        {
            "2434-561X": None,
            "2434-561x": "malformed",
            "2434-5611": "check_digit",
            None: None,
        },
    )


def test_name_variants_share_a_key(spark):
    variants = [
        "Hałmirüd, Ann-Marie B.",
        "HALMIRUD,Annmarie B",
        " Halmirud , Ann-marie  B. ",
    ]
    assert_evaluates_to(
        spark, names.person_key, dict.fromkeys(variants, "halmirud,annmarie b")
    )


def test_organisation_key_normalises_abbreviations(spark):
    assert_evaluates_to(
        spark,
        names.organisation_key,
        {
            "Univ Lorbelis": "lorbelis/university",
            "Université de Lorbelis": "lorbelis/university",
            "Lorbelis Hosp": "lorbelis/hospital",
            "Tarvenna State Univ": "tarvennastate/university",
            "Tarvenna State University": "tarvennastate/university",
            "The University": "",
        },
    )


def test_given_names_and_initials(spark):
    assert_evaluates_to(
        spark,
        names.surname_and_initials,
        {"de berg,ann bo": "de berg,a b", "x y": "x y"},
    )
    assert_evaluates_to(
        spark, names.given_name, {"li,jing x": "jing", "li,j x": None, "plato": None}
    )
