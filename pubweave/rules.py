"""Merge configuration: institution matching, document type filters and suspicious title terms."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

# Title substrings that usually indicate editorial content rather than research.
SUSPICIOUS_TERMS = (
    "editorial",
    "retract",
    "erratum",
    "letter",
    "reply",
    "letter to the editor",
    "editors' notes",
    "front cover",
    "cover feature",
    "cover photo",
    "cover picture",
    "isbn",
    "Response to",
    "Titelbild",
)

# Characters that often differ between variants of a title: hyphen-minus, underscore, hyphen.
TITLE_NOISE = "-_\N{HYPHEN}"


def _freeze_string_lists(settings: object, *fields: str) -> None:
    """Validate that each field is a list of non-empty strings and convert it to a tuple.

    A bare string is rejected because it would be matched character by character.
    """
    for field in fields:
        items = getattr(settings, field)
        if isinstance(items, str) or not all(
            isinstance(item, str) and item for item in items
        ):
            raise ValueError(
                f"{field} must be a list of non-empty texts, got {items!r}"
            )
        object.__setattr__(settings, field, tuple(items))


@dataclass(frozen=True)
class Pattern:
    """A Java regular expression that can be used in place of a literal search string."""

    regex: str


@dataclass(frozen=True)
class Institution:
    """The names and patterns used to identify an institution's authors.

    Attributes:
        affiliation: The institution's name in Dimensions, or a list of names. Case-sensitive.
        email_needles: Substrings of a local WoS email address. Case-insensitive.
        reprint_needles: Substrings of a local WoS reprint address. Case-insensitive.
        address_names: The institution's abbreviated names in WoS author addresses.
        loose_names: Terms too ambiguous for an automatic match, but worth a manual review.
        affiliation_pattern: A regular expression for the name, used with or instead of
            ``affiliation``. It is matched against each author's location separately. It can allow
            variants (``Univ(ersity)?``) or exclude a longer name (``College(?! Press)``).
    """

    affiliation: str | tuple[str, ...] = ()
    email_needles: tuple[str, ...] = ()
    reprint_needles: tuple[str, ...] = ()
    address_names: tuple[str, ...] = ()
    loose_names: tuple[str, ...] = ()
    affiliation_pattern: str | None = None

    def __post_init__(self) -> None:
        if "" in (self.affiliation, self.affiliation_pattern) or not self.phrases:
            raise ValueError(
                "Give a non-empty affiliation or affiliation_pattern, or both"
            )
        _freeze_string_lists(
            self, "email_needles", "reprint_needles", "address_names", "loose_names"
        )
        if not isinstance(self.affiliation, str):
            _freeze_string_lists(self, "affiliation")

    @property
    def names(self) -> tuple[str, ...]:
        """The literal names in ``affiliation``."""
        return (
            (self.affiliation,)
            if isinstance(self.affiliation, str)
            else self.affiliation
        )

    @property
    def phrases(self) -> tuple[str | Pattern, ...]:
        """The literal names and the pattern. A location is local if it matches any of them."""
        pattern = self.affiliation_pattern
        return (*self.names, Pattern(pattern)) if pattern else self.names

    @property
    def email_domains(self) -> tuple[str, ...]:
        """The email domains derived from ``email_needles``."""
        return tuple(substring.removeprefix("@") for substring in self.email_needles)


@dataclass(frozen=True)
class TypeRule:
    """A document type filter.

    A type passes if it contains any of ``include`` (ignoring case) and equals none of ``exclude``.
    """

    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _freeze_string_lists(self, "include", "exclude")


HOME_INSTITUTION = Institution(
    affiliation="Tarvenna State University",
    email_needles=("@tarvenna.example", "@osklab.example"),
    reprint_needles=("Tarvenna State Univ", "Oskmere, TV"),
    address_names=("Tarvenna State Univ",),
    loose_names=("Tarvenna", "Oskmere"),
)


@dataclass(frozen=True)
class MergeRules:
    """All settings that determine the result of a merge.

    The four corrections are disabled by default, so that counts stay comparable with lists
    produced under the legacy rules.

    Attributes:
        exclude_by_substring: Also drop compound types such as ``Book Review; Early Access``.
        unwrap_dois: Strip URL prefixes and padding from DOIs; values without a DOI become null.
        require_parsed_authors: Skip inference for a paper if any author's location is unknown.
        fold_terms: Lowercase the suspicious terms. They are matched against lowercased titles, so
            without this a term containing an uppercase letter never matches.
    """

    institution: Institution = HOME_INSTITUTION
    wos_types: TypeRule = TypeRule(
        include=("Article", "Review"), exclude=("Book Review",)
    )
    dimensions_types: TypeRule = TypeRule(include=("Article",))
    title_noise: str = TITLE_NOISE
    suspicious_terms: tuple[str, ...] = SUSPICIOUS_TERMS
    exclude_by_substring: bool = False
    unwrap_dois: bool = False
    require_parsed_authors: bool = False
    fold_terms: bool = False

    def __post_init__(self) -> None:
        _freeze_string_lists(self, "suspicious_terms")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> MergeRules:
        """Build rules from parsed JSON whose keys are the attribute names."""
        nested = {
            "institution": Institution,
            "wos_types": TypeRule,
            "dimensions_types": TypeRule,
        }
        parsed = {
            name: typ(**settings[name])
            for name, typ in nested.items()
            if name in settings
        }
        return cls(**{**settings, **parsed})

    def corrected(self) -> MergeRules:
        """Return a copy of these rules with all four corrections enabled."""
        return replace(
            self,
            exclude_by_substring=True,
            unwrap_dois=True,
            require_parsed_authors=True,
            fold_terms=True,
        )

    @property
    def search_terms(self) -> tuple[str, ...]:
        """The distinct suspicious terms, lowercased if ``fold_terms`` is set."""
        terms = (
            term.lower() if self.fold_terms else term for term in self.suspicious_terms
        )
        return tuple(dict.fromkeys(terms))


DEFAULT_RULES = MergeRules()
