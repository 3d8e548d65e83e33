"""Find candidate PII spans in text and extract their format and context features.

A *match* is a struct of ``kind``, ``start`` and ``end`` (0-based code point offsets, end
exclusive), the matched ``value``, and the context ``before`` and ``after`` it. All patterns run in
linear time and constant stack space, regardless of the length of the text or of a digit sequence.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.llm.expressions import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "birthday", "secret")

# Strict patterns. A well-formed match is treated as PII regardless of context.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Loose patterns. Each is applied independently, so one span can produce several candidates.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?i)(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )[\p{L}\d-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\p{L}\d-]++)++",
    ),
    ("ip", r"(?<!\d)\d{1,3}+(?:(?:\.|\[\.\])\d{1,3}+){3}(?!\d)"),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?!\w)"),
    ("card", r"(?<!\d)(?:\d{13,19}+|\d{4}([ .-])\d{4,6}+(?:\1\d{3,5}+){1,2}+)(?!\d)"),
    ("phone", r"(?<!\d)\+?+\(?+\d(?:[ ()./-]{0,2}+\d){6,}+"),
    ("phone", r"(?<!\d)[+0]\d(?:[ ()./-]{0,2}+\d){6,}+"),
    ("phone", r"(?<!\d)\d(?:[./-]?+\d){6,}+"),
    ("phone", r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{3,4}+(?!\d)"),
    (
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d( ?)[A-Z\d]{4}(?:\1[A-Z\d]{4}){1,6}+(?:\1\d{1,3}+)?(?!\w)",
    ),
    ("ssn", r"(?<!\d)\d{3}([ -]?+)\d\d\1\d{4}(?!\d)"),
    ("birthday", r"(?<!\d)(?:\d\d?+([./-])\d\d?+\1\d{4}|\d{4}-\d\d-\d\d)(?!\d)"),
    ("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])[\w+-]{8,}+={0,2}"),
)

# Keywords that typically precede each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip client host login connected server",
    "card": "card visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "iban": "iban account konto compte cuenta",
    "ssn": "ssn security taxpayer",
    "birthday": "born birth birthday dob geboren naissance nacimiento",
    "secret": "token key secret password bearer apikey passwort clave",
}

# Keywords that typically precede non-personal numbers and identifiers.
NON_PII_KEYWORDS = """
    order invoice tracking serial isbn sku ticket reference version build release commit sha md5
    checksum total timestamp published bestellung rechnung commande facture pedido factura
"""

_CONTEXT_CHARS = 32
# Matches "@", or the word "at" in brackets or before a domain.
_EMAIL_SIGN = r"[@\[( ](?i:(?<=@)|at(?:[\])]| [\p{L}\d-]++(?:\.\S| ?[\[( ]dot)))"


def find_base_matches(text: Column) -> Column:
    """Find each base pattern's leftmost, non-overlapping matches and keep the well-formed ones."""
    matches = _find_all_matches(text, BASE_PATTERNS.items())
    return F.filter(
        matches, lambda match: is_well_formed(match["kind"], match["value"])
    )


def candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns. They may overlap, and most are not PII."""
    return _find_all_matches(text, CANDIDATE_PATTERNS)


def is_well_formed(kind: Column, value: Column) -> Column:
    """Validate a value's length, range or checksum for its kind. Kinds without a rule pass."""
    digits = F.regexp_replace(value, r"\D+", "")
    parts = F.split(value, r"\[?\.\]?")
    rules = {
        "ip": F.forall(
            parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
        ),
        "card": F.when(
            F.length(digits).between(16, 19), _passes_luhn(digits)
        ).otherwise(False),
        "phone": F.length(digits).between(8, 15),
        "iban": _passes_mod_97(F.replace(value, F.lit(" "))),
    }
    return F.coalesce(select_by_kind(kind, rules), F.lit(True))


def features(match: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature vector."""
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    patterns = (
        r"\d",
        r"\d+",
        r"\p{L}",
        "[A-Z]",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        "[(+]",
        "[/:]",
        "@",
    )
    format_features = [
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in patterns),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(F.reverse(value), r"\d+", 0)),
        F.size(F.array_distinct(F.split(value, ""))),
        value.startswith("0"),
        value.rlike(r"(?i)[\[( ]dot[\]) ]|[\[(]at"),
        is_well_formed(kind, value),
    ]
    pii_keyword_end = select_by_kind(
        kind,
        {
            name: _last_keyword_end(before, keywords)
            for name, keywords in CONTEXT_KEYWORDS.items()
        },
    )
    non_pii_keyword_end = _last_keyword_end(before, NON_PII_KEYWORDS)
    context_features = [
        F.signum(pii_keyword_end - non_pii_keyword_end),
        before.rlike(r"(?:[\p{L}\d/$€£]|\d[.,-])\z"),
        after.rlike(r"^(?:[\p{L}\d/]|[.,-]\d)"),
        before.rlike(r"\d \z"),
        after.rlike(r"^ \d"),
    ]
    kind_one_hot = [kind == name for name in PII_KINDS]
    return F.array(
        *(
            x.cast("double")
            for x in [*kind_one_hot, *format_features, *context_features]
        )
    )


def select_by_kind(kind: Column, choices: Mapping[str, Column | str | float]) -> Column:
    """Return the choice for ``kind``, or null if there is none. Only that branch is evaluated."""
    return F.coalesce(
        *(F.when(kind == name, choice) for name, choice in choices.items())
    )


def _find_all_matches(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Match all patterns, prefiltering on an at sign for emails and a digit for other kinds."""
    by_prefilter: dict[str, list[Column]] = {}
    for kind, pattern in patterns:
        prefilter = _EMAIL_SIGN if kind == "email" else r"\d"
        by_prefilter.setdefault(prefilter, []).append(
            _find_matches(text, kind, pattern)
        )
    matches = (
        F.when(text.rlike(prefilter), F.concat(*arrays))
        for prefilter, arrays in by_prefilter.items()
    )
    return F.flatten(F.array_compact(F.array(*matches)))


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return every match of ``pattern`` with its offsets and context.

    No built-in function returns all match offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_match)

    def locate_values(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_values)


def _last_keyword_end(before: Column, keywords: str) -> Column:
    """Return the end offset of the last keyword in the preceding context, or 0 if there is none."""
    pattern = rf"(?isu)^.*(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"
    return F.length(F.regexp_extract(before, pattern, 0))


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
