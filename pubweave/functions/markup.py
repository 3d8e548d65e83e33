"""The corresponding authors that a publisher's page names, read with built-in functions.

A page may name them in ``citation_*`` meta tags, where only they have an email address, or in its
body, as elements of the class ``corresponding`` around ``name``, ``affiliation`` and ``email``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import entitydefs

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.functions.text import contains_any

_IGNORED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_META_TAG = r"""(?i)<meta\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_META_NAME = r"""(?i)\sname\s*=\s*["']?(citation_author\w*)"""
_META_CONTENT = r"""(?i)\scontent\s*=\s*("[^"]*|'[^']*|[^\s>]*)"""
_ENTITY = r"&(#\d{1,6}|#[xX]\p{XDigit}{1,5}|\w+);"


def corresponding_authors(html: Column | str) -> Column:
    """The ``(ca_name, ca_affiliation, ca_email)`` of each: by the meta tags, or else by the body.

    Several affiliations or addresses are joined by ``; ``. Blank values and nameless authors are
    left out.
    """

    def named(authors: Column) -> Column:
        return F.filter(
            F.transform(authors, _author_to_plain_text),
            lambda each: each["ca_name"] != "",
        )

    def either(page: Column) -> Column:
        mailed = named(
            F.filter(_parse_meta_authors(page), lambda each: F.size(each["emails"]) > 0)
        )
        in_head = F.filter(mailed, lambda each: each["ca_email"].isNotNull())
        return _evaluate_once(
            in_head, lambda own: F.when(F.size(own) > 0, own).otherwise(in_body(page))
        )

    def in_body(page: Column) -> Column:
        return named(_parse_body_authors(page))

    return _evaluate_once(F.regexp_replace(html, _IGNORED_MARKUP, ""), either)


def plain_text(markup: Column) -> Column:
    """The text without tags, with its entities resolved and its white space collapsed."""
    names = F.from_json(
        F.lit(json.dumps({**entitydefs, "apos": "'"})), "map<string, string>"
    )

    def resolve(piece: Column) -> Column:
        entity = F.regexp_extract(piece, f"^{_ENTITY}", 1)
        digits = F.when(entity.rlike("^#[xX]"), F.substr(entity, F.lit(3))).when(
            entity.startswith("#"), F.conv(F.substr(entity, F.lit(2)), 10, 16)
        )
        is_character = ~digits.rlike("(?i)^0*d[89a-f]..$")
        numbered = F.when(
            is_character, F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
        )
        character = F.coalesce(numbered, F.try_element_at(names, entity))
        return F.coalesce(
            F.concat(character, F.substr(piece, F.length(entity) + 3)), piece
        )

    pieces = F.split(F.regexp_replace(markup, r"</?[a-zA-Z][^<>]*>", ""), "(?=&)")
    text = F.array_join(F.transform(pieces, resolve), "")
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _parse_meta_authors(page: Column) -> Column:
    """All authors in order. Tags become ``name=content`` lines, which are cut at each author."""

    def line(tag: Column) -> Column:
        content = F.regexp_replace(
            F.regexp_extract(tag, _META_CONTENT, 1), r"""^["']|\s+""", " "
        )
        name = F.lower(F.regexp_extract(tag, _META_NAME, 1))
        return F.concat(F.lit("\n"), name, F.lit("="), F.trim(content))

    def author(block: Column) -> Column:
        places, emails = (
            F.regexp_extract_all(block, F.lit(f"\ncitation_author_{tag}=(.+)"), 1)
            for tag in ("institution", "email")
        )
        return _author_struct(F.substring_index(block, "\n", 1), places, emails)

    tags = F.regexp_extract_all(page, F.lit(_META_TAG), 0)
    lines = F.transform(
        F.filter(tags, lambda tag: contains_any(tag, ["citation_author"])), line
    )
    blocks = F.split(F.array_join(lines, ""), "\ncitation_author=")
    return F.transform(F.filter(blocks, lambda _, position: position > 0), author)


def _parse_body_authors(page: Column) -> Column:
    """An entry without an end tag ends with its list or paragraph, or at the next person's."""
    end = (
        rf"</(?:li|p|ul|ol|section|body)\s*>|{_opening('author|corresponding|editor')}"
    )

    def author(entry: Column) -> Column:
        names, places, emails = (
            F.array_compact(
                F.transform(_split_by_class(entry, kind), _extract_first_element)
            )
            for kind in ("name", "affiliation", "email")
        )
        return _author_struct(F.get(names, 0), places, emails)

    def entry(markup: Column) -> Column:
        return F.coalesce(
            _extract_first_element(markup),
            F.regexp_extract(markup, rf"(?is)\A.+?(?={end})", 0),
        )

    return F.transform(
        F.transform(_split_by_class(page, "corresponding"), entry), author
    )


def _split_by_class(markup: Column, kind: str) -> Column:
    """The markup from each start tag of a class up to the next."""
    pieces = F.split(markup, f"(?i)(?={_opening(kind)})")
    return F.filter(pieces, lambda piece: piece.rlike(rf"(?i)\A{_opening(kind)}"))


def _extract_first_element(markup: Column) -> Column:
    """The element that opens the markup, which may nest others of its name; null without end."""
    name = F.regexp_extract(markup, r"\A<(\w+)", 1)

    def up_to_its_end(tags: Column) -> Column:
        def step(state: Column, tag: Column) -> Column:
            depth = state[0] + F.when(tag.startswith("</"), -1).otherwise(1)
            return F.when(state[0] > 0, F.array(depth, state[1] + 1)).otherwise(state)

        def cut(state: Column) -> Column:
            return F.when(state[0] == 0, F.array_join(F.slice(tags, 1, state[1]), ""))

        depth_and_tags = F.array(F.lit(1), F.lit(0)).cast("array<int>")
        return F.aggregate(F.slice(tags, 2, F.size(tags)), depth_and_tags, step, cut)

    namesakes = F.concat(F.lit("(?i)(?=</?"), name, F.lit(r"[\s>])"))
    return _evaluate_once(F.split(markup, namesakes), up_to_its_end)


def _opening(classes: str) -> str:
    """A pattern for a start tag with one of the classes. Its one group is the tag's name."""
    others = r"""(?:["'](?:[^"'<>]*\s)?)?"""
    return rf"""<(\w++)[^<>]*?\sclass\s*=\s*{others}(?:{classes})(?=[\s"'>])[^<>]*>"""


def _author_struct(name: Column, places: Column, emails: Column) -> Column:
    return F.struct(
        F.array(name).alias("names"), places.alias("places"), emails.alias("emails")
    )


def _author_to_plain_text(author: Column) -> Column:
    def joined(values: Column) -> Column:
        return F.array_join(F.array_remove(F.transform(values, plain_text), ""), "; ")

    def as_fields(texts: Column) -> Column:
        email = F.when(texts[2] != "", texts[2]).alias("ca_email")
        return F.struct(
            texts[0].alias("ca_name"), texts[1].alias("ca_affiliation"), email
        )

    lists = F.array(author["names"], author["places"], author["emails"])
    return _evaluate_once(F.transform(lists, joined), as_fields)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` a single time, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
