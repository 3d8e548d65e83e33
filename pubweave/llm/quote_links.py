"""Link quoted passages to their source messages and strip the fully matched passages.

Lines that start with ``>`` are quotes, with one nesting level per marker, unless they are code. A
*passage* is a block of consecutive quoted lines at the same level. Passages are matched on hashed
four-word shingles, ignoring case, punctuation and line breaks, so they can quote any span of their
source. To avoid false positives, shorter passages must match a whole line or sentence.

Each shingle is attributed to the first message in its conversation that contains it. This keeps
the join many-to-one, no matter how often a passage is quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.expressions import let
from pubweave.operators.joins import broadcast_if_small, lookup_join
from pubweave.operators.records import union_by_name
from pubweave.workspace import drop_scratch_tables, materialize

MESSAGE_KEY = ["thread", "message"]
SHINGLE_WIDTH = 4

_ANY_QUOTE_MARKER = r"(?:\A|[\r\n]) {0,3}>"
_QUOTE_PREFIX = r"\A {0,3}(?:>[ \t]*+)++"
# A fenced code block, even an unterminated one, is treated as a single line.
_LINE = r"(?d)(?: {0,3}(```|~~~)[^`\n]*+\n(?:(?! {0,3}\1).*+\n)*+(?:.*+\n)?+|.*+\n)"
_REPL_PROMPT = ">>> "
# The attribution line that email clients add before a quote. In German the name follows the verb.
_ATTRIBUTION = r"(?iu)\A(?=.*:\s*+\z).*\b(?:(?:wrote|writes|a écrit|escribió)\h*+:\s*+\z|schrieb\b)"
# Delimiters for splitting on line boundaries, sentence boundaries, and both.
_SEGMENT_DELIMITERS = (r"[\r\n]", r"[.!?…。！？]", r"[\r\n.!?…。！？]")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Add ``quotes`` and ``quoted`` columns and strip the matched quotes from ``text``.

    Expects ``thread``, ``message`` and ``text``, where ``message`` is both identifier and sort key.
    A passage is *linked* to its latest source if shingles from earlier messages cover at least half
    of its words, and is stripped only if they cover all of them. ``quoted`` is the source at the
    lowest level, with ties broken by most matched words and then latest source. Texts without a
    quote marker are not shuffled, and only conversations containing a marker are hashed.
    """
    has_quote_marker = F.coalesce(F.col("text").rlike(_ANY_QUOTE_MARKER), F.lit(False))
    parsed_df = materialize(
        messages.filter(has_quote_marker)
        .distinct()
        .withColumn("lines", _parse_lines(F.col("text")))
        .withColumn("passages", _extract_passages(F.col("lines")))
        .withColumn("lines", F.col("lines.raw")),
        "quoting-messages",
    )
    threads_df = materialize(parsed_df.select("thread").distinct(), "quoting-threads")
    candidates_df = lookup_join(
        messages, broadcast_if_small(threads_df), ["thread"], "left_semi"
    )
    linked_df = parsed_df.join(
        _find_sources(parsed_df, candidates_df), MESSAGE_KEY, "left"
    )
    stripped_df = materialize(_strip_quotes(linked_df), "quotations")
    drop_scratch_tables(parsed_df, threads_df)
    return union_by_name(stripped_df, messages.filter(~has_quote_marker))


def _parse_lines(text: Column) -> Column:
    """Parse text into line structs: ``raw``, ``level``, ``blank`` and ``intro`` (attribution)."""

    def parse_line(raw: Column, prefix: Column) -> Column:
        level = F.regexp_count(prefix, F.lit(">"))
        is_blank = ~F.substr(raw, F.length(prefix) + 1).rlike(r"\S")
        return F.struct(raw.alias("raw"), level.alias("level"), is_blank.alias("blank"))

    def reset_prompt_levels(lines: Column) -> Column:
        """Treat ``>>>`` as a REPL prompt unless a level-2 line indicates real quote nesting."""

        def adjust_level(line: Column) -> Column:
            return F.when(line["raw"].startswith(_REPL_PROMPT), 0).otherwise(
                line["level"]
            )

        adjusted = F.transform(
            lines, lambda line: line.withField("level", adjust_level(line))
        )
        return F.when(F.array_contains(lines["level"], 2), lines).otherwise(adjusted)

    def flag_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            content_line = F.when(next_line["blank"], F.get(lines, i + 2)).otherwise(
                next_line
            )
            precedes_quote = ~content_line["blank"] & (
                content_line["level"] > line["level"]
            )
            return precedes_quote.eqNullSafe(True) & line["raw"].rlike(_ATTRIBUTION)

        return F.transform(
            lines, lambda line, i: line.withField("intro", is_attribution(line, i))
        )

    normalised = F.concat(F.regexp_replace(text, r"\r\n?", "\n"), F.lit("\n"))
    parsed = F.transform(
        F.regexp_extract_all(normalised, F.lit(_LINE), 0),
        lambda raw: let(
            F.regexp_extract(raw, _QUOTE_PREFIX, 0),
            lambda prefix: parse_line(raw, prefix),
        ),
    )
    return let(let(parsed, reset_prompt_levels), flag_attributions)


def _extract_passages(lines: Column) -> Column:
    """Group quoted lines into passage structs of ``level``, ``words``, ``runs`` and ``extent``.

    ``words`` is the word count and ``runs`` holds the shingle hashes. ``extent`` lists the
    passage's line indices, including its attribution line and adjacent blank quoted lines.
    """

    def get_line(i: Column) -> Column:
        return F.get(lines, i)

    def get_body_level(i: Column) -> Column:
        return F.when(
            ~get_line(i)["blank"] & ~get_line(i)["intro"], get_line(i)["level"]
        ).otherwise(0)

    def is_padding(i: Column) -> Column:
        return get_line(i)["blank"] & (get_line(i)["level"] > 0)

    def find_boundaries(step: int) -> Column:
        indices = F.transform(lines, lambda _, i: i)
        quoted_indices = F.filter(indices, lambda i: get_body_level(i) > 0)
        return F.filter(
            quoted_indices, lambda i: get_body_level(i) != get_body_level(i + step)
        )

    def build_passage(first: Column, last: Column) -> Column:
        num_leading = (
            F.when(get_line(first - 1)["blank"] & get_line(first - 2)["intro"], 2)
            .when(get_line(first - 1)["intro"] | is_padding(first - 1), 1)
            .otherwise(0)
        )
        extent = F.sequence(
            first - num_leading, last + F.when(is_padding(last + 1), 1).otherwise(0)
        )
        return let(
            _tokenize(
                F.array_join(F.slice(lines, first + 1, last - first + 1)["raw"], "")
            ),
            lambda words: F.struct(
                get_line(first)["level"].alias("level"),
                F.size(words).alias("words"),
                _hash_shingles(words).alias("runs"),
                extent.alias("extent"),
            ),
        )

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_passage)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hash_shingles(words: Column) -> Column:
    """Hash each word shingle. Input shorter than a shingle gives one hash, and empty input none."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WIDTH + 1, F.lit(1)))
    return F.transform(
        starts,
        lambda _, i: F.xxhash64(
            *(F.get(words, i + offset) for offset in range(SHINGLE_WIDTH))
        ),
    )


def _quotable_shingles(text: Column) -> Column:
    segments = F.array_distinct(
        F.concat(*(F.split(text, delimiter) for delimiter in _SEGMENT_DELIMITERS))
    )
    segment_words = F.transform(segments, lambda segment: _tokenize(segment))
    short_segments = F.filter(
        segment_words, lambda words: F.size(words) < SHINGLE_WIDTH
    )
    shingles = F.transform(
        F.array_append(short_segments, _tokenize(text)),
        lambda words: _hash_shingles(words),
    )
    return F.array_distinct(F.flatten(shingles))


def _find_sources(parsed_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each passage's ``source`` and matched word count (``found``), grouped by message."""
    message_shingles_df = messages.select(
        *MESSAGE_KEY, F.explode(_quotable_shingles(F.col("text"))).alias("run")
    )
    first_seen_df = message_shingles_df.groupBy("run", "thread").agg(
        F.min("message").alias("source")
    )
    passage_shingles_df = parsed_df.select(
        *MESSAGE_KEY, F.posexplode("passages").alias("number", "passage")
    ).select(
        *MESSAGE_KEY,
        "number",
        "passage.words",
        F.posexplode("passage.runs").alias("at", "run"),
    )
    is_earlier = F.col("source") < F.col("message")
    width = F.least("words", F.lit(SHINGLE_WIDTH))
    matched_positions = F.transform(
        F.collect_list(F.when(is_earlier, F.col("at"))),
        lambda i: F.sequence(i, i + width - 1),
    )
    return (
        lookup_join(passage_shingles_df, first_seen_df, ["run", "thread"])
        .groupBy(*MESSAGE_KEY, "number", "words")
        .agg(
            F.size(F.array_distinct(F.flatten(matched_positions))).alias("found"),
            F.max(F.when(is_earlier, F.col("source"))).alias("source"),
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "found", "source"))).alias(
                "sources"
            )
        )
    )


def _strip_quotes(linked_df: DataFrame) -> DataFrame:
    lines, results = F.col("lines"), F.col("verdicts")

    def evaluate_match(passage: Column, match: Column) -> Column:
        num_matched = match["found"]
        level = passage["level"]
        source = F.when(2 * num_matched >= passage["words"], match["source"]).alias(
            "source"
        )
        extent = F.when(
            (num_matched > 0) & (num_matched == passage["words"]), passage["extent"]
        )
        return F.struct(
            -level, num_matched, source, level.alias("level"), extent.alias("extent")
        )

    def get_lines(indices: Column) -> Column:
        return F.transform(indices, lambda i: lines[i])

    def build_quote(result: Column) -> Column:
        removed = F.array_join(get_lines(result["extent"]), "").alias("removed")
        turn = result["source"]["turn"].alias("turn")
        return F.struct(result["level"].alias("level"), turn, removed)

    def rebuild_text(remaining_lines: Column) -> Column:
        collapsed = F.filter(
            remaining_lines,
            lambda line, i: (line != "\n") | (F.get(remaining_lines, i - 1) != "\n"),
        )
        return F.btrim(F.array_join(collapsed, ""), F.lit("\n"))

    removed_indices = F.flatten(F.array_compact(results["extent"]))
    remaining_lines = get_lines(
        F.array_except(F.transform(lines, lambda _, i: i), removed_indices)
    )
    best_match = F.array_max(
        F.filter(results, lambda result: result["source"].isNotNull())
    )
    return linked_df.withColumn(
        "verdicts", F.zip_with("passages", "sources", evaluate_match)
    ).select(
        *MESSAGE_KEY,
        F.when(F.size(removed_indices) > 0, let(remaining_lines, rebuild_text))
        .otherwise(F.col("text"))
        .alias("text"),
        best_match["source"].alias("quoted"),
        F.transform(results, build_quote).alias("quotes"),
    )
