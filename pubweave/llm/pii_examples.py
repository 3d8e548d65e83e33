"""Synthetic labelled data for the span model, for sites that cannot retain real PII for training.

Random values of known PII kinds, along with non-PII hard negatives, are inserted into corpus
excerpts, with or without a preceding context keyword. All values are synthetic.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    select_by_kind,
    is_well_formed,
)

# Character set for each template placeholder. "%%" is replaced with valid check digits.
_ALPHABETS = {
    "#": string.digits,
    "^": string.digits[1:],
    "~": string.ascii_lowercase,
    "&": string.digits + "abcdef",
    "!": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# A value is labelled as PII if this evidence score plus its context score (1, 0 or -1) is positive.
_EVIDENT, _LIKELY, _POSSIBLE, _NEVER = 2, 1, 0, -1

_VALUE_TEMPLATES = {
    ("email", _EVIDENT): [
        "~~~~.##@~~~~#.example.com",
        "~~ü~~~~@~~~ö~.example",
        "~~~~ [at] ~~~~~~ [dot] example",
        "~~~.~~~~~(at)~~~~~.example",
        "~~~~ at ~~~~~~ dot example",
    ],
    ("email", _NEVER): ["~~~~ at ~~~~~~~.example", "~~~~~~~ at ^.##", "~~~~~~@^.#.##"],
    ("ip", _LIKELY): [
        "1##.^#.1##.^#",
        "^#.1##.#.1##",
        "1##[.]^#[.]1##[.]^",
        "2001:db8:&&&&:&&&&:&&&:&&&&:&&:&&&&",
        "2001:db8::&&&&:&&&",
    ],
    ("ip", _NEVER): ["^.3##.4##.###", "1#:3#:4#", "^:0#:2#"],
    ("card", _EVIDENT): [
        "^#############%%",
        "^### #### #### ##%%",
        "^###.####.####.##%%",
    ],
    ("card", _LIKELY): [
        "################",
        "^### #### #### ####",
        "^###-####-####-####",
        "3### ###### #####",
    ],
    ("card", _POSSIBLE): ["^############", "3##############", "^##################"],
    ("phone", _EVIDENT): ["+^ (###) 555-####", "+^# ## ########", "+^# ^ ## ## ## ##"],
    ("phone", _LIKELY): [
        "(###) 555-####",
        "^##-555-####",
        "^##.555.####",
        "0^ ## ## ## ##",
        "0^## #######",
        "0^#/#######",
        "0^# #### ####",
    ],
    ("phone", _POSSIBLE): ["555-####", "^#########", "^## ### ###"],
    ("phone", _NEVER): [
        "19##-20##",
        "^ ### ###",
        "^.#######",
        "^# ^# ^# ^# ^# ^#",
        "^#.## ^#.##",
    ],
    ("iban", _EVIDENT): [
        "DE%% #### #### #### #### ##",
        "GB%%BANK" + "#" * 14,
        "BE%%" + "#" * 12,
    ],
    ("iban", _POSSIBLE): [
        "DE## #### #### #### #### ##",
        "AB##############",
        "XY##########",
    ],
    ("ssn", _LIKELY): ["###-##-####"],
    ("ssn", _POSSIBLE): ["#########", "### ## ####"],
    ("birthday", _POSSIBLE): ["1#.0^.19##", "^/2#/19##", "20##-0^-1#"],
    ("secret", _LIKELY): [
        "~~_~~~~_#" + "*" * 24,
        "*" * 21 + "#",
        "*" * 40,
        "KEY" + "!" * 17,
    ],
    ("secret", _POSSIBLE): [
        "~****#***",
        "~~~~~~~##",
        "&" * 16,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ],
    ("secret", _NEVER): [
        "~~~~-~~~~~~-~~~-~~~~~-20##",
        "~~~~~~~_~~~~~~~~_~~~~_v#",
        "~~~~~-1#",
    ],
}

_KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", ' = "', "=")
# Separators between a value and the excerpt; occasionally adds an unrelated adjacent number.
_PADDING_STRINGS = (" ", " ", " ", " ", " ", "\n", ". ", " 12 ")
_EXCERPT_CHARS = 160


def generate_synthetic_examples(
    docs_df: DataFrame, examples: int = 9_000, max_excerpts: int = 1_000
) -> DataFrame:
    """Generate ``examples`` rows of ``text`` with ground-truth ``spans`` to train a span model.

    Values are inserted into excerpts from at most ``max_excerpts`` documents, sampled by text
    hash. Digits and ``@`` signs are stripped from the excerpts so that no unlabelled PII remains.
    If the corpus has no text, values are generated without a surrounding excerpt.
    """
    excerpt_pool_df = _sample_excerpts(docs_df, max_excerpts).agg(
        F.sort_array(F.collect_list("excerpt")).alias("pool")
    )
    templates = [
        (*key, template)
        for key, group in _VALUE_TEMPLATES.items()
        for template in group
    ]
    fields = dict(zip(("kind", "evidence", "shape"), map(list, zip(*templates))))
    examples_df = (
        excerpt_pool_df.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(examples)))
        )
        .select(
            "number",
            _choose_by_hash(F.array_append("pool", ""), "excerpt").alias("excerpt"),
        )
        .repartition(docs_df.sparkSession.sparkContext.defaultParallelism)
        .withColumns(
            {
                name: F.lit(fields[name])[F.col("number") % len(templates)]
                for name in fields
            }
        )
        .withColumns(
            {
                "lead": _choose_by_hash([-1, 0, 1], "lead"),
                "value": _fill_template(F.col("shape")),
            }
        )
    )
    return _insert_values(
        examples_df.withColumn("value", _with_check_digits(F.col("value")))
    )


def _sample_excerpts(docs_df: DataFrame, max_excerpts: int) -> DataFrame:
    """Sample excerpts by text hash, prefiltering so only about ``max_excerpts`` rows are sorted."""
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)))
        + 1
    )
    clean_excerpt = F.regexp_replace(
        F.substring("text", start, _EXCERPT_CHARS), r"[\d@]", ""
    )
    sample_df = docs_df.filter(sample_key * docs_df.count() <= max_excerpts).select(
        sample_key, clean_excerpt.alias("excerpt")
    )
    return sample_df.dropna().distinct().orderBy("lot").limit(max_excerpts)


def _insert_values(examples_df: DataFrame) -> DataFrame:
    """Insert each ``value`` midway into its ``excerpt``, after a keyword if ``lead`` is nonzero."""
    context_score = F.col("lead")
    midpoint = F.lit(_EXCERPT_CHARS // 2)
    keywords = F.when(
        context_score > 0, select_by_kind(F.col("kind"), CONTEXT_KEYWORDS)
    ).when(context_score < 0, NON_PII_KEYWORDS.strip())
    keyword_prefix = F.concat(
        _choose_by_hash(F.split(keywords, r"\s+"), "cue"),
        _choose_by_hash(_KEYWORD_SEPARATORS, "joiner"),
    )
    prefix = F.concat_ws(
        "",
        F.left("excerpt", midpoint),
        _choose_by_hash(_PADDING_STRINGS, "before"),
        keyword_prefix,
    )
    suffix = F.concat(
        _choose_by_hash(_PADDING_STRINGS, "after"), F.substr("excerpt", midpoint + 1)
    )
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples_df.withColumn("opening", prefix).select(
        F.concat("opening", "value", suffix).alias("text"),
        F.array_compact(
            F.array(F.when(F.col("evidence") + context_score > 0, span))
        ).alias("spans"),
    )


def _choose_by_hash(choices: Column | Sequence, salt: str | Column) -> Column:
    """Pick one of ``choices`` deterministically by hashing the example number with ``salt``."""
    choices_array = choices if isinstance(choices, Column) else F.lit(list(choices))
    return choices_array[F.pmod(F.hash("number", F.lit(salt)), F.size(choices_array))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        return F.coalesce(
            _choose_by_hash(F.split(select_by_kind(char, _ALPHABETS), ""), index), char
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(99)),
        lambda digits: F.replace(
            value, F.lit("%%"), F.lpad(digits.cast("string"), 2, "0")
        ),
    )
    valid_candidates = F.filter(
        candidates, lambda candidate: is_well_formed(F.col("kind"), candidate)
    )
    return F.when(value.contains("%%"), valid_candidates[0]).otherwise(value)
