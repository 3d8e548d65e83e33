"""Link errata, retractions, replies and covers to the paper whose title they quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.status import RECORD_KEY, record_priority
from pubweave.functions.text import words
from pubweave.operators.dedup import keep_first
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.workspace import materialize

MIN_WORDS = 5


def link_notices(combined: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return one row per record whose title contains another title after a ``lead_in`` prefix.

    Titles with fewer than ``min_words`` words are too common to match. Matches are ranked by
    longest quoted title, then record priority. To avoid pairwise comparison, titles are indexed by
    prefix. The index gives the n-gram lengths to try at each offset, and each n-gram is matched
    with an equi-join.
    """
    output_columns = (*RECORD_KEY, "article_title", "suspicious")
    titles = combined.select(
        *output_columns, "doi", words("article_title").alias("words")
    )
    word_count = F.array_size("words")
    titles = materialize(titles, "title-words").filter(word_count >= min_words)

    def hash_prefix(start: Column | int) -> Column:
        return F.xxhash64(F.slice("words", start, min_words)).alias("opening")

    prefix_index = titles.groupBy(hash_prefix(1)).agg(
        F.collect_set(word_count).alias("lengths")
    )
    offsets = (
        titles.filter(word_count > min_words)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(2), word_count - min_words + 1))
        )
        .select(*RECORD_KEY, "start", hash_prefix(F.col("start")))
    )
    ngrams = (
        lookup_join(offsets, prefix_index, ["opening"], "inner")
        .join(titles, list(RECORD_KEY))
        .withColumn("quoted", F.explode("lengths"))
        .filter(F.col("start") + F.col("quoted") - 1 <= word_count)
        .select(
            *output_columns,
            "start",
            "quoted",
            F.slice("words", "start", "quoted").alias("words"),
        )
    )
    paper = record_priority().withField("doi", F.col("doi"))
    papers = titles.groupBy("words").agg(F.min(paper).alias("paper"))
    matches = lookup_join(ngrams, papers, ["words"], "inner")
    lead_in = F.array_join(F.slice(words("article_title"), 1, F.col("start") - 1), " ")
    return keep_first(matches, RECORD_KEY, [-F.col("quoted"), "paper", "start"]).select(
        *output_columns,
        lead_in.alias("lead_in"),
        *(F.col("paper")[name].alias(f"paper_{name}") for name in (*RECORD_KEY, "doi")),
    )


def link_notices_to_papers(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Link errata, retractions, replies and covers to the paper whose title they quote."""
    return link_notices(Merge.from_tables(spark, data_dir, rules).combined, min_words)
