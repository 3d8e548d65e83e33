"""Jaccard similarity joins on text.

Inputs have a ``member`` (the row identifier) and a ``text``. Results have ``left`` and ``right``
members and their exact ``similarity``. Texts are deduplicated before comparison, only texts that
share a signature are compared, and buckets and match lists are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.functions.text import character_grams, jaccard, words
from pubweave.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from pubweave.operators.minhash import band_signatures, bands_needed, signature_bitmap
from pubweave.operators.pairs import match_in_buckets
from pubweave.session import shuffle_partitions
from pubweave.workspace import materialize

BAND_LENGTH = 7

# Larger word sets use single-word signatures, as they would generate too many word pairs.
_PAIR_SIGNATURE_LIMIT = 64


def similar_by_words(df: DataFrame, threshold: float, min_words: int = 1) -> DataFrame:
    """Return all pairs ``left < right`` whose word-set similarity is at least ``threshold``.

    There are no false negatives. With words sorted by ascending frequency, two matching sets must
    share two words in their prefixes (prefix filtering; Wang et al., 2012). Unrelated texts seldom
    share a pair of rare words, but these false positives still grow quadratically with the input.
    A 64-bit word bitmap prunes them during the join, before any pair is shuffled.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    word_set = F.sort_array(F.array_distinct(words("text")))
    canonical = (
        df.select("member", _evaluate_once(word_set.alias("words")))
        .filter(F.array_size("words") >= min_words)
        .select("member", F.array_join("words", " ").alias("text"))
    )
    members = materialize(_with_text_id(canonical, "text"), "word-sets")
    texts = materialize(_distinct_texts(members, "text"), "distinct-texts")

    exact_threshold = Fraction(str(threshold))
    left, right = F.col("left"), F.col("right")
    candidates = _word_candidates(texts, exact_threshold)
    similar_pairs = _verify_candidates(
        candidates, texts, lambda text: F.split(text, " "), threshold
    )
    duplicate_pairs = texts.filter("lone IS NULL").select(
        "text_id", "text_id", "lone", "lone", F.lit(1.0)
    )
    return (
        _expand_duplicates(similar_pairs.union(duplicate_pairs), members)
        .filter((F.col("similarity") < 1) | (left < right))
        .withColumns({"left": F.least(left, right), "right": F.greatest(left, right)})
    )


def similar_by_trigrams(
    queries: DataFrame,
    corpus: DataFrame,
    threshold: float,
    recall: float = 0.99,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Match queries (``left``) to corpus rows with a trigram similarity of at least ``threshold``.

    The trigram vocabulary is too small to have rare tokens, so candidates come from MinHash bands.
    A pair exactly at the threshold is found with probability ``recall``, more similar pairs almost
    certainly, and identical texts always. Whether a pair is found depends only on its two texts. A
    larger ``band_length`` requires more hashing but produces fewer false-positive candidates.
    """
    combined = queries.select(F.col("member").alias("query"), "text").unionByName(
        corpus.select(F.col("member").alias("found"), "text"), allowMissingColumns=True
    )
    tagged = combined.filter(F.length("text") >= 3).select(
        F.struct("query", "found").alias("member"),
        F.isnotnull("query").alias("is_left"),
        "text",
    )
    members = materialize(_with_text_id(tagged, "is_left", "text"), "texts")
    texts = _distinct_texts(members, "is_left", "text")

    band_params = bands_needed(band_length, threshold, recall), band_length
    query_entries = _band_entries(
        texts.filter("is_left"), band_signatures("text", *band_params)
    )
    # Few corpus signatures match a query, so prefilter them with a bitmap before exploding.
    query_bitmap = signature_bitmap(query_entries.select("bucket"))
    corpus_entries = _band_entries(
        texts.filter("NOT is_left"), band_signatures("text", *band_params, query_bitmap)
    )
    size_cols = ("left.size", "right.size")
    candidates = (
        match_in_buckets(query_entries.union(corpus_entries))
        .filter(F.least(*size_cols) / F.greatest(*size_cols) >= threshold)
        .select(
            F.col("left.text_id").alias("left"), F.col("right.text_id").alias("right")
        )
    )
    similar_pairs = _verify_candidates(candidates, texts, character_grams, threshold)
    return _expand_duplicates(similar_pairs, members).select(
        F.col("left.query").alias("left"),
        F.col("right.found").alias("right"),
        "similarity",
    )


def _evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a generator so that predicate pushdown can't duplicate their evaluation."""
    return F.inline(F.array(F.struct(*columns)))


def _with_text_id(df: DataFrame, *key_cols: str) -> DataFrame:
    key_parts = (F.col(name).cast("string") for name in key_cols)
    return df.withColumn("text_id", F.unhex(F.md5(F.concat_ws(":", *key_parts))))


def _distinct_texts(members: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate by ``text_id``. ``lone`` is the text's only member, or null if it has several."""
    single_member = F.when(F.count("*") == 1, F.first("member")).alias("lone")
    return members.groupBy("text_id", *key_cols).agg(single_member)


def _band_entries(texts: DataFrame, signatures: Column) -> DataFrame:
    repartitioned = texts.repartition(shuffle_partitions(texts.sparkSession), "text_id")
    # With a plain explode, the optimiser would infer a filter that evaluates the UDF again.
    entries = repartitioned.withColumn(
        "size", F.array_size(character_grams("text"))
    ).select(
        F.explode_outer(signatures).alias("bucket"),
        F.struct("size", "text_id").alias("member"),
        "is_left",
        (~F.col("is_left")).alias("is_right"),
    )
    return materialize(entries.dropna(subset=["bucket"]), "bands")


def _ceil_share(size: Column, ratio: Fraction) -> Column:
    return F.ceil(size * ratio.numerator / ratio.denominator).cast("int")


def _word_candidates(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate text ID pairs, including all whose word similarity meets ``threshold``.

    Each differing bit in two ``outline`` bitmaps implies a word found in only one of the texts.
    A match has at most ``(1 - threshold) / (1 + threshold)`` times its combined size of such words.
    """
    prefixes = materialize(_build_prefixes(texts, threshold), "prefixes")
    left, right = F.col("left"), F.col("right")
    hamming_distance = F.bit_count(left["outline"].bitwiseXOR(right["outline"]))
    combined_size = left["size"] + right["size"]
    return (
        match_in_buckets(_prefix_signatures(prefixes, threshold))
        .filter(
            (left < right) & (left["size"] >= _ceil_share(right["size"], threshold))
        )
        .filter(
            hamming_distance
            <= combined_size
            - 2 * _ceil_share(combined_size, threshold / (1 + threshold))
        )
        .select(left["text_id"].alias("left"), right["text_id"].alias("right"))
    )


def _build_prefixes(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each text's word bitmap (``outline``) and a ``prefix`` of its rarest words.

    The prefix length is the number of words a matching text may lack, plus two. Any global word
    order finds the same pairs, so very rare words are treated as equally frequent. This keeps the
    frequency table small enough to broadcast, so a text's words stay in one partition.
    """
    word = F.explode(F.split("text", " ")).alias("word")
    word_counts = materialize(texts.select(word).groupBy("word").count(), "word-counts")
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    frequent_words = word_counts.filter(
        F.col("count") > max(1, total_words // MAX_BROADCAST_KEYS)
    )
    frequency_window = Window.partitionBy("text_id").orderBy(
        F.asc_nulls_first("count"), "word"
    )
    size = F.col("size")
    in_prefix = F.col("place") <= size - _ceil_share(size, threshold) + 2
    prefix_word = F.when(in_prefix, F.struct("place", "word"))
    return (
        texts.repartition(shuffle_partitions(texts.sparkSession), "text_id")
        .withColumn("size", F.array_size(F.split("text", " ")))
        .select("text_id", "size", word)
        .join(F.broadcast(frequent_words), "word", "left")
        .withColumn("place", F.row_number().over(frequency_window))
        .groupBy("text_id", "size")
        .agg(
            F.sort_array(F.collect_list(prefix_word))["word"].alias("prefix"),
            F.expr("bit_or(shiftleft(1L, int(xxhash64(word) & 63)))").alias("outline"),
        )
    )


def _prefix_signatures(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate bucket entries for each text as the larger (right) and smaller (left) side of a pair.

    A higher fraction of the smaller text's words must overlap, so a shorter prefix is enough. Its
    size also determines whether the join key is a word pair (``i < j``) or one word (``i == j``).
    """
    size, i, j = F.col("size"), F.col("i"), F.col("j")
    is_long = size > _PAIR_SIGNATURE_LIMIT
    may_match_short = _ceil_share(size, threshold) <= _PAIR_SIGNATURE_LIMIT
    last_index = F.when(may_match_short, F.array_size("prefix") - 1).otherwise(i)
    max_unmatched = size - _ceil_share(size, 2 * threshold / (1 + threshold))
    return (
        prefixes.select("*", F.posexplode("prefix").alias("i", "word"))
        .withColumn("j", F.explode(F.sequence(i, last_index)))
        .filter((i < j) | is_long)
        .select(
            F.xxhash64("word", F.col("prefix")[j]).alias("bucket"),
            F.struct("size", "text_id", "outline").alias("member"),
            F.when(is_long, (i == j) & (i <= max_unmatched))
            .otherwise(j <= max_unmatched + 1)
            .alias("is_left"),
            F.lit(True).alias("is_right"),
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    tokenize: Callable[[Column], Column],
    threshold: float,
) -> DataFrame:
    """Return distinct text ID pairs that meet ``threshold``, with ``lone`` members and similarity."""
    pairs = candidates.distinct()
    for side in ("left", "right"):
        side_cols = (side, f"{side}_text", f"{side}_lone")
        side_texts = texts.select("text_id", "text", "lone").toDF(*side_cols)
        pairs = lookup_join(pairs, side_texts, [side], "inner")
    id_cols = ("left", "right", "left_lone", "right_lone")
    token_cols = (
        tokenize(F.col("left_text")).alias("a"),
        tokenize(F.col("right_text")).alias("b"),
    )
    return (
        pairs.select(*id_cols, _evaluate_once(*token_cols))
        .select(*id_cols, jaccard("a", "b").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _expand_duplicates(text_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand text ID pairs into member pairs. Only duplicated texts need the tiled join."""
    pairs = materialize(text_pairs, "text-pairs")
    has_duplicates = F.isnull("left_lone") | F.isnull("right_lone")
    pair_sides = pairs.filter(has_duplicates).select(
        F.struct("left", "right", "similarity").alias("bucket"),
        F.posexplode(F.array("left", "right")).alias("end", "text_id"),
    )
    entries = members.select("text_id", "member").join(pair_sides, "text_id")
    side_flags = {"is_left": F.col("end") == 0, "is_right": F.col("end") == 1}
    expanded_pairs = match_in_buckets(entries.withColumns(side_flags))
    one_to_one_pairs = pairs.filter(~has_duplicates).select(
        "left_lone", "right_lone", "similarity"
    )
    return expanded_pairs.select("left", "right", "bucket.similarity").union(
        one_to_one_pairs
    )
