"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Unlike a signature of fixed length, such a sketch (FracMinHash; Irber et al., 2022) samples all
texts at one rate. So the sketch of a union is the union of the sketches, and the share of one
sketch found in another estimates containment, however unequal the two texts are. Everything here
is a built-in function; a sketch is a sorted array of distinct longs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.expressions import let
from pubweave.operators.joins import lookup_join
from pubweave.operators.ordering import with_next_row

WIDTH = 5
SCALE = 8

_HASH_BITS = 60


def sketch_text(text: Column | str, scale: int = SCALE, width: int = WIDTH) -> Column:
    """The hashes in the lowest ``1 / scale`` of the range, of all runs of ``width`` words.

    Words lie between ASCII white space and are compared in lower case. A shorter text is one
    shingle. A null text, or one without words, has an empty sketch.
    """

    def retained(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))
        shingles = F.transform(
            starts,
            lambda word, at: F.shiftrightunsigned(
                F.xxhash64(
                    word, *(F.get(words, at + step) for step in range(1, width))
                ),
                64 - _HASH_BITS,
            ),
        )
        return F.filter(shingles, lambda shingle: shingle < (1 << _HASH_BITS) // scale)

    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    hashed = F.transform(F.array_remove(pieces, ""), lambda word: F.xxhash64(word))
    return F.sort_array(F.array_distinct(let(hashed, retained)))


def merge_sketches(first: Column, second: Column) -> Column:
    """The sketch of the shingles of both texts together."""
    return F.sort_array(F.array_union(first, second))


def containment(inner: Column, outer: Column) -> Column:
    """The estimated share of one text's shingles that the other has; null for an empty sketch."""
    return F.try_divide(F.size(F.array_intersect(inner, outer)), F.size(inner))


def fingerprint(text: Column | str, scale: int = SCALE, width: int = WIDTH) -> Column:
    """A text's ``sketch``, with a ``digest`` that tells apart texts too short to fill one."""
    digest = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.struct(
        digest.alias("digest"), sketch_text(text, scale, width).alias("sketch")
    )


def has_empty_sketch(value: Column) -> Column:
    """Whether a fingerprint kept no hash, so that it can recognise only an equal text."""
    return F.size(value["sketch"]) == 0


def likeness(own: Column, other: Column) -> Column:
    """How much of one fingerprint lies in another, from 0 to 1; always 1 for equal texts.

    Where ``own`` :func:`has_empty_sketch`, 0 says that the texts differ but not by how much.
    """
    estimate = F.coalesce(containment(own["sketch"], other["sketch"]), F.lit(0.0))
    return F.when(own["digest"] == other["digest"], 1.0).otherwise(estimate)


def format_fingerprint(value: Column) -> Column:
    """A fingerprint as text for storage: ``digest:hash,hash,...`` in hexadecimal."""
    hashes = F.array_join(F.transform(value["sketch"], lambda each: F.hex(each)), ",")
    return F.concat(F.hex(value["digest"]), F.lit(":"), hashes)


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, width: int = WIDTH
) -> DataFrame:
    """Add the ``fingerprint`` of each whole text, without a shuffle. All rows stay."""
    return docs.withColumn("fingerprint", fingerprint("text", scale, width))


def compare_neighbours(
    docs: DataFrame, tie_break: Sequence[Column | str] = ()
) -> DataFrame:
    """Add each ``fingerprint``, the ``next_text`` by descending ``doc_id``, and ``near_next``.

    That :func:`likeness` to the next text shows runs of copies, and elsewhere how alike unrelated
    texts look. The first document follows the last. A null text is empty, and a long one is read
    whole. Null ids come last, and rows that share an id by a descending hash of their text. All
    rows stay. A well-spread ``tie_break`` lets several tasks share a crowd of equal rows.
    """
    order = ["doc_id", F.xxhash64(F.coalesce("text", F.lit(""))), *tie_break]
    values = {"fingerprint": fingerprint("text"), "text": F.col("text")}
    paired = with_next_row(docs, order, values, "next_text", descending=True, wrap=True)
    own = F.col("fingerprint")
    following = F.col("next_text")
    compared = paired.withColumn("near_next", likeness(own, following["fingerprint"]))
    return compared.withColumn("next_text", F.coalesce(following["text"], F.lit("")))


def compare_edits(fingerprinted: DataFrame, edited: Column | str) -> DataFrame:
    """Add the ``edited_fingerprint`` of each text's other version, and ``near_edited``.

    That :func:`likeness` estimates how much of the text survives the edit. A null version is empty.
    """
    both = fingerprinted.withColumn("edited_fingerprint", fingerprint(edited))
    return both.withColumn(
        "near_edited", likeness(both["fingerprint"], both["edited_fingerprint"])
    )


def merge_sketches_by_group(
    fingerprinted: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """The merged sketch of each group as one row per ``hash``, so a group may be of any size."""
    return fingerprinted.select(
        *keys, F.explode("fingerprint.sketch").alias("hash")
    ).distinct()


def estimate_containment(fingerprinted: DataFrame, merged: DataFrame) -> DataFrame:
    """For each ``doc_id``, its estimated ``containment`` in a sketch from :func:`merge_by_group`.

    This tells, say, how much of each new document a whole earlier crawl holds already. Rows with
    the same id count as one document, and one with an empty sketch gets null.
    """
    own = fingerprinted.select(
        "doc_id", F.explode_outer("fingerprint.sketch").alias("hash")
    )
    known = merged.select("hash", F.lit(True).alias("known")).distinct()
    return (
        lookup_join(own.distinct(), known, ["hash"], scatter_nulls_by="doc_id")
        .groupBy("doc_id")
        .agg(F.try_divide(F.count("known"), F.count("hash")).alias("containment"))
    )
