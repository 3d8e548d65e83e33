"""SentencePiece encoding (as a max-plus path search) and decoding.

Regular documents are encoded within their partition, without a shuffle. No piece spans two words,
so the lattice splits at word boundaries and each distinct word is searched once per batch.
Oversized documents are distributed across tasks by :mod:`pubweave.llm.piece_scan`. Both methods
produce the same ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    SPACE,
    to_binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    flatten_texts,
    to_list_array,
    limit_arrow_batch_bytes,
    apply_text_udf,
)
from pubweave.llm.piece_lattice import Lattice
from pubweave.llm.piece_scan import encode_in_chunks
from pubweave.llm.piece_vocabulary import SPACE_MARK, Vocabulary
from pubweave.operators.joins import lookup_join
from pubweave.workspace import materialize

_TEXT_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 17


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    max_direct_chars: int = 65_536,
    chunk_chars: int = 512,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Texts longer than ``max_direct_chars`` characters are encoded in chunks of ``chunk_chars``.
    Null text yields null in all three columns, and empty text yields no ids. ``round_trip`` is
    false only for malformed UTF-8 and for text containing U+2581, which SentencePiece treats as a
    space. Duplicate rows are preserved. Ties between unigram model paths are broken arbitrarily.
    """
    text = F.col("text")
    normalized_text = F.replace(F.make_valid_utf8(text), F.lit(SPACE_MARK), F.lit(" "))
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), normalized_text))
    is_oversized = F.coalesce(F.length(text) > max_direct_chars, F.lit(False))

    def build_output_columns(ids: Column, round_trip: Column) -> dict[str, Column]:
        columns = {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "round_trip": round_trip,
        }
        return {
            name: F.when(text.isNotNull(), value) for name, value in columns.items()
        }

    # Token ids use more memory than their text, and both the worker and the JVM hold a full batch.
    limit_arrow_batch_bytes(docs_df.sparkSession, _TEXT_BYTES)
    direct_result = apply_text_udf(
        docs_df,
        lambda texts: _encode_whole(texts, vocabulary),
        "ids array<int>, restored boolean",
        prefixed_text,
        _TEXT_BYTES,
    )
    regular_df = docs_df.filter(~is_oversized).withColumns(
        build_output_columns(
            direct_result["ids"], direct_result["restored"] & (normalized_text == text)
        )
    )

    row = F.struct("*").alias("row")
    oversized_df = (
        docs_df.filter(is_oversized)
        .drop("token_ids")
        .select(F.sha2(text, 256).alias("digest"), row)
    )
    oversized_df = materialize(oversized_df, "giant-texts")
    texts_df = oversized_df.select("digest", "row.text").withColumn(
        "text", prefixed_text
    )
    token_ids_df = encode_in_chunks(texts_df, vocabulary, chunk_chars)
    joined_df = lookup_join(
        oversized_df, token_ids_df.hint("merge"), ["digest"], "inner"
    )
    encoded_df = joined_df.select("row.*", F.col("ids").alias("token_ids"))
    ids = F.col("token_ids")
    round_trip = decode_ids(ids, vocabulary) == text
    return regular_df.unionByName(
        encoded_df.withColumns(build_output_columns(ids, round_trip))
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids produce no output. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        decoded = _decode_batch(id_lists, vocabulary)
        without_first_byte = pc.binary_replace_slice(decoded, 0, 1, "")
        unprefixed = pc.if_else(
            pc.starts_with(decoded, " "), without_first_byte, decoded
        )
        return pc.if_else(id_lists.is_valid(), unprefixed, None)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def _encode_whole(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, pa.Array]:
    text_bytes, text_offsets = flatten_texts(texts)
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[1:-1] = (text_bytes[1:] == SPACE) & (text_bytes[:-1] != SPACE)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(text_bytes, word_offsets).dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_string())
    slices = slice_by_bytes(unique_words, _LATTICE_BYTES)
    encoded = pa.concat_arrays(
        [_find_best_paths(unique_words[rows], vocabulary) for rows in slices]
    )

    first_word_idx = np.searchsorted(word_offsets, text_offsets)
    ids = []
    round_trip = []
    for rows in slice_by_bytes(texts):
        bounds = first_word_idx[rows.start : rows.stop + 1]
        ids_by_word = encoded.take(words.indices[bounds[0] : bounds[-1]])
        ids.append(
            to_list_array(
                ids_by_word.values, ids_by_word.offsets.to_numpy()[bounds - bounds[0]]
            )
        )
        expected = pc.fill_null(texts[rows], "").cast(pa.binary())
        round_trip.append(pc.equal(_decode_batch(ids[-1], vocabulary), expected))
    return pa.concat_arrays(ids), pa.concat_arrays(round_trip)


def _find_best_paths(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    lattice = Lattice(vocabulary, words)
    start = lattice.bounds[:-1]
    end = lattice.bounds[1:]
    return lattice.sweep(start, end, end, vocabulary.unknown).trace(end)


def _decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown
    )
    piece_bytes, piece_offsets = flatten_texts(vocabulary.surfaces.take(ids))
    row_offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    )
    return to_binary_array(piece_bytes, piece_offsets[row_offsets]).cast(pa.binary())
