"""Tokenize a corpus once and store it in compact blocks, for models that make multiple passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    slice_by_bytes,
    to_list_array,
    pack_ints,
    limit_arrow_batch_bytes,
    unpack_ints,
)
from pubweave.workspace import materialize

# End token, appended after the last word of each document.
_END = np.uint64(2)


@dataclass(frozen=True)
class TokenBlock:
    """A block of complete documents as ragged ``ids``: one per word, followed by an end token.

    The ids index the block's local ``vocabulary`` of hashes, which are consistent across blocks.
    """

    number: int
    doc_ids: pa.Array
    training: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray
    ids: np.ndarray

    @property
    def counted(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to training documents."""
        return np.repeat(self.training, np.diff(self.bounds))


def build_token_blocks(
    docs_df: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Materialize one row per block of about ``block_bytes`` of text, with its token counts."""
    limit_arrow_batch_bytes(docs_df.sparkSession)
    schema = (
        f"doc_ids array<{docs_df.schema['doc_id'].dataType.simpleString()}>, "
        "training array<boolean>, lengths array<long>, vocabulary binary, ids binary, "
        "n_tokens long, n_training long"
    )
    flagged_df = docs_df.select(
        "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("training")
    )
    blocks_df = flagged_df.mapInArrow(
        lambda batches: _tokenise(batches, block_bytes), schema
    )
    return materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Deserialize the rows produced by :func:`build_token_blocks`, one at a time."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield TokenBlock(
                row["block"].as_py(),
                row["doc_ids"].values,
                row["training"].values.to_numpy(zero_copy_only=False),
                lengths_to_offsets(row["lengths"].values.to_numpy()),
                np.frombuffer(row["vocabulary"].as_buffer(), np.uint64),
                unpack_ints(row["ids"].as_py(), np.int32),
            )


def _tokenise(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], block_bytes):
            docs = batch[rows]
            words = TokenizedBatch.split(docs["text"])
            lengths = words.counts + 1
            block_offsets = np.array([0, len(docs)])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(docs["doc_id"], block_offsets),
                    "training": to_list_array(docs["training"], block_offsets),
                    "lengths": to_list_array(lengths, block_offsets),
                    "vocabulary": [
                        np.append(words.vocabulary_hashes(), _END).tobytes()
                    ],
                    "ids": [
                        pack_ints(
                            np.insert(
                                words.ids, words.bounds[1:], len(words.vocabulary)
                            )
                        )
                    ],
                    "n_tokens": [lengths.sum()],
                    "n_training": [lengths[np.asarray(docs["training"])].sum()],
                }
            )
