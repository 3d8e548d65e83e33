"""Corpus-wide counts for text blocks, without a per-token shuffle or a broadcast table.

Each block pre-aggregates its hashed keys and sends the partial counts to the buckets that own
those keys. Each bucket sums the partial counts and returns the totals in request order. A block
sends each key only once, regardless of its frequency, so hot keys do not skew the buckets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pubweave.llm.batches import (
    lengths_to_offsets,
    distinct_hashes,
    pack_ints,
    release_memory,
    unpack_ints,
)

REQUEST_SCHEMA = "block long, counter int, bucket int, key_gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, counter int, bucket int, totals binary, leads binary, counted_keys long"


def build_requests(
    block_id: int, counter_id: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build request rows that add ``counts`` to a counter. ``keys`` must be sorted and distinct."""
    bucket_ids = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    used_buckets, sizes = np.unique(bucket_ids.astype(np.int32), return_counts=True)
    offsets = lengths_to_offsets(sizes)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return pa.record_batch(
        {
            "block": np.full(len(used_buckets), block_id, np.int64),
            "counter": np.full(len(used_buckets), counter_id, np.int32),
            "bucket": used_buckets,
            "key_gaps": _pack_rows(deltas, offsets),
            "counts": _pack_rows(counts.astype(np.int32), offsets),
        }
    )


def aggregate_requests(requests: DataFrame, buckets: int) -> DataFrame:
    """Return one row of ``totals`` and ``leads`` per request row, using one task per bucket.

    Exactly one sender of each key is flagged as its *leader*, so the key can be emitted only once.
    Within a counter, ``counted_keys`` sums to the number of keys with a positive total.
    """
    partitioned = requests.repartitionById(buckets, "bucket")
    return partitioned.groupBy("bucket", "counter").applyInArrow(
        _aggregate_bucket, _RESPONSE_SCHEMA
    )


def get_totals(responses: pa.Table, counter_id: int) -> np.ndarray:
    """Extract the total count of each key in a counter from one block's responses."""
    return _unpack_responses(responses, counter_id, "totals", np.int64)


def get_leader_flags(responses: pa.Table, counter_id: int) -> np.ndarray:
    """Extract the leader flag of each key in a counter from one block's responses."""
    return _unpack_responses(responses, counter_id, "leads", np.bool_)


def _aggregate_bucket(requests: pa.Table) -> pa.Table:
    keys = [
        unpack_ints(row.as_py(), np.uint64).cumsum() for row in requests["key_gaps"]
    ]
    counts = np.concatenate(
        [unpack_ints(row.as_py(), np.int32) for row in requests["counts"]]
    )
    offsets, keys = lengths_to_offsets([len(row) for row in keys]), np.concatenate(keys)
    key_idx = distinct_hashes(keys)[1]
    totals = np.bincount(key_idx, counts).astype(np.int64)
    leader_idx = np.empty(len(totals), np.int64)
    is_leader = np.zeros(len(key_idx), bool)
    leader_idx[key_idx] = np.arange(len(key_idx))
    is_leader[leader_idx] = True
    counted_keys = np.zeros(len(requests), np.int64)
    counted_keys[0] = np.count_nonzero(totals)
    release_memory()
    return (
        requests.select(["block", "counter", "bucket"])
        .append_column("totals", _pack_rows(totals[key_idx], offsets))
        .append_column("leads", _pack_rows(is_leader, offsets))
        .append_column("counted_keys", pa.array(counted_keys))
    )


def _pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [pack_ints(values[start:stop]) for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def _unpack_responses(
    responses: pa.Table, counter_id: int, column: str, dtype: type
) -> np.ndarray:
    rows = responses.filter(pc.equal(responses["counter"], counter_id)).sort_by(
        "bucket"
    )
    return np.concatenate(
        [np.empty(0, dtype), *(unpack_ints(row.as_py(), dtype) for row in rows[column])]
    )
