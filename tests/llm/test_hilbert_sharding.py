"""Test Hilbert curve properties, shard balance and data skipping."""

import itertools
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from pubweave.llm.hilbert_sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from pubweave.llm.jobs import hilbert_shards
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows


def assert_balanced_contiguous_shards(sharded_df, num_rows, num_shards):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == num_rows == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_covers_grid_in_unit_steps_with_contiguous_subcubes(spark, axes, bits):
    grid = [(list(cell),) for cell in itertools.product(range(2**bits), repeat=axes)]
    index_col = hilbert_index([F.col("cell")[axis] for axis in range(axes)], bits)
    indices, cells = zip(
        *collect_sorted_rows(make_df(spark, grid, "cell array<int>"), index_col, "cell")
    )
    assert indices == tuple(range(len(grid)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in itertools.pairwise(cells)
    )
    subcubes = {
        (index >> axes, *(x >> 1 for x in cell)) for index, cell in enumerate(cells)
    }
    assert len(subcubes) == len(grid) >> axes


def reference_cell_indices(values, num_cells):
    keys = [(value is not None, value) for value in values]
    boundaries = [
        sorted(keys)[cell * len(keys) // num_cells] for cell in range(1, num_cells)
    ]
    return [
        (sum((boundary < key) + (boundary <= key) for boundary in boundaries) + 1) // 2
        for key in keys
    ]


def reference_hilbert_index(x, y, side):
    """Compute the standard 2D Hilbert index recursively, reflecting the first and last quadrants."""
    if side == 1:
        return 0
    half = side // 2
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    x, y = x % half, y % half
    local_coords = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half * half + reference_hilbert_index(*local_coords, half)


def test_shard_assignments_match_reference(spark, many_tasks):
    rng = random.Random(5)
    num_rows = 503
    num_shards = 7
    sizes = [rng.choice([None, 1, 1, rng.randrange(999)]) for _ in range(num_rows)]
    sites = [
        rng.choice([None, "hot", f"site{rng.randrange(40)}"]) for _ in range(num_rows)
    ]
    curve_indices = [
        reference_hilbert_index(*cell, 16)
        for cell in zip(
            reference_cell_indices(sizes, 16), reference_cell_indices(sites, 16)
        )
    ]
    id_hashes = [
        xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        for doc_id in range(num_rows)
    ]
    ranked_ids = enumerate(
        sorted(
            range(num_rows),
            key=lambda doc_id: (curve_indices[doc_id], id_hashes[doc_id]),
        )
    )
    expected = sorted(
        (doc_id, curve_indices[doc_id], shard, slot)
        for shard, shard_entries in itertools.groupby(
            ranked_ids, lambda entry: entry[0] * num_shards // num_rows
        )
        for slot, (_, doc_id) in enumerate(shard_entries)
    )
    df = make_df(
        spark, zip(range(num_rows), sizes, sites), "doc_id long, size int, site string"
    )
    sharded_df = assign_shards(df, ["size", "site"], num_shards, bits=4)
    assert (
        collect_sorted_rows(sharded_df, "doc_id", "curve_index", "shard", "slot")
        == expected
    )


def test_filter_on_either_skewed_column_skips_most_files(spark, tmp_path):
    rng = random.Random(13)
    rows = [
        (doc_id, rng.paretovariate(0.5), f"site{rng.randrange(999):03}")
        for doc_id in range(4_000)
    ]
    df = make_df(spark, rows, "doc_id long, size double, site string")
    sharded_df = assign_shards(df, ["size", "site"], 32)
    assert_balanced_contiguous_shards(sharded_df, 4_000, 32)
    shard_bounds = compute_shard_bounds(sharded_df, ["size", "site"]).collect()
    for column, value in (("size", 9.0), ("site", "site300")):
        assert (
            sum(
                bounds[column]["min"] <= value <= bounds[column]["max"]
                for bounds in shard_bounds
            )
            <= 12
        )

    assert get_physical_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = tmp_path.glob("shards/shard=*/*.parquet")
    slots_per_file = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert sum(map(len, slots_per_file)) == 4_000
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS[:2],
        [*EDGE_CASE_ROWS, *((i, "one hot text", "en") for i in range(500))],
    ],
)
def test_shards_are_balanced_for_edge_cases_and_skewed_keys(spark, many_tasks, rows):
    sharded_df = assign_shards(documents(spark, rows), ["lang", "rank"], 7)
    assert_balanced_contiguous_shards(sharded_df, len(rows), 7)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "row"
    ) == collect_sorted_rows(documents(spark, rows), "doc_id", "text", "row")


def test_preserves_special_column_names_and_overwrites_output_columns(spark):
    column_names = ["doc_id", "back`tick", "dotted.name", "two words"]
    df = spark.range(3).select(*["id"] * 5).toDF(*column_names, "Shard")
    sharded_df = assign_shards(df, ["doc_id"], 3)
    assert sharded_df.columns == [*column_names, "curve_index", "shard", "slot"]
    assert sorted(sharded_df.drop("curve_index").collect()) == [
        (i,) * 5 + (0,) for i in range(3)
    ]


def test_weights_balance_partitions_without_changing_shard_assignments(spark):
    size = F.when(F.col("id") % 20 == 0, 1_000).otherwise(1).alias("size")
    df = spark.range(4_000).select(F.col("id").alias("doc_id"), size)
    weighted_df = assign_shards(df, ["size"], 3, weight=F.col("size"))
    assert collect_sorted_rows(weighted_df) == collect_sorted_rows(
        assign_shards(df, ["size"], 3)
    )
    partition_loads = defaultdict(int)
    for partition_id, size in collect_sorted_rows(
        weighted_df, F.spark_partition_id(), "size"
    ):
        partition_loads[partition_id] += size
    assert max(partition_loads.values()) < 0.2 * sum(partition_loads.values())


def test_job_assigns_every_document_to_a_shard(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    sharded_df = hilbert_shards(spark, sample_dir)
    assert "Python" not in get_physical_plan(sharded_df)
    assert_balanced_contiguous_shards(sharded_df, len(texts), 16)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
