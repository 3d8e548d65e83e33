"""Tests that operators return exact results and distribute work across tasks under key skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubweave.operators.dedup import (
    keep_first,
    keep_first_in_place,
    deduplicate_within_batches,
)
from pubweave.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    with_group_stats,
    with_small_group_stats,
)
from pubweave.operators.ordering import (
    collapse_runs,
    collect_smallest_values,
    number_rows,
    with_next_row,
)
from pubweave.operators.pairs import (
    co_occurrences,
    count_co_occurrences,
    match_in_buckets,
)
from tests.builders import timestamp_at_day, make_df
from tests.comparison import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def shuffled_joins(configure, many_tasks):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have the key -1."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how, expected", [("left", 30_000), ("left_anti", 0)])
def test_lookup_join_against_aggregate_uses_skew_join(
    spark, configure, shuffled_joins, how, expected
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = make_skewed_df(spark, 30_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how)
    assert len(joined_df.toArrow()) == expected
    assert "skew=true" in get_physical_plan(joined_df)


def test_bloom_filter_split_keeps_all_rows_and_has_no_false_negatives(
    spark, shuffled_joins
):
    df = spark.range(20_000)
    id_hash = F.xxhash64("id")
    splits = split_by_bloom_filter(df, id_hash, df.filter("id % 4 = 0").select(id_hash))
    candidate_ids, unmatched_ids = (
        [row_id for (row_id,) in collect_sorted_rows(split_df)] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(range(0, 20_000, 4)) <= set(candidate_ids) and len(candidate_ids) < 5_050


def test_group_stats_are_salted(spark, shuffled_joins):
    counts_df = with_group_stats(
        make_skewed_df(spark, 3_000), ["key"], [F.count("*").alias("n")], "id"
    )
    assert collect_sorted_rows(counts_df.groupBy("n").count()) == [
        (1, 2_000),
        (1_000, 1_000),
    ]
    assert max_partition_fraction(counts_df.filter("n > 0")) < 0.2


@pytest.mark.parametrize("hot_rows, is_spread", [(200, True), (50_000, False)])
def test_small_group_stats_salt_only_hot_keys(
    spark, shuffled_joins, hot_rows, is_spread
):
    df = make_skewed_df(spark, 3_000).withColumn("key", F.nullif("key", F.lit(1)))
    counts_df = with_small_group_stats(df, "key", {"n": F.count("*")}, "id", hot_rows)
    assert collect_sorted_rows(counts_df.groupBy("n").count()) == [
        (1, 1_999),
        (1_000, 1_000),
    ]
    assert (max_partition_fraction(counts_df.filter("n > 0")) < 0.2) == is_spread


def test_rows_are_numbered_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "z", None]), rng.randrange(3), n)
        for n in range(400)
    ]
    scores_df = make_df(spark, rows, "key string, score int, id int")
    numbered_df = number_rows(scores_df, ["key"], [F.desc("score"), "id"], "place")
    key_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        key_counts[row[0]] += 1
        expected.append((*row, key_counts[row[0]]))
    assert collect_sorted_rows(numbered_df) == sort_rows(expected)


def test_runs_are_merged_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    states = {"restless": ["a", "a", "b", None], "steady": [None], "z": ["a", "b"]}
    keys = rng.choices(list(states), weights=[10, 10, 1], k=400)
    rows = [
        (key, timestamp_at_day(rng.randrange(40)), n, rng.choice(states[key]))
        for n, key in enumerate(keys)
    ]
    events_df = make_df(spark, rows, "key string, at timestamp, id int, state string")
    history = (
        collapse_runs(events_df, "key", "at", "id", ["state"]).toArrow().to_pylist()
    )

    expected = []
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][3], len(run), run[0][1], end_time))
    assert sort_rows(tuple(row.values()) for row in history) == expected


def test_tiled_co_occurrence_counts_include_all_pairs(spark):
    arrays = [list(range(23)), [3, 1, 3], [1, 3], [5], [], None, list(range(20, 28))]
    df = make_df(spark, [(items,) for items in arrays], "items array<int>")
    expected = Counter(
        pair
        for items in arrays
        for pair in itertools.combinations(sorted(set(items or [])), 2)
    )
    counts_df = count_co_occurrences(df, F.col("items"), tile=4)
    assert {row[:2]: row[2] for row in collect_sorted_rows(counts_df)} == expected


def test_large_array_pairs_are_distributed_despite_partition_coalescing(spark):
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    df = make_df(spark, [(list(range(3_000)),)], "items array<int>")
    pairs_df = co_occurrences(df, F.col("items"))
    assert pairs_df.count() == 3_000 * 2_999 // 2
    assert max_partition_fraction(pairs_df) < 0.25


def test_keep_first_in_place_matches_keep_first(spark):
    df = make_skewed_df(spark, 300).withColumn(
        "key", F.when(F.col("id") % 7 > 0, F.col("key"))
    )
    df = df.union(df.filter("id < 30"))
    expected = collect_sorted_rows(keep_first(df, ["key"], ["id"]))
    assert collect_sorted_rows(keep_first_in_place(df, ["key"], ["id"])) == expected


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).select(
        F.greatest("id", F.lit(29_990)).alias("key")
    )
    deduplicated_df = deduplicate_within_batches(df, "key")
    assert [key for (key,) in collect_sorted_rows(deduplicated_df)] == [
        29_990
    ] * 2 + list(range(29_990, 30_000))
    assert "Exchange" not in get_physical_plan(deduplicated_df)


def test_hot_bucket_matches_are_complete_and_distributed(spark, shuffled_joins):
    entries = [(1, n, n < 60, n >= 40) for n in range(100)]
    entries += [(2, 200, True, True), (3, 300, True, False), (3, 301, True, False)]
    schema = "bucket int, member int, is_left boolean, is_right boolean"
    matched_df = match_in_buckets(make_df(spark, entries, schema), tile=6)
    assert collect_sorted_rows(matched_df, "left", "right") == list(
        itertools.product(range(60), range(40, 100))
    )
    assert max_partition_fraction(matched_df) < 0.3


def test_smallest_values_are_limited_before_shuffle(spark, shuffled_joins):
    value = F.nullif(-F.col("id"), F.lit(-2_997))
    smallest_df = collect_smallest_values(
        make_skewed_df(spark, 3_000), ["key"], value, 3, "values"
    )
    expected = [
        (-1, [-2_994, -2_991, -2_988]),
        *((n, [-n]) for n in range(3_000) if n % 3),
    ]
    assert collect_sorted_rows(smallest_df) == expected
    assert "3, Partial" in get_physical_plan(smallest_df)


@pytest.mark.parametrize("descending, wrap", [(False, False), (True, True)])
def test_with_next_row_crosses_partitions_of_a_hot_key(spark, descending, wrap):
    df = make_skewed_df(spark, 900).withColumn("key", F.nullif("key", F.lit(-1)))
    paired_df = with_next_row(
        df, ["key", "id"], {"id": F.col("id")}, "next", descending, wrap
    )
    ids = sorted(range(900), key=lambda n: (n % 3 > 0, n), reverse=descending)
    actual = collect_sorted_rows(paired_df, "id", "next.id", F.spark_partition_id())
    assert [row[:2] for row in actual] == sorted(
        zip(ids, [*ids[1:], ids[0] if wrap else None])
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 200
