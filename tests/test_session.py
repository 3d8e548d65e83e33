"""Tests for the SparkSession helpers."""

import pytest

from pubweave.session import (
    INITIAL_PARTITIONS,
    default_settings,
    run_concurrently,
    min_shuffle_partitions,
)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "999", "pubweave.example": "on"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["8", "on"]
    assert spark.conf.get("pubweave.example", None) is None


def test_min_shuffle_partitions_only_increases_partition_count(spark, configure):
    def get_initial_partitions(minimum):
        with min_shuffle_partitions(spark, minimum):
            return spark.conf.get(INITIAL_PARTITIONS, None)

    assert [get_initial_partitions(20), get_initial_partitions(3)] == ["20", None]
    configure({INITIAL_PARTITIONS: 50})
    assert get_initial_partitions(20) == "50"
