"""Tests for scratch paths and temporary tables on the cluster's configured storage."""

from types import SimpleNamespace

import pytest

from pubweave.session import run_concurrently
from pubweave.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint_by_key,
    list_paths,
    materialize,
    new_scratch_path,
    replace_scratch_table,
    temporary_tables,
)
from tests.comparison import get_physical_plan


def mock_cluster_session(application_id, settings):
    """Return a mock SparkSession for a YARN cluster."""
    spark_context = SimpleNamespace(
        applicationId=application_id, master="yarn", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session(
        "configured", {CHECKPOINT_DIR_KEY: "hdfs://cluster/shared/"}
    )
    first_path = new_scratch_path(session, "x")
    second_path = new_scratch_path(session, "x")
    assert first_path != second_path and first_path.startswith(
        "hdfs://cluster/shared/pubweave-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_cluster_session("unconfigured", {}), "x")


def test_list_paths_treats_glob_characters_in_directory_literally(spark, tmp_path):
    (tmp_path / "a[1] b" / "x").mkdir(parents=True)
    assert [path[-8:] for path in list_paths(spark, str(tmp_path / "a[1] b"), "*")] == [
        "a[1] b/x"
    ]
    assert list_paths(spark, str(tmp_path / "absent"), "*") == []


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with temporary_tables(spark):
        temp_df = materialize(outer_df, "passing")
        temp_dir = temp_df.inputFiles()[0].rpartition("/")[0]
        assert list_paths(spark, temp_dir, "*")
    assert list_paths(spark, temp_dir, "*") == []
    assert outer_df.count() == 3


def test_replace_scratch_table_deletes_previous_iteration_but_not_external_table(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = replace_scratch_table(external_df, external_df, "pass")
    first_dir = first_df.inputFiles()[0].rpartition("/")[0]
    second_df = replace_scratch_table(first_df, first_df.filter("id > 0"), "pass")
    assert (
        external_df.count(),
        second_df.count(),
        list_paths(spark, first_dir, "*"),
    ) == (3, 2, [])


def test_temporary_tables_deletes_tables_from_concurrent_actions(spark):
    with temporary_tables(spark):
        [temp_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "threaded")
        )
        temp_dir = temp_df.inputFiles()[0].rpartition("/")[0]
    assert list_paths(spark, temp_dir, "*") == []


def test_dataframes_checkpointed_by_same_key_join_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df, right_df = (
        checkpoint_by_key(spark.range(num_rows), "id", 3) for num_rows in (20, 30)
    )
    joined_df = left_df.join(right_df, "id")
    assert len(joined_df.collect()) == 20 and "Exchange" not in get_physical_plan(
        joined_df
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
