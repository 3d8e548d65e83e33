"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from pubweave.catalog import discover_jobs
from pubweave.session import build_session
from pubweave.workspace import cleanup_scratch_dir
from tests.awkward_rows import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Tests are short, so the JVM's optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("pubweave tests", settings)
    yield session
    cleanup_scratch_dir(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest sample plus null, blank, duplicate and malformed rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def job_run(spark, awkward_dir):
    """Provide a function that submits a job on the edge-case tables, at most once per job.

    It returns a future of the job's DataFrame and its rows as an Arrow table. Jobs run concurrently
    because, on such small inputs, each spends most of its time waiting for Spark.
    """

    def run_job(name):
        result_df = jobs[name](spark, awkward_dir)
        return result_df, result_df.toArrow()

    jobs = discover_jobs()
    pool = ThreadPoolExecutor(max_workers=4)
    yield cache(lambda name: pool.submit(run_job, name))
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs span several tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
