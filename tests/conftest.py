"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starloom.jobs import JOBS
from starloom.reconcile.tables import CleanTables
from starloom.session import build_session
from starloom.sources.store import TableStore
from tests.marketplace import odd_tables, make_example_tables
from tests.support import JobRun, to_dicts, write_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    " -XX:+UseParallelGC -XX:MetaspaceSize=1g -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path of a dataset large enough to measure model and estimate accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), make_example_tables())


@pytest.fixture(scope="session")
def staged(spark, tmp_path_factory):
    """Return a factory that converts Arrow staging tables into the cleaned tables loads read."""

    def build_clean_tables(tables):
        return CleanTables.from_folder(
            spark, write_tables(tmp_path_factory.mktemp("data"), tables)
        )

    return build_clean_tables


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark):
    """Start the selected tests' jobs concurrently, as a single job leaves most cores idle.

    The jobs use a separate Spark session, isolated from per-test config overrides.
    """
    session = spark.newSession()
    pool = ThreadPoolExecutor(4)

    def run_job(job_name, data_dir):
        return JobRun(job_name, data_dir, to_dicts(JOBS[job_name](session, data_dir)))

    requested_runs = [
        item.callspec.params["run"]
        for item in request.session.items
        if _uses_run_fixture(item)
    ]
    yield {
        (job_name, dir_fixture): pool.submit(
            run_job, job_name, request.getfixturevalue(dir_fixture)
        )
        for job_name, dir_fixture in dict.fromkeys(requested_runs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    return started_runs[request.param].result()


def _uses_run_fixture(item):
    return "run" in item.fixturenames


def pytest_collection_modifyitems(items):
    """Order tests that wait on background jobs last, so other tests run in the meantime."""
    items.sort(key=_uses_run_fixture)
