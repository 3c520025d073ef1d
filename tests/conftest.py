import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hypsomap.cli import find_jobs
from hypsomap.runtime.broadcasts import BROADCAST_SETTING
from hypsomap.runtime.session import create_session
from tests.support.odd_tables import odd_rows
from tests.support.tables import write_tables

# Force the query plans used for large tables: many scan tasks, no broadcast joins and no partition coalescing.
LARGE_TABLE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "10KB",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "hypsomap-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def _started_jobs():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def alongside(request, _started_jobs):
    """Return a function that runs ``run_job(job)`` concurrently for every case of a test parametrized by ``job``.

    The function waits for and returns the result of the current case.
    """
    pool, futures = _started_jobs
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is request.function
    ]

    def get_result(run_job):
        for job in jobs:
            if (request.function, job) not in futures:
                futures[request.function, job] = pool.submit(run_job, job)
        return futures[request.function, request.node.callspec.params["job"]].result()

    return get_result


@pytest.fixture
def result_of(alongside):
    """Return a function that runs the test's ``job`` on a session and input tables and collects it to Arrow."""
    return lambda session, tables: alongside(
        lambda job: find_jobs()[job](session, tables).toArrow()
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session
