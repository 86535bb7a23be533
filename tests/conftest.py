import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.meter import MetricsCollector
from tests.support import append_input_file, with_transient_failure, load
from zvirka import scratch
from zvirka.session import build_session, with_settings
from zvirka.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Executors may not have the package installed, so stop workers importing it from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as a cluster would.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, as if every table were large."""
    return with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="class")
def meter(spark, tmp_path_factory):
    with MetricsCollector(spark, tmp_path_factory.mktemp("events")) as collector:
        yield collector


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Copy the small tables and append a second file of edge-case rows to each."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in SCHEMAS:
        append_input_file(
            data_dir, table, load(small_data, table).select(list(SCHEMAS[table]))
        )
        append_input_file(data_dir, table, awkward.ROWS.get(table, []))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_input_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def start_failing(monkeypatch):
    """Return a function that makes every task reading an intermediate table fail partway through, forcing a retry."""
    original_store = scratch._store
    return lambda: monkeypatch.setattr(
        scratch, "_store", lambda *args: with_transient_failure(original_store(*args))
    )


@pytest.fixture(scope="session")
def background(tmp_path_factory):
    """Yield a thread pool and a dict of the futures submitted to it, keyed by test."""
    # The base temp directory is created lazily, which is not thread-safe, so create it up front.
    tmp_path_factory.getbasetemp()
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, background):
    """Run ``check(job)`` concurrently for all cases of a test parametrised by ``job``, and return this case's result.

    Jobs on small tables mostly wait for Spark's scheduler, so this is several times faster than running sequentially.
    """
    pool, futures = background
    test_key = request.node.parent, request.node.originalname

    def get_result(check, job):
        if test_key not in futures:
            cases = (
                item
                for item in request.session.items
                if (item.parent, item.originalname) == test_key
            )
            jobs = (case.callspec.params["job"] for case in cases)
            futures[test_key] = {name: pool.submit(check, name) for name in jobs}
        return futures[test_key][job].result()

    return get_result
