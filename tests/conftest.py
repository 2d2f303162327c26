"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.operators.skew import MIN_SLICE_ROWS_SETTING
from forecourt.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CONCURRENT_CASES, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The JVM's optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def big_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and a very low hot-key threshold.

    This lets small inputs exercise the large-scale code paths: salted joins and sliced groups.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def check_each(subtests) -> Callable[[Callable, Iterable], None]:
    """Return a helper that checks cases in a thread pool and reports each as a subtest."""

    def run(check: Callable, cases: Iterable) -> None:
        with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
            futures = [(case, pool.submit(check, case)) for case in cases]
        for case, future in futures:
            with subtests.test(getattr(case, "__name__", str(case))):
                future.result()

    return run


@pytest.fixture
def out(tmp_path) -> str:
    """Return a warehouse output path whose name requires URI escaping."""
    return str(tmp_path / "our warehouse")
