"""Shared fixtures, and a hook that runs independent tests concurrently.

Small Spark jobs spend most of their time in single-threaded query planning, so running several tests
concurrently in one session makes the suite a few times faster.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from peerloom import build_session
from peerloom.functions.scratch import SMALL_INPUT_BYTES
from peerloom.functions.skew import ROWS_PER_SLICE
from tests.odd_school import generate_edge_case_school
from tests.support import write_school

# Thousands of tiny jobs gain nothing from the optimising JIT compiler, which would use most of the CPU.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session that treats every input as large and a key with a dozen or so rows as a hot key."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "0")
    session.conf.set(ROWS_PER_SLICE, "6")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_school(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    return write_school(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_school(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def schools(
    spark, crowded_spark, data_dir, odd_dir, empty_dir
) -> dict[str, tuple[SparkSession, str]]:
    """Map each test scenario to its Spark session and input directory."""
    return {
        "tiny": (spark, str(data_dir / "sf0.001")),
        "small": (spark, str(data_dir / "sf0.01")),
        "medium": (spark, str(data_dir / "sf0.1")),
        "odd": (spark, odd_dir),
        "crowded": (crowded_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


_SHAREABLE_FIXTURES = {
    "spark",
    "crowded_spark",
    "data_dir",
    "odd_rows",
    "odd_dir",
    "empty_dir",
    "schools",
    "tmp_path",
}
_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return (
        inspect.signature(test.function).parameters.keys()
        - _get_parameters(test).keys()
    )


def _is_independent(test: pytest.Function) -> bool:
    """Return whether a test is in this suite and uses no fixtures, such as patches, that could affect other tests."""
    return (
        test.path.is_relative_to(Path(__file__).parent)
        and _get_fixture_names(test) <= _SHAREABLE_FIXTURES
    )


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Order serial tests last so that they run after all independent tests have finished."""
    items.sort(key=lambda test: not _is_independent(test))


@pytest.fixture(scope="session", autouse=True)
def start_independent_tests(request, tmp_path_factory) -> Iterator[None]:
    def resolve_arguments(test: pytest.Function) -> dict:
        return _get_parameters(test) | {
            name: (
                tmp_path_factory.mktemp("case")
                if name == "tmp_path"
                else request.getfixturevalue(name)
            )
            for name in _get_fixture_names(test)
        }

    pool = ThreadPoolExecutor(8)
    for test in filter(_is_independent, request.session.items):
        test.stash[_OUTCOME_KEY] = pool.submit(test.function, **resolve_arguments(test))
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test that was started in the background and report any failure with its original traceback."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
