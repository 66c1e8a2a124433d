import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from neuraltable.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Small test queries finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", **config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    return write_empty_tables(small_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def running_queries(request, spark) -> Iterator[dict[str, Future]]:
    """Run the queries of a module's selected tests concurrently, since each mostly waits."""
    pool = ThreadPoolExecutor(5)

    def submit(run: Callable, tables: str = "odd_tables") -> Future:
        folder = request.getfixturevalue(tables)
        return pool.submit(lambda: run(spark, folder).toArrow())

    yield {
        test.nodeid: submit(**mark.kwargs)
        for test in request.session.items
        if test.module is request.module
        for mark in test.iter_markers("query")
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> pa.Table:
    """Return the result of the query in the test's ``query`` marker."""
    return running_queries[request.node.nodeid].result()
