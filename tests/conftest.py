"""Fixtures for the shared Spark session, a per-test warehouse and the export dataset."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.session import build_session
from shelfcast.sources.warehouse import Warehouse
from tests.support import Export, collect_dicts, settings


def pytest_addoption(parser):
    parser.addoption(
        "--export",
        default="sf0.01",
        help="the export under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def export(request, data_dir):
    return Export(os.path.join(data_dir, request.config.getoption("export")))


@pytest.fixture(scope="module")
def finished_queries(request, spark, export):
    """Run the queries for a module's selected tests concurrently, since each mostly waits."""

    def run_query(query):
        result_df = query(spark, export.folder)
        return result_df, collect_dicts(result_df)

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "finished_queries" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def result(finished_queries, query):
    return finished_queries[query].result()[0]


@pytest.fixture
def rows(finished_queries, query):
    return finished_queries[query].result()[1]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield
