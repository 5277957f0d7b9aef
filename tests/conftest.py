"""Shared fixtures for the Spark session and source data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import pytest

from tests import building
from tests.odd_rows import EDGE_CASE_ROWS_SQL
from varve.plans.hits import with_event_day
from varve.session import build_session
from varve.sources.raw import SCHEMAS
from varve.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run many tiny jobs, on which the JVM's optimizing compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "2g",
            # Results must not depend on the time zone, so use one far from UTC that has DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def frame(spark):
    return partial(building.frame, spark)


@pytest.fixture(scope="session")
def source(spark):
    return partial(building.source, spark)


@pytest.fixture(scope="session")
def hit_log(source):
    return lambda *events: with_event_day(source("web_events", events))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root, tmp_path_factory):
    """Return a directory of the medium-sized source tables with handwritten edge cases added."""
    output_dir = tmp_path_factory.mktemp("sample")
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE TABLE {name} AS FROM '{data_root}/sf0.01/{name}.parquet'"
            )
        conn.execute(EDGE_CASE_ROWS_SQL)
        for name in SCHEMAS:
            conn.execute(f"COPY {name} TO '{output_dir}/{name}.parquet'")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """Return a directory with an empty table for every source."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        file = f"{name}.parquet"
        duckdb.execute(
            f"COPY (FROM '{tiny_dir}/{file}' WHERE false) TO '{output_dir}/{file}'"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_results(request, spark, sample_dir):
    return _run_selected_queries(
        request, lambda query: query(spark.newSession(), sample_dir)
    )


@pytest.fixture(scope="session")
def empty_results(request, spark, empty_dir):
    return _run_selected_queries(
        request, lambda query: query(spark.newSession(), empty_dir)
    )


@pytest.fixture(scope="session")
def repeated_results(request, spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("repeated")

    def run_twice(query):
        session = spark.newSession()
        table_dir = str(output_dir / query.__name__)
        return [
            query(session, tiny_dir, table_dir=table_dir).collect() for _ in range(2)
        ]

    return _run_selected_queries(request, run_twice)


def _run_selected_queries(request, run_query):
    """Run the ``query`` of every selected test that uses the fixture, concurrently to save time.

    Return a function that returns a query's result or re-raises its exception in the calling test.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()
