"""Shared fixtures for the Spark session and test data directories."""

import os
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support.builders import ZONE_ROWS, make_zones
from tests.support.compare import assert_no_cross_joins
from tests.support.odd_tables import write_edge_case_tables
from zonetrail.catalog import QUERIES
from zonetrail.session import get_session
from zonetrail.sinks import parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "zonetrail tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def zones(spark):
    return make_zones(spark, ZONE_ROWS)


@pytest.fixture
def result(request, start_query):
    """Return the result, as an Arrow table, for the query and data directory named in the test's ``query`` marker."""
    query_name, dir_fixture = request.node.get_closest_marker("query").args
    return start_query(query_name, request.getfixturevalue(dir_fixture)).result()


@pytest.fixture(scope="session")
def start_query(spark):
    """Yield a function that starts a named query in the background, once per data directory, and returns its future."""

    def run_query(query_name: str, data_dir: str):
        df = QUERIES[query_name](spark, data_dir)
        assert_no_cross_joins(df)
        return df.toArrow()

    pool = ThreadPoolExecutor(3)
    yield cache(
        lambda query_name, data_dir: pool.submit(run_query, query_name, data_dir)
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def written_plans():
    """Record the plans of recent table writes, including intermediate ones, and assert that none has a cross join."""
    plans = deque(maxlen=1_000)
    original_writer = parquet._writer

    def checked_writer(df, partition_by):
        plans.append(assert_no_cross_joins(df))
        return original_writer(df, partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parquet, "_writer", checked_writer)
        yield plans


@pytest.fixture(scope="session", autouse=True)
def head_start(request, written_plans):
    """Prefetch the selected tests' query results while other tests run, since one small job leaves most cores idle."""
    for item in request.session.items:
        if marker := item.get_closest_marker("query"):
            query_name, dir_fixture = marker.args
            request.getfixturevalue("start_query")(
                query_name, request.getfixturevalue(dir_fixture)
            )
