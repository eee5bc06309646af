"""Shared pytest fixtures for Spark sessions, data directories and concurrent query execution."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import build_edge_case_tables
from tests.support import stump, write_inputs
from tillcast.session import build_session

CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, which finish faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = build_session("tillcast-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def lenient_spark(spark):
    """A session with a different time zone and ANSI mode disabled. Results must not depend on either setting."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Sample tables with about 6,000 invoice lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample tables with about 60,000 invoice lines, enough to show seasonality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Sample tables at 10x the size of `medium_dir`, with about 50,000 lines in the CSV exports alone."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables, plus a minimal model for scoring."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        production_forest=[(0, stump(0, 1.0, 2.0, 3.0))],
    )


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running a module's queries concurrently. On small data, queries mostly wait on Spark jobs."""
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)
