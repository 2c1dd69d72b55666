"""Shared fixtures for Spark sessions, data directories and query results."""

import os
from collections.abc import Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from cardvigil.plans.catalog import all_queries
from cardvigil.primitives.execution import SKEW_THRESHOLD_SETTING, SLICE_ROWS_SETTING
from cardvigil.session import get_session
from cardvigil.sources.folders import CHECKPOINT_SETTING
from cardvigil.streaming.job import STATE_PARTITIONS_SETTING
from tests.support.awkward import awkward_tables
from tests.support.results import QueryRun, collect_rows, run_ahead
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: its overhead outweighs the speedup for many short test jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Keep parallelism low: per-file and state store overhead dominates on small data.
            "spark.sql.leafNodeDefaultParallelism": "2",
            STATE_PARTITIONS_SETTING: "2",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small data and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "12")
    session.conf.set(SKEW_THRESHOLD_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request, spark, strained, sample_dir, awkward_dir, empty_dir
) -> Iterator[Mapping]:
    """Start background runs of the queries that the selected tests request with `parametrize_queries`."""
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(query_key: tuple[str, str]) -> list[dict]:
        dataset, query_name = query_key
        return collect_rows(all_queries()[query_name](*inputs[dataset]))

    with run_ahead(request, "query", run_query) as results:
        yield results


@pytest.fixture
def query(request, started_queries) -> QueryRun:
    dataset, query_name = request.param
    return QueryRun(
        query_name,
        request.getfixturevalue(f"{dataset}_dir"),
        started_queries[request.param],
    )
