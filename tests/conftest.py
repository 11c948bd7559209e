from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from magnetide.scratch import CHECKPOINT_SETTING, scratch_scope
from magnetide.session import build_session
from magnetide.sources.dataset import Dataset
from tests.brute_force import ReferenceNetwork
from tests.compare import to_pandas
from tests.made_up import write_synthetic_dataset

JVM_OPTIONS = "-XX:+UseParallelGC -Xmn600m -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour offset to verify that days and hours are UTC in any session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def recorded() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny(spark: SparkSession) -> Dataset:
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_synthetic_dataset(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["recorded", "awkward"])
def network(request: pytest.FixtureRequest) -> ReferenceNetwork:
    """Return the reference network for each dataset used in end-to-end query tests."""
    return ReferenceNetwork(request.getfixturevalue(request.param))


@pytest.fixture(scope="session")
def query_runs(
    request: pytest.FixtureRequest, spark: SparkSession, network: ReferenceNetwork
) -> dict:
    """Run the selected tests' queries concurrently, since they are latency-bound on small data."""

    def run_query(query) -> pd.DataFrame:
        with scratch_scope():
            return to_pandas(query(spark, network.folder))

    markers = (
        marker
        for item in request.session.items
        for marker in item.iter_markers("checks")
    )
    queries = dict.fromkeys(marker.kwargs["query"] for marker in markers)
    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def actual(request: pytest.FixtureRequest, query_runs: dict) -> pd.DataFrame:
    """Return the result of the query in the test's `checks` marker for the current network."""
    return (
        query_runs[request.node.get_closest_marker("checks").kwargs["query"]]
        .result()
        .copy()
    )
