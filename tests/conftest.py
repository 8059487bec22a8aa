from __future__ import annotations

from collections.abc import Callable, Iterator
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    FaultInjectingReleaseFolder,
    create_large_scale_session,
    get_data_folder,
    start_session,
    write_extracts,
)

# Each example runs a Spark job over many rows, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session", autouse=True)
def stoppable_releases() -> Iterator[None]:
    with patch("duebook.sources.warehouse.Folder", FaultInjectingReleaseFolder):
        yield


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    return create_large_scale_session(spark)


@pytest.fixture(scope="session", params=["spark", "large"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the largest sample dataset, the edge-case dataset and empty tables."""
    return (
        get_data_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def extracts(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new extract directory."""
    return lambda **rows_by_table: write_extracts(
        tmp_path_factory.mktemp("extracts"), rows_by_table
    )


@pytest.fixture
def output(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="session")
def metered(spark: SparkSession) -> SparkSession:
    """Return a session with AQE disabled, so physical plans stay fixed and their scan metrics can be read."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session
