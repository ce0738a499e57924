"""Shared pytest fixtures for the Spark session, warehouse and source datasets."""

import os

import pytest

from tallyloom.session import build_local_session
from tallyloom.sources.warehouse import Warehouse
from tests.support.sources import generate_edge_case_tables, write_sources


def get_test_data_path(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_sources():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sources():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def sources(request):
    """Parametrize a test over the realistic sample, small edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_sources")
