"""Fixtures for a small shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os

import pytest
from tests.awkward import make_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    build_quiet_session,
    session_settings,
    write_tables,
)


def pytest_addoption(parser):
    parser.addoption(
        "--full-size", action="store_true", help="also run whole searches at sf0.1"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_quiet_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def run_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture
def cluster_like(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
