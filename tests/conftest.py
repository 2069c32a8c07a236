"""Shared fixtures for the SparkSession and input data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import start_session, write_sources


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
