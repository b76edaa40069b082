"""Fixtures for the shared Spark session and the data folders used by job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from fitloom.session import build_session
from tests.helpers import DataFolder
from tests.made_up import write_tables

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="run job tests on this subfolder of TEST_DATA_DIR instead",
    )
    parser.addoption(
        "--full-length",
        action="store_true",
        help="train for the jobs' default numbers of steps",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data") or getattr(
            metafunc.module, "DATA", [SYNTHETIC]
        )
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a small batch size so that even the test tables span multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up(tmp_path_factory) -> DataFolder:
    return DataFolder(write_tables(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="session")
def data(request, made_up) -> DataFolder:
    return (
        made_up
        if request.param == SYNTHETIC
        else DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    )


@pytest.fixture(scope="session")
def length(request):
    """Return a function that selects a reduced training step count, or the job's default with ``--full-length``."""
    return lambda short_steps, full_steps: (
        full_steps if request.config.getoption("--full-length") else short_steps
    )
