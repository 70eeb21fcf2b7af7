"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from reeltide.runtime.session import build_session, settings
from reeltide.runtime.sizing import ROWS_PER_SLICE_SETTING
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a non-UTC time zone with daylight saving time, to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    """Create a directory of small synthetic tables with nulls, ties, duplicates and malformed values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> Path:
    """Return the sample or edge-case data directory, for comparing queries with their reference SQL."""
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.01"
    return request.getfixturevalue("awkward_data")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths on small inputs: split groups into slices and disable broadcast joins."""
    with settings(
        spark, {ROWS_PER_SLICE_SETTING: 25, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
