"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="churnwise-test-")
    session = build_session("local[*]", app_name="churnwise-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work,
                                   "spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows table folder beside the scale folders")
    return odd
