"""Shared fixtures: one local session for the whole run and the test-table folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from trackflow.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local scratch folder stands in for the shared one,
    # but only when the environment names none.
    existing = os.environ.get("SPARK_CHECKPOINT_DIR")
    session = build_session("local[4]", partitions=8)
    if not session.conf.get(CHECKPOINT_CONF, None):
        session.conf.set(CHECKPOINT_CONF, existing or tempfile.mkdtemp(prefix="trackflow-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="trackflow-run-")
