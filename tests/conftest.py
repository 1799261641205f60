"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

# Row.collect() renders timestamps in the process's local zone; comparisons
# with UTC reference values need that zone to be UTC. The library itself
# never depends on it.
os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from flowtally.session import build_session

    work = tempfile.mkdtemp(prefix="flowtally-tests-")
    session = build_session("local[4]", app_name="flowtally-tests", shuffle_partitions=4, checkpoint_dir=work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Folder of the smallest sample delivery tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flowtally-case-")
