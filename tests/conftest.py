"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from fxstar.session import apply_defaults


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are rendered in the process's zone; keep it UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (SparkSession.builder.master("local[4]")
               .appName("fxstar-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fxstar-tests-"))
    apply_defaults(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest generated tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="fxstar-case-")
