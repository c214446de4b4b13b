"""Shared fixtures: a local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tandem.session import BLOCK_ROWS_CONF, ensure_checkpoint_dir

# Small blocks make every ordered scan cross many block edges, so the carry
# between blocks is exercised even on small tables.
TEST_BLOCK_ROWS = 64


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    scratch = tempfile.mkdtemp(prefix="tandem-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tandem-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    session.conf.set(BLOCK_ROWS_CONF, str(TEST_BLOCK_ROWS))
    yield session
    session.stop()
