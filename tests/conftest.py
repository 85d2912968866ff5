from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("reelframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelframe-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder per test; nothing is deleted afterwards."""
    return tempfile.mkdtemp(prefix="reelframe-test-")
