"""Shared fixtures: a local Spark session and the sample table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples (and the
``odd`` sample with NULLs, repeats and repeated keys) is given by the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wagerlens.session import SESSION_SETTINGS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="wagerlens-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[8]").appName("wagerlens-tests")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("wagerlens.lake.dir", os.path.join(scratch, "lake"))
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return sample_dir("odd")
