"""Shared fixtures: one local Spark session and the folder of record-table exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


# The published test key of the exports.
EXPORT_KEY = "3b9f0c52e1d74a86b20f5c19e8a7d3046f21c8b95a7e30d4c16b8f2e09a5d7c3"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="custodia-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("custodia-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("custodia.table.key", EXPORT_KEY)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the exports (sf0.001, sf0.01, sf0.1 and the dirty copy ``odd``)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d
