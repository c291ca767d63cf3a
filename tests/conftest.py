from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

AS_OF = datetime(2026, 1, 1, 8, 0, 0)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    """A folder of source tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``.

    ``odd`` sits beside the scale folders and holds a small copy of the tables with
    nulls, repeated rows and repeated keys.
    """
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="branchwise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("branchwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.maxMetadataStringLength", "10000")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="branchwise-out-")
