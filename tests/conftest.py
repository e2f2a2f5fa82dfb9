import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1 (and the small "odd" copy).
DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("wakeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="wakeline-run-")
