"""Fixtures that every test folder uses."""

import os
import sys
import pytest


@pytest.fixture(scope="session")
def spark():
    from restock.session import build_session
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session("local[8]", "restock-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.python.worker.reuse": "true",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"
