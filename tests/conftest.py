import os
import tempfile

import pytest

from rowkeeper.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]", "rowkeeper-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(work, "shared"),
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data("odd")
