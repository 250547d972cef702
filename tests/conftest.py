import os
import tempfile

import pytest

from saleswright.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input folders."""
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
