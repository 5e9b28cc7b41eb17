import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerline-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.01", "odd"])
def store_dir(request, data_root):
    """A store folder at a small scale and its copy with nulls, repeats and odd keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def store_dir_with_restatements(request, data_root):
    """Scales including sf0.1, where restatements, renamed fields and rule breaks occur."""
    return os.path.join(data_root, request.param)
