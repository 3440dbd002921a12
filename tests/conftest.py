import os
import tempfile

import pytest

from stratum.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="stratum-tests-")
    session = build_session(
        "local[4]",
        app_name="stratum-tests",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": f"{folder}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
        session.conf.set("spark.checkpoint.dir", f"{folder}/checkpoints")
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
