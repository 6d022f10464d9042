import os

import pytest

from frostline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[8]", app_name="frostline-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": str(tmp / "warehouse"),
               "spark.frostline.warehouse": str(tmp / "warehouse"),
               "spark.checkpoint.dir": str(tmp / "checkpoints"),
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp / "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
