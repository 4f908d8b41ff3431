import os
import tempfile

import pytest

from fixtures import sf_dir
from ordersight.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordersight-tests-")
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return sf_dir("sf0.01")
