import tempfile

import pytest

from gatehouse.config import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gatehouse-tests-")
    session = build_session(
        master="local[4]", app_name="gatehouse-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "4g",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
