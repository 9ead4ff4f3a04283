import os
import tempfile

import pytest

from wirebell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="wirebell-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "6g"})  # one test reads a file of 140 MB
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wirebell-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)
