import os
import tempfile

import pytest

from tessella.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tessella-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessella-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
