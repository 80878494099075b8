import os

import pytest

from caremart.session import build_session


@pytest.fixture(scope="session")
def spark():
    assert os.environ["TEST_DATA_DIR"]
    session = build_session(master="local[4]", app_name="caremart-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
