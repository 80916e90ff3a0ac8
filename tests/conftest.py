import os
import tempfile

import pytest

from campaignkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", partitions=8, app="campaignkit-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="campaignkit-test-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="campaignkit-run-")
