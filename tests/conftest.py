import os
import tempfile

import pytest

from loanrisk.session import build_local_session


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores="*", shuffle_partitions=8, app_name="loanrisk-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanrisk-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loanrisk-case-")
