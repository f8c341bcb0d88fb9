import os
import tempfile

import pytest

from octaspace.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="octaspace-test-")
    s = local_session(cores=4, shuffle_partitions=4, app="octaspace-tests", checkpoint=scratch + "/ckpt")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
