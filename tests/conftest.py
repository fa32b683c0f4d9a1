import os

import pytest

from corpusprep.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="corpusprep-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """Folder of the smallest table set."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
