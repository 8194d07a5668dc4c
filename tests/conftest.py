import os

import pytest

from clickstar.runtime import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("clickstar-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]
