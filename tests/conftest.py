import os

import pytest

from hoardline.session import local_session


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session("4", shuffle_partitions=4, app="hoardline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root("odd")
