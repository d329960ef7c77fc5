import os
import tempfile

import pytest

from strata.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a whole layer over the sample tables")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest sample of the bronze tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """A sample with extra NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
