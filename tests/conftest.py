import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from brickyard.session import CHECKPOINT_CONF, build_session

    session = build_session(master="local[4]", shuffle_partitions=8)
    sc = session.sparkContext
    if not session.conf.get(CHECKPOINT_CONF, None) and sc.getCheckpointDir() is None:
        # No shared folder configured: this test session uses a private one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brickyard-ckpt-"))
    return session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
