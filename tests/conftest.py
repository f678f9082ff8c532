import os
import tempfile

import pytest

from keystride.session import WORK_DIR_CONF, build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keystride-tests-")
    session = build_session("local[4]", "keystride-tests", 4)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(WORK_DIR_CONF, os.path.join(scratch, "work"))
    yield session


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")
