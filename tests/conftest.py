import os
import tempfile

import pytest

from personae.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="personae-tests-")
    session = build_session("local[4]", app_name="personae-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/shared",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="personae-run-")


@pytest.fixture
def own_dir(small_dir, scratch_dir):
    """The small data folder under a path of its own, for tests that publish tables for it."""
    path = os.path.join(scratch_dir, "data")
    os.symlink(small_dir, path)
    return path
