import os
import tempfile

import pytest

from courierflow.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # Only a session without a configured checkpoint folder gets a private one.
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="courierflow-test-ckpt-")
    session = local_session(cores=4, shuffle_partitions=4, extra=extra)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="courierflow-test-")
