import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from adtally.session import local_session
    ckpt = tempfile.mkdtemp(prefix="adtally-test-ckpt-")
    s = local_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="adtally-test-")
