import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import local_session

    session = local_session(cores=int(os.environ.get("TEST_CORES", "8")), shuffle_partitions=8, app="rivulet-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.oracle import tables_dir

    return tables_dir("sf0.01")
