import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from keyflow.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="keyflow-tests")
    yield session
    session.stop()
