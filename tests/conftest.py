import os
import tempfile
from pathlib import Path

import pytest

from marketlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=8)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ml-test-")
