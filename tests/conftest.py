import os

import pytest

from tests.odd_extract import write_edge_case_extract
from tests.support import start_test_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake with a space in its root to catch code that treats paths as URIs."""
    lake = Lake(spark, str(tmp_path / "the lake"), Lake.scratch(spark).name)
    lake.create_layers()
    return lake
