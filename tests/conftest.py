import os

import pytest

from millrace.session import build_session
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with daylight saving time, to expose any time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Some tests lose every shuffle's output once, which exceeds the default limit of four stage attempts.
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """A larger dataset with enough labelled rows to evaluate a model on a holdout set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """A copy of the tables in ``data_dir`` with edge-case rows added to each."""
    return copy_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("odd"))
