import os
from pathlib import Path

import pytest

from pairsmith.session import get_spark_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # DST starts in this time zone within the test data's date range, exposing unintended timestamp shifts.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def supplied_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcasts so joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["supplied", "awkward", "empty"])
def tables(request):
    """Return a directory of input tables. The edge-case tables also run with automatic broadcasts disabled."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_tables")
