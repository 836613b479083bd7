import os

import pytest

from tallywave.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one that is neither UTC nor Rome and has its own DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallywave-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def few_tasks(spark):
    """Reduce shuffle partitions to speed up small tests: stateful streams write files per partition in every batch."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run the test against both the sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")
