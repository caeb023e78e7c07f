import os
from pathlib import Path

import pytest

from curbstone.session import build_session
from curbstone.sources.scratch import temporary_scratch
from tests import awkward
from tests.support import as_if_huge, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "curbstone tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


def supplied_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return supplied_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return supplied_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **awkward.generate_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits(spark):
    with as_if_huge(spark):
        yield
