import pytest

from license_atlas.session import start_session
from license_atlas.sources.database import Database
from tests import awkward
from tests.support import (
    LARGE_DATA_SETTINGS,
    new_derby_settings,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    return start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        }
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def database(spark):
    with settings(spark, new_derby_settings(spark)):
        yield Database.from_settings(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
