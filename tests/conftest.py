"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from cohortcast.session import build_session
from tests.support import made_up_study


def get_env_folder_or_skip(env_var):
    """Return the folder set in an environment variable, or skip the test if it is unset."""
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC, to verify that no result depends on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The shared sample tables: about 2,400 subjects."""
    return os.path.join(get_env_folder_or_skip("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """The smallest shared tables, in which both predictor files have more columns than rows."""
    return os.path.join(get_env_folder_or_skip("TEST_DATA_DIR"), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small synthetic study with every kind of edge-case row."""
    return made_up_study.write(made_up_study.tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in made_up_study.tables().items()
    }
    return made_up_study.write(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of a test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
