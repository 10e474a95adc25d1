import os

import pytest

from stafftally.session import build_session
from tests.tables import make_edge_case_tables, make_skewed_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "OFF",
            # Performance tests sum stage metrics, so no stage may be evicted while they run.
            "spark.ui.retainedStages": "100000",
        }
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables covering about a thousand staff."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables made almost entirely of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    """Return a directory of skewed tables in which most rows belong to one account."""
    return write_tables(tmp_path_factory.mktemp("skewed"), **make_skewed_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table except the module catalog is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
