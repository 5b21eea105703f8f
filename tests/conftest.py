"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from shelfcast.operators import ordered
from shelfcast.session import create_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the root directory of the supplied datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(supplied_dir):
    """Return the path to the dataset with 5,000 observations."""
    return os.path.join(supplied_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(supplied_dir):
    """Return the path to the dataset with 50,000 observations, enough to train models."""
    return os.path.join(supplied_dir, "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty input tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), products=[], suppliers=[])


@pytest.fixture(scope="session", autouse=True)
def tiny_blocks():
    """Lower the minimum block size so that even small test inputs cross block boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_BLOCK_ROWS", 4)
        yield
