import os
import sys

import pytest

from session_signals.session import build_session
from session_signals.sources.store import NewsStore
from tests.helpers import LARGE_DATA_SETTINGS, NON_UTC_ZONE_SETTINGS, settings
from tests.odd_tables import write_edge_case_tables

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    # Without its native library, Hadoop spawns a subprocess for every local file it writes.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC"
    + (" -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""),
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), articles=0)


@pytest.fixture
def store(spark, tmp_path):
    return NewsStore(spark, str(tmp_path / "store"))


@pytest.fixture
def far_zone(spark):
    with settings(spark, NON_UTC_ZONE_SETTINGS):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
