import os
from pathlib import Path

import pytest

from sparkworks.plans.staging import release_scratch
from sparkworks.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF

# All settings but the first only speed up the thousands of tiny jobs that the tests run.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1"
    " -XX:ReservedCodeCacheSize=256m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("sparkworks-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    """Run a test on the sample tables, then on the edge-case tables with large-data settings."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths: split even small groups and disable broadcasts."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
