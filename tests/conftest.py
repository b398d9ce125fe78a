import os

import pytest

from stormledger.session import SHARED_DIR, build_session

# Tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
SHORT_JOB_FLAGS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC to expose accidental date shifts."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_FLAGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            SHARED_DIR: str(tmp_path_factory.mktemp("shared")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the mid-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(values):
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
