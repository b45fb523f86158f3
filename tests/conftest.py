"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from spendlens.session import build_session
from tests import sample_data

# The tests run many short jobs, for which the JVM's optimising JIT compiler costs more time than it saves.
_JVM_STARTUP_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g"
)
_JVM_HUGE_PAGES_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JVM_STARTUP_OPTIONS} {_JVM_HUGE_PAGES_OPTIONS}",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session with auto-broadcast joins and partition coalescing disabled, to mimic query plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the supplied datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """A directory of small raw tables with skewed keys and every kind of data quality issue."""
    return sample_data.write_folder(
        tmp_path_factory.mktemp("rough"), sample_data.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A directory in which every input table is present but empty."""
    return sample_data.write_folder(tmp_path_factory.mktemp("empty"), {})
