"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from postpulse import schemas, session
from postpulse.operators.scoring import Lexicon
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import WORDS, make_df, write_tables

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")

_CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in an unusual time zone to catch time-zone-dependent results."""
    test_session = session.build_session(
        "local[4]",
        {
            session.SHUFFLE_PARTITIONS: "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.streaming.checkpointFileManagerClass": (
                f"{_CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield test_session
    test_session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small data: disable broadcast joins and split hot keys."""
    overrides = {
        session.BROADCAST_BYTES.key: -1,
        session.ROWS_PER_JOIN_TASK.key: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session.session_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> Lexicon:
    """Return a small synthetic lexicon."""
    return Lexicon(make_df(spark, schemas.LEXICON, WORDS))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample data (three sizes), or skip the test if unset."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    """Return the directory of sample tables with a few thousand rows."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root: str) -> str:
    """Return the directory of sample tables with tens of thousands of rows."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, data_root: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the smallest sample tables plus edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), f"{data_root}/sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))
