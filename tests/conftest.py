"""Shared fixtures for the Spark session and source datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators.combine import BROADCAST_CONFIG_KEY
from pulsemill.session import build_session, local_settings
from pulsemill.sources import logs
from tests.building import generate_dirty_tables, append_source_files


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session configured to expose time zone and query plan bugs.

    The time zone is far from UTC because results must not depend on it. Automatic broadcast joins
    are disabled so that small test tables get the same query plans as large ones.
    """
    settings = local_settings(8) | {
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = build_session("pulsemill tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small edge-case dataset with nulls, ties, duplicates and degenerate experiments."""
    return append_source_files(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def silent(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset with experiments and special days but empty logs."""
    tables = generate_dirty_tables()
    lookup_tables = {name: tables[name] for name in ("experiments", "special_days")}
    return append_source_files(tmp_path_factory.mktemp("silent"), **lookup_tables)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return an unused output path for a job's tables."""
    return str(tmp_path / "target")


@pytest.fixture
def limit_broadcasts(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a function that sets the broadcast threshold, in bytes, for the current test."""
    yield lambda max_bytes: spark.conf.set(BROADCAST_CONFIG_KEY, str(max_bytes))
    spark.conf.unset(BROADCAST_CONFIG_KEY)


@pytest.fixture
def make_logs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., tuple[DataFrame, DataFrame]]:
    """Return a factory that builds the feed and message DataFrames from lists of rows."""

    def make(
        feed: list[dict] = (), messages: list[dict] = ()
    ) -> tuple[DataFrame, DataFrame]:
        source_dir = tmp_path_factory.mktemp("logs")
        return logs.read_logs(
            spark,
            append_source_files(
                source_dir, feed_actions=feed, message_actions=messages
            ),
        )

    return make
