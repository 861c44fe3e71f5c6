from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from entrylens import settings
from entrylens.session import build_session
from tests import archives

pytest.register_assert_rewrite("tests.comparing")

# These limits are low enough for a few dozen entries to exercise the code paths used for very large archives.
TINY_LIMITS = {
    settings.BROADCAST_BYTES: 2,
    settings.HOT_KEY_ROWS: 8,
    settings.TILE_WEIGHTS: 150,
    settings.TILE_PAIRS: 400,
    settings.UNROUTED_ROWS: 1,
    settings.ROUTED_PERCENT: 1000,
    settings.CELL_ROWS: 6,
    settings.DOCUMENT_TERMS: 12,
    settings.CROWD_SIZE: 2,
    settings.BUCKET_ENTRIES: 5,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_limits(configure: Callable[[str, object], None]) -> None:
    for limit, value in TINY_LIMITS.items():
        configure(limit.key, value)


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the path to the provided 1,000-entry sample archive."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("odd"), **archives.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("bare"), **archives.make_minimal_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return archives.write_archive(tmp_path_factory.mktemp("empty"))
