"""Fixtures for a shared local Spark session and the sample data lakes in TEST_DATA_DIR."""

import os
import time
from contextlib import nullcontext
from pathlib import Path

import pytest

from tallyward.session import build_session
from tests.odd_lake import build_dirty_lake
from tests.support import large_table_routes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts timestamps using the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short queries, which gain little from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_lake(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_lake(data_root, tmp_path_factory) -> str:
    return build_dirty_lake(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request, spark):
    """Run a test twice: with defaults, then treating every key with two or more rows as hot."""
    force_hot_keys = request.param == "hot keys"
    with large_table_routes(spark, hot_key_rows=2) if force_hot_keys else nullcontext():
        yield
