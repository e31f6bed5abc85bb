"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from viewtally.operators import frames, joins, ordered_scan
from viewtally.session import SHUFFLE_PARTITIONS, build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        # Use four cores and retry failed tasks once to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
        # Avoid truncating scanned file paths in captured query plans.
        "spark.sql.maxMetadataStringLength": "1000",
        # Results must be in UTC regardless of the session time zone, so use one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("viewtally-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def _awkward_files(tmp_path_factory, awkward_tables) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def logins(monkeypatch) -> None:
    """Set dummy broker and schema registry credentials in the environment."""
    for prefix in ("VIEWTALLY_BROKER", "VIEWTALLY_REGISTRY"):
        monkeypatch.setenv(f"{prefix}_USERNAME", "nobody")
        monkeypatch.setenv(f"{prefix}_PASSWORD", 'made-up"pass\\word')


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Force ordered scans to split small inputs into blocks, as they do for large tables."""
    monkeypatch.setattr(ordered_scan, "MIN_BLOCK_ROWS", 8)
    monkeypatch.setattr(ordered_scan, "BLOCKS_PER_TASK", 8)


@pytest.fixture
def wide_shuffles(spark) -> Iterator[str]:
    """Temporarily raise the shuffle partition count to a value typical of large tables."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "250")
    yield "250"
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture
def awkward_dir(_awkward_files, small_blocks) -> str:
    return _awkward_files


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request, monkeypatch, spark) -> Iterator[str]:
    """Run a test with broadcast joins, then with the shuffle joins used for tables too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
