import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationlake import Store
from stationlake.operators.skew import MIN_HOT_KEY_ROWS_CONF
from stationlake.session import RECOMMENDED_SETTINGS
from tests import awkward, harbor


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that forces large-data plans: no auto-broadcast, and hot keys split out."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(MIN_HOT_KEY_ROWS_CONF, "100")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample dataset directory, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Write the small edge-case dataset and return its directory."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def raw_store(spark, tmp_path) -> Store:
    """Create a store with the harbor network's raw files and no tables."""
    return Store(spark, harbor.write_raw(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a previously unset Spark config for the duration of a test."""
    conf_keys = []

    def set_conf(key: str, value: str) -> None:
        conf_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in conf_keys:
        spark.conf.unset(key)
