"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import settings
from tallyhouse.scratch import clear_scratch
from tallyhouse.settings import session_settings
from tests.awkward_data import write_edge_case_tables

# Force test datasets of a few hundred rows through the code paths meant for billions of rows.
_LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    settings.HOT_KEY_ROWS: "2",
    settings.LARGE_BASKET_ITEMS: "6",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    builder = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session
        clear_scratch(session)


@pytest.fixture
def large_scale(spark):
    """Disable automatic broadcast joins and lower the hot-key and large-basket thresholds."""
    with session_settings(spark, _LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request):
    """Run a test with both the default and the ``large_scale`` settings."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of edge-case tables with nulls, duplicates, ties and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
