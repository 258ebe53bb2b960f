"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickweave.sources import files
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_CONF, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose any dependence on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    with spark_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that injects one failure just before or after the commit whose path contains ``text``."""
    original_publish = files.publish_text
    pending_failures = []

    def publish_or_fail(spark, path, text):
        if not pending_failures or pending_failures[0][0] not in path:
            return original_publish(spark, path, text)
        _, fail_after_commit = pending_failures.pop()
        if fail_after_commit:
            original_publish(spark, path, text)
        raise OSError(f"stopped at {path}")

    monkeypatch.setattr(files, "publish_text", publish_or_fail)
    return lambda text, after=False: pending_failures.append((text, after))
