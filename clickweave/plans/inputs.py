"""Shared input loaders for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.breaks import change_sessions
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import build_gap_sessions
from clickweave.schema import EVENT_COLUMNS
from clickweave.sources.warehouse import read_table


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click log, including each row's arrival timestamp."""
    return read_table(spark, data_dir, "click_events")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five event columns of the click log."""
    return read_deliveries(spark, data_dir).select(*EVENT_COLUMNS)


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inactivity sessions from the click log, with timestamps truncated to seconds."""
    return build_gap_sessions(timestamped_events(events(spark, data_dir)))


def load_product_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product-change sessions from the click log, with one row per session and product."""
    return change_sessions(events(spark, data_dir))
