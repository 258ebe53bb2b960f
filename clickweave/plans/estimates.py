"""Approximate queries that use sketches or sampling to reduce cost."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import sketches
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import build_gap_sessions
from clickweave.operators.users import sample_users
from clickweave.plans import inputs
from clickweave.schema import SCORE_FIELDS
from clickweave.sources.scratch import scratch_path
from clickweave.sources.table import Table
from clickweave.sources.warehouse import read_table


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration per category."""
    return sketches.estimate_duration_quantiles(inputs.load_sessions(spark, data_dir))


def approx_users_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per category and session duration bucket."""
    return sketches.estimate_users_by_duration_bucket(
        inputs.load_sessions(spark, data_dir)
    )


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per category from stored daily sketches."""
    sketch_table = Table(spark, scratch_path(spark, "user-sketches"))
    sketch_table.replace(
        sketches.build_daily_user_sketches(inputs.events(spark, data_dir))
    )
    return sketches.estimate_rolling_users(sketch_table.read())


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least 2% of their category's session time, with approximate totals."""
    return sketches.find_heavy_hitter_products(
        inputs.load_product_sessions(spark, data_dir)
    )


def approx_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift between the two score snapshots, as a cheap check before computing a full delta."""
    old, new = (
        read_table(spark, data_dir, name) for name in ("scores_old", "scores_new")
    )
    columns = list(SCORE_FIELDS)
    return sketches.estimate_snapshot_drift(
        sketches.build_snapshot_sketch(old, columns),
        sketches.build_snapshot_sketch(new, columns),
    )


def sample_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions for a deterministic 10% user sample, for analyses that event sampling would bias."""
    return build_gap_sessions(
        timestamped_events(sample_users(inputs.events(spark, data_dir), 0.1))
    ).drop("session_seq")
