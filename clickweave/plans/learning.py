"""Queries that train a model. Predictive models train only on data from before ``CUTOFF``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickweave.functions.times import timestamp_ntz_literal
from clickweave.models import (
    first_minute,
    outliers,
    recommendations,
    segments,
    timeouts,
)
from clickweave.models.score_forecast import forecast_scores
from clickweave.plans import inputs
from clickweave.sources.warehouse import read_table

CUTOFF = "2023-11-06"


def _read_events_before(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return inputs.events(spark, data_dir).filter(
        col("event_time") < timestamp_ntz_literal(cutoff)
    )


def session_timeout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of within- and between-session gaps per category to validate the five-minute timeout."""
    return timeouts.fit_gap_mixture(
        timeouts.gap_histogram(inputs.events(spark, data_dir))
    )


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into four segments by duration, activity and breadth."""
    return segments.segment_sessions(inputs.events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and its main cause, to detect bots and faulty clients that rules miss."""
    return outliers.score_sessions(inputs.read_deliveries(spark, data_dir))


def cart_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability of a later add-to-cart event in a session from its first minute."""
    return first_minute.predict_carts(inputs.events(spark, data_dir), cutoff)


def session_duration_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict a session's duration from its first minute."""
    return first_minute.forecast_durations(inputs.events(spark, data_dir), cutoff)


def next_product_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the three products a user is most likely to visit next after each product."""
    return recommendations.next_products(_read_events_before(spark, data_dir, cutoff))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, based on the clicks of all users."""
    return recommendations.recommend(_read_events_before(spark, data_dir, cutoff))


def score_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast users' future scores, improving on the baseline of carrying the latest score forward."""
    return forecast_scores(read_table(spark, data_dir, "scores_new"), cutoff)
