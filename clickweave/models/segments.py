"""Session segmentation using k-means clustering instead of fixed duration bands."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p

from clickweave.functions.durations import BAND_LIMITS
from clickweave.models.features import SESSION_FEATURES, compute_session_features
from clickweave.sources.scratch import materialize

_MAX_FIT_ATTEMPTS = 5


def segment_sessions(events: DataFrame, segments: int = 4) -> DataFrame:
    """Return each session's features and ``segment``, clustering on log-scaled duration, event and product counts.

    Most sessions share their feature vector with many others, so k-means trains on distinct vectors weighted by count.
    """
    features = materialize(compute_session_features(events))
    weighted_features = materialize(features.groupBy(*SESSION_FEATURES).count())
    distinct_count = weighted_features.count()
    if min(segments, distinct_count) < 2:
        return features.withColumn("segment", lit(0))
    # Each initialization step samples another centroid, even when there are few points.
    k = min(segments, distinct_count)
    kmeans = KMeans(
        k=k, initSteps=k, maxIter=200, weightCol="count", predictionCol="segment"
    )
    return (
        _fit_with_restarts(kmeans, weighted_features)
        .transform(_with_log_features(features))
        .drop("features")
    )


def _with_log_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*(log1p(name) for name in SESSION_FEATURES)))
    )


def _fit_with_restarts(kmeans: KMeans, weighted_features: DataFrame) -> KMeansModel:
    """Refit with a new seed until no cluster is empty and the cost is below the duration band baseline.

    Return the best model found within ``_MAX_FIT_ATTEMPTS`` attempts.
    """

    def evaluate(model: KMeansModel) -> tuple[int, float]:
        return (
            kmeans.getK() - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    baseline_cost = _duration_band_sse(weighted_features)
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(_with_log_features(weighted_features)))
        if evaluate(models[-1]) < (0, baseline_cost):
            break
    return min(models, key=evaluate)


def _duration_band_sse(weighted_features: DataFrame) -> float:
    """Return the sum of squared errors (SSE) between sessions and the centroid of their duration band."""
    (low, high), weight = BAND_LIMITS, col("count")
    sse = sum(
        F.sum(weight * x * x) - F.sum(weight * x) ** 2 / F.sum(weight)
        for x in map(log1p, SESSION_FEATURES)
    )
    bands = weighted_features.groupBy(
        col("duration") < low, col("duration") <= high
    ).agg(sse.alias("spread"))
    return bands.agg(F.sum("spread")).first()[0]
