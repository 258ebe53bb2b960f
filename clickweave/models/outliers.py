"""Detect outlier sessions from the empirical tail probabilities of their features.

A one-sided variant of Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (2022). The model is one histogram per feature, which makes it robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    greatest,
    lit,
    log,
    log2,
    posexplode,
    struct,
    when,
)

from clickweave.functions.times import seconds_between
from clickweave.models.features import SESSION_FEATURES, compute_session_features
from clickweave.sources.scratch import materialize

OUTLIER_FEATURES = (*SESSION_FEATURES, "pace", "clock_error")

_BINS_PER_DOUBLING = 4


def _log_bin(feature: str) -> Column:
    return F.round(log2(col(feature) + 1) * _BINS_PER_DOUBLING).cast("int")


def fit_surprisals(sessions: DataFrame) -> dict[str, dict[int, float]]:
    """Compute, per feature and log-scale bin, the negative log of the fraction of sessions in that bin or higher.

    A 64-bit feature has at most about 250 bins, so the model is small enough to inline as literals.
    """
    binned = sessions.select(
        posexplode(array(*(_log_bin(feature) for feature in OUTLIER_FEATURES))).alias(
            "trait", "bin"
        )
    )
    feature_window = Window.partitionBy("trait")
    surprisal = log(
        F.sum("count").over(feature_window)
        / F.sum("count").over(feature_window.orderBy(desc("bin")))
    )
    model = {feature: {0: 0.0} for feature in OUTLIER_FEATURES}
    for row in (
        binned.groupBy("trait", "bin")
        .count()
        .withColumn("surprise", surprisal)
        .collect()
    ):
        model[OUTLIER_FEATURES[row["trait"]]][row["bin"]] = row["surprise"]
    return model


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's features, outlier score (``strangeness``) and top contributing feature (``reason``).

    ``pace`` is events per minute, which is high for scripts and retry storms. ``clock_error`` is the session's minimum
    absolute difference between event time and arrival time, in seconds, which is high for devices with clock skew.
    """
    with_skew = events.withColumn(
        "clock_error", F.abs(seconds_between("event_time", "received_at"))
    )
    event_rate = expr("(events - 1) * 60 div (duration + 10)")
    sessions = materialize(
        compute_session_features(with_skew, least=["clock_error"]).withColumn(
            "pace", event_rate
        )
    )

    surprisals = {
        feature: lit(
            [by_bin.get(bin_index, 0.0) for bin_index in range(max(by_bin) + 1)]
        )[_log_bin(feature)]
        for feature, by_bin in fit_surprisals(sessions).items()
    }
    contributions = [
        struct(score.alias("size"), lit(feature).alias("trait"))
        for feature, score in surprisals.items()
    ]
    top_feature = greatest(*contributions)
    return sessions.withColumns(
        {
            "strangeness": sum(surprisals.values()),
            "reason": when(top_feature["size"] > 0, top_feature["trait"]),
        }
    )
