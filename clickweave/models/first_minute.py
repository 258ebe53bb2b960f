"""Predict session outcomes from the first minute of activity.

Both models train on the sessions that ended before a cutoff and score those that start at or after it.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
    xxhash64,
)

from clickweave.functions.durations import duration
from clickweave.functions.times import (
    seconds_interval,
    seconds_between,
    timestamp_ntz_literal,
)
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import attach_sessions, build_gap_sessions
from clickweave.schema import SESSION
from clickweave.sources.scratch import materialize

OPENING_SECONDS = 60

# Event types whose first-minute counts are used as features.
ACTIONS = (
    "view",
    "zoom",
    "reviews",
    "stock_check",
    "upvote",
    "downvote",
    "price_alert",
    "cart_add",
    "login",
)

_RIDGE = 0.001
_PROBABILITY_EPSILON = 1e-6

Scorer = Callable[[DataFrame], DataFrame]


def summarize_first_minute(events: DataFrame) -> DataFrame:
    """Return one row per session with its first-minute aggregates and a ``carted`` flag for any later cart add."""
    events = timestamped_events(events)
    sessions = build_gap_sessions(events).withColumn(
        "opening_end", col("session_start") + seconds_interval(OPENING_SECONDS)
    )
    is_early = col("event_time") < col("opening_end")
    event_type = col("event_type")
    product_hash = when(is_early & col("product").isNotNull(), xxhash64("product"))
    return (
        attach_sessions(events, sessions, how="inner")
        .groupBy(*SESSION, "session_end")
        .agg(
            F.max(when(is_early, col("event_time"))).alias("last_seen"),
            count_if(is_early).alias("early_events"),
            coalesce(F.min(product_hash) != F.max(product_hash), lit(False)).alias(
                "compared"
            ),
            *(
                count_if(is_early & (event_type == action)).alias(f"early_{action}")
                for action in ACTIONS
            ),
            bool_or(~is_early & event_type.eqNullSafe("cart_add")).alias("carted"),
        )
    )


def _features() -> Column:
    active_ratio = seconds_between("session_start", "last_seen") / OPENING_SECONDS
    counts = [log1p(f"early_{name}") for name in ("events", *ACTIONS)]
    flags = [col("compared"), col("user_id").isNull() | col("category").isNull()]
    return array_to_vector(
        array(
            active_ratio,
            sqrt(active_ratio),
            *counts,
            *(flag.cast("double") for flag in flags),
        )
    )


def split_train_test(events: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` to the :func:`summarize_first_minute` rows and split them into train and test at ``cutoff``."""
    sessions = materialize(summarize_first_minute(events)).withColumn(
        "features", _features()
    )
    is_train = col("session_end") < timestamp_ntz_literal(cutoff)
    is_test = col("session_start") >= timestamp_ntz_literal(cutoff)
    return sessions.filter(is_train), sessions.filter(is_test)


def fit_carts(past: DataFrame) -> Scorer:
    """Fit a logistic regression for cart adds after the first minute.

    The returned scorer outputs the ``probability`` alongside the ``carted`` label.
    """
    total, n_carted = past.agg(count("*"), count_if("carted")).first()
    if n_carted in (0, total):
        return lambda df: df.select(
            *SESSION, "carted", lit((n_carted + 1) / (total + 2)).alias("probability")
        )
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-5, probabilityCol="odds")
    model = estimator.fit(past.withColumn("label", col("carted").cast("double")))
    clipped_probability = least(
        greatest(vector_to_array(col("odds"))[1], lit(_PROBABILITY_EPSILON)),
        lit(1 - _PROBABILITY_EPSILON),
    )
    return lambda df: model.transform(df).select(
        *SESSION, "carted", clipped_probability.alias("probability")
    )


def fit_durations(past: DataFrame) -> Scorer:
    """Fit a linear regression on log duration. The returned scorer outputs the ``predicted`` and actual durations."""
    base_cols = (*SESSION, duration().alias("duration"))
    elapsed = seconds_between("session_start", "last_seen")
    if past.isEmpty():
        return lambda df: df.select(
            *base_cols, elapsed.cast("double").alias("predicted")
        )
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(
        past.withColumn("label", log1p(duration()))
    )
    predicted = greatest(expm1("prediction"), elapsed.cast("double"))
    return lambda df: model.transform(df).select(
        *base_cols, predicted.alias("predicted")
    )


def predict_carts(events: DataFrame, cutoff: str) -> DataFrame:
    """Train with :func:`fit_carts` on the sessions before ``cutoff`` and score the later ones."""
    train, test = split_train_test(events, cutoff)
    return fit_carts(train)(test)


def forecast_durations(events: DataFrame, cutoff: str) -> DataFrame:
    """Train with :func:`fit_durations` on the sessions before ``cutoff`` and score the later ones."""
    train, test = split_train_test(events, cutoff)
    return fit_durations(train)(test)
