"""Forecast each user's score as an exponentially weighted mean of their past scores, with outliers clipped."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, greatest, least, log1p, percentile

from clickweave.operators.nulls import filter_not_null
from clickweave.operators.snapshots import unique_records
from clickweave.schema import SCORE_FIELDS
from clickweave.sources.scratch import materialize

HALF_LIVES = (4, 2, 8, 16)


def _compute_forecasts(
    records: DataFrame, cutoff: date, half_lives: Sequence[int]
) -> DataFrame:
    """Return records on or after ``cutoff`` with ``level_<half-life>`` forecasts from the user's pre-cutoff history.

    A user has at most one record per day, which bounds the window partition size.
    """
    user_window = Window.partitionBy("user_id")
    history = records.filter(col("score_date") < cutoff).withColumns(
        {
            "age": datediff(F.max("score_date").over(user_window), "score_date"),
            "usual": percentile("score", 0.5).over(user_window),
        }
    )
    median = col("usual")
    max_deviation = F.abs("usual") / 2
    clipped_score = least(
        greatest("score", median - max_deviation), median + max_deviation
    )
    weights = {days: F.pow(0.5, col("age") / days) for days in half_lives}
    levels = history.groupBy("user_id").agg(
        *(
            (F.sum(clipped_score * weight) / F.sum(weight)).alias(f"level_{days}")
            for days, weight in weights.items()
        )
    )
    return records.filter(col("score_date") >= cutoff).join(levels, "user_id")


def best_half_life(
    records: DataFrame, cutoff: date, half_lives: Sequence[int] = HALF_LIVES
) -> int:
    """Return the half-life, in days, with the lowest backtest error over the week before ``cutoff``.

    On a tie, or if there is no backtest data, the earliest candidate is returned.
    """
    backtest = _compute_forecasts(
        records.filter(col("score_date") < cutoff),
        cutoff - timedelta(weeks=1),
        half_lives,
    )
    errors = backtest.agg(
        *(avg(log1p(F.abs(col(f"level_{days}") - col("score")))) for days in half_lives)
    ).first()
    return min(
        zip(half_lives, errors), key=lambda candidate: round(candidate[1] or 0.0, 9)
    )[0]


def forecast_scores(scores: DataFrame, cutoff: str) -> DataFrame:
    """Return each record on or after ``cutoff`` with its ``predicted`` score, for users with earlier records."""
    cutoff_date = date.fromisoformat(cutoff)
    records = materialize(unique_records(filter_not_null(scores, "score")))
    half_life = best_half_life(records, cutoff_date)
    return _compute_forecasts(records, cutoff_date, [half_life]).select(
        *SCORE_FIELDS, col(f"level_{half_life}").alias("predicted")
    )
