"""Model within-session and between-session gaps as a log-normal mixture to validate the inactivity timeout.

See Halfaker et al., "User Session Identification Based on Strong Regularities in Inter-activity Time" (2015).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickweave.operators.events import event_sequence, timestamped_events
from clickweave.operators.nulls import filter_not_null
from clickweave.schema import SESSION_KEY

_FIT_SCHEMA = (
    "category string, gaps bigint, short_weight double, "
    "short_mean double, short_sd double, long_mean double, long_sd double"
)


def gap_histogram(events: DataFrame) -> DataFrame:
    """Count each ``gap_seconds`` value per category, measured between a known user's consecutive distinct times."""
    history = event_sequence(
        timestamped_events(filter_not_null(events, "user_id")).select(
            *SESSION_KEY, "event_time"
        )
    )
    return (
        history.where(col("gap_seconds") > 0).groupBy("category", "gap_seconds").count()
    )


def fit_gap_mixture(
    histogram: DataFrame,
    iterations: int = 20,
    min_gaps: int = 100,
    initial_gaps: tuple[int, int] = (30, 86400),
) -> DataFrame:
    """Fit a short and a long mixture component to the log gaps of each category with at least ``min_gaps`` gaps.

    Expectation-maximization runs on the histogram, which has at most one row per second spanned by the
    event log, so the cost per iteration is independent of the number of events.
    """

    def fit_category(pdf):
        import numpy as np
        import pandas as pd

        counts = pdf["count"].to_numpy()[:, None]
        x = np.log(pdf["gap_seconds"].to_numpy())[:, None]
        weight = np.full(2, 0.5)
        mean = np.log(initial_gaps)
        variance = np.ones(2)
        for _ in range(iterations):
            with np.errstate(divide="ignore"):
                log_density = (
                    np.log(weight)
                    - np.log(variance) / 2
                    - (x - mean) ** 2 / (2 * variance)
                )
            expected_counts = counts * np.exp(
                log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
            )
            component_counts = expected_counts.sum(axis=0)
            is_active = component_counts >= 1e-6
            divisor = np.maximum(component_counts, 1e-6)
            weight = component_counts / counts.sum()
            mean = np.where(
                is_active, (expected_counts * x).sum(axis=0) / divisor, mean
            )
            raw_variance = (expected_counts * (x - mean) ** 2).sum(axis=0) / divisor
            variance = np.where(is_active, np.maximum(raw_variance, 0.01), variance)
        sd = np.sqrt(variance)
        return pd.DataFrame(
            [
                (
                    pdf["category"].iloc[0],
                    counts.sum(),
                    weight[0],
                    mean[0],
                    sd[0],
                    mean[1],
                    sd[1],
                )
            ]
        )

    return (
        histogram.groupBy("category")
        .applyInPandas(fit_category, _FIT_SCHEMA)
        .where(col("gaps") >= min_gaps)
    )
