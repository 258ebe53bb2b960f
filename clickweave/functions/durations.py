"""Expressions for session durations, duration bands and exact averages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, when

from clickweave.functions.times import seconds_between

# Labels for the short, medium and long bands, and the medium band's inclusive bounds in seconds.
BAND_LABELS = ("< 1 min", "1 - 5 min", "> 5 mins")
BAND_LIMITS = (60, 300)


def duration() -> Column:
    """Return the seconds between a session's first and last event (0 for a single-event session)."""
    return seconds_between("session_start", "session_end")


def event_weighted_duration() -> Column:
    """Return session duration multiplied by event count, as a decimal to avoid 64-bit overflow in sums."""
    return duration().cast("decimal(18,0)") * col("events")


def duration_band(
    limits: Sequence[int] = BAND_LIMITS, labels: Sequence[str] = BAND_LABELS
) -> Column:
    """Return the band label for a session's duration."""
    (low, high), (short, medium, long) = limits, labels
    return (
        when(duration() < low, short).when(duration() <= high, medium).otherwise(long)
    )


def rounded_ratio(total: Column, count: Column) -> Column:
    """Round a non-negative ``total / count`` half up to two decimal places without floating-point error."""
    return (
        call_function("div", total.cast("decimal(34,0)") * 200 + count, count * 2) / 100
    )
