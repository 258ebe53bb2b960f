"""Preprocessing, sequencing and validation of click events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, inline, struct

from clickweave.functions.times import (
    epoch_seconds,
    floor_time,
    seconds_interval,
    seconds_between,
    to_utc,
)
from clickweave.operators.ordering import with_row_sequence
from clickweave.schema import GAP_SECONDS, SESSION_KEY, SHOP_TIME_ZONE

# An event that takes longer than this to reach the collector is late.
LATE_SECONDS = 3600


def truncate_to_seconds(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Truncate event timestamps to whole seconds."""
    return events.withColumn(time, floor_time(time))


def timestamped_events(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Drop events with a null timestamp and truncate the rest to whole seconds, as input for session reports."""
    return truncate_to_seconds(events.filter(col(time).isNotNull()), time)


def distinct_interactions(
    events: DataFrame,
    item: str = "product",
    keys: Sequence[str] = SESSION_KEY,
    time: str = "event_time",
) -> DataFrame:
    """Return the distinct combinations of keys, timestamp and item.

    A key's interactions in each time slot are shuffled as one row and stay adjacent, so later shuffles compress well.
    """
    slots = events.withColumn("_slot", floor_time(time, GAP_SECONDS)).groupBy(
        *keys, "_slot"
    )
    return slots.agg(collect_set(struct(time, item)).alias("_touches")).select(
        *keys, inline("_touches")
    )


def with_utc_time(
    events: DataFrame, time_zone: str = SHOP_TIME_ZONE, time: str = "event_time"
) -> DataFrame:
    """Add ``utc_time`` and ``epoch_seconds``, both in whole seconds, from local timestamps in ``time_zone``."""
    utc_events = events.withColumn("utc_time", to_utc(time, time_zone))
    return truncate_to_seconds(utc_events, "utc_time").withColumn(
        "epoch_seconds", epoch_seconds("utc_time")
    )


def event_sequence(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    time: str = "event_time",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``rnm``, the event's row number within its key, and ``gap_seconds`` since the previous event.

    The gap uses timestamps truncated to seconds. It is null for a key's first event or if either timestamp is null.
    """
    sequenced = with_row_sequence(events, keys, [time, *tiebreak])
    truncated = sequenced.withColumn(
        "_from", floor_time(col("previous_row")[time])
    ).withColumn("_to", floor_time(time))
    gap = seconds_between("_from", "_to")
    return truncated.select(
        *events.columns, col("row_position").alias("rnm"), gap.alias("gap_seconds")
    )


def is_late(late_seconds: int = LATE_SECONDS) -> Column:
    """Return whether an event was received more than ``late_seconds`` after its event time."""
    return col("received_at") > col("event_time") + seconds_interval(late_seconds)
