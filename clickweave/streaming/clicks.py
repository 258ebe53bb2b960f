"""Acceptance rules for click streams, and the jobs that need no sessionization: deduplication and active users.

A delivery is accepted if its event time is within a tolerance of its arrival time, in either direction.
The check depends only on the row, so results are independent of batch boundaries. It also bounds how far
out of order accepted events can be, so no watermark ever drops one.
"""

from contextlib import suppress
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from clickweave.functions.times import (
    epoch_seconds,
    floor_time,
    seconds_interval,
    timestamp_ntz_literal,
)
from clickweave.operators.nulls import filter_not_null
from clickweave.schema import EVENT_COLUMNS, EVENT_FIELDS, to_ddl
from clickweave.sources.table import Table
from clickweave.streaming.inbox import is_end_marker
from clickweave.streaming.runner import (
    run_streams,
    build_stateful_load_writer,
    build_file_writer,
    build_load_writer,
)

TOLERANCE_SECONDS = 3600

# Watermarks start at the Unix epoch and drop rows at or before it, so shift event time forward by exactly 2,000 years.
_CLOCK_OFFSET_SECONDS = 730_485 * 86_400

_GAUGE_SCHEMA = (
    "category string, as_of timestamp_ntz, events bigint, users bigint, state string"
)


def _is_within_tolerance() -> Column:
    arrival = col("received_at")
    tolerance = seconds_interval(TOLERANCE_SECONDS)
    return coalesce(
        col("event_time").between(arrival - tolerance, arrival + tolerance), lit(False)
    )


def filter_accepted_events(deliveries: DataFrame) -> DataFrame:
    """Return the event columns of accepted deliveries, excluding end markers."""
    return deliveries.filter(_is_within_tolerance() & ~is_end_marker()).select(
        *EVENT_COLUMNS
    )


def apply_watermark(deliveries: DataFrame) -> DataFrame:
    """Watermark accepted deliveries and any end marker on ``clock``, the shifted event time in whole seconds.

    An early event may be followed by a late one, so the watermark delay covers twice the tolerance.
    """
    shifted_time = timestamp_seconds(
        epoch_seconds("event_time") + _CLOCK_OFFSET_SECONDS
    )
    accepted = deliveries.filter(_is_within_tolerance()).withColumn(
        "clock", shifted_time
    )
    return accepted.withWatermark("clock", f"{2 * TOLERANCE_SECONDS + 1} seconds")


def observe_arrivals(batch: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that captures the latest arrival time for :func:`get_batch_watermark` without a rescan.

    The first action must scan the whole batch in the batch's own Spark session: in a union, put it on the left.
    """
    observation = Observation()
    return (
        batch.observe(observation, F.max("received_at").cast("string").alias("latest")),
        observation,
    )


def _get_latest_arrival(
    batch: DataFrame, observation: Observation | None
) -> datetime | None:
    if observation is not None:
        # Spark prunes a plan that turns out to be empty, and then fails to report its observed metrics.
        with suppress(Py4JJavaError, KeyError):
            latest = observation.get["latest"]
            return datetime.fromisoformat(latest) if latest else None
    return batch.agg(F.max("received_at")).first()[0]


def get_batch_watermark(
    batch: DataFrame, observation: Observation | None = None
) -> Column:
    """Return the earliest event time, in whole seconds, accepted after this batch. ``observation`` avoids a scan."""
    latest = _get_latest_arrival(batch, observation)
    if latest is None:
        return timestamp_ntz_literal("0001-01-01")
    return timestamp_ntz_literal(
        str(latest.replace(microsecond=0) - timedelta(seconds=TOLERANCE_SECONDS))
    )


def build_rejected_writer(deliveries: DataFrame, output: str) -> DataStreamWriter:
    """Build the writer that sends out-of-tolerance deliveries to the ``rejected`` side output."""
    return build_file_writer(
        deliveries.filter(~_is_within_tolerance()), f"{output}/rejected"
    )


def deduplicate(
    deliveries: DataFrame,
    output: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each accepted event to the ``events`` table on first arrival, and return the table.

    This uses an aggregation, whose state the watermark evicts, because ``dropDuplicates`` would shuffle
    a burst of duplicates to a single task. An event is new if all its deliveries are in the current batch.
    """
    spark = deliveries.sparkSession
    events = Table(spark, f"{output}/events", schema=to_ddl(EVENT_FIELDS))
    accepted = apply_watermark(deliveries.filter(~is_end_marker())).withColumn(
        "batch_time", current_timestamp()
    )
    flagged = accepted.groupBy("clock", *EVENT_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("new")
    )
    events_writer = build_stateful_load_writer(
        flagged.filter("new").select(*EVENT_COLUMNS), events, events.append
    )
    writers = {
        "events": events_writer.outputMode("update"),
        "rejected": build_rejected_writer(deliveries, output),
    }
    run_streams(spark, output, writers, every, state_partitions)
    return events.read()


def active_users(
    deliveries: DataFrame, output: str, minutes: int = 5, every: str | None = None
) -> DataFrame:
    """Maintain the ``gauge`` table of event and user counts per category over a sliding window of ``minutes``.

    A window ends at each minute ``as_of``. It appears with its first event and is updated until it is ``final``.
    The ``presence`` table tracks the users already counted in open windows.
    """
    spark = deliveries.sparkSession
    gauge = Table(spark, f"{output}/gauge", "state", schema=_GAUGE_SCHEMA)
    presence = Table(spark, f"{output}/presence")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        is_final = col("as_of") <= get_batch_watermark(batch)
        events = filter_not_null(filter_accepted_events(batch), "user_id").withColumn(
            "minute", floor_time("event_time", 60)
        )
        per_minute = events.groupBy("category", "user_id", "minute").agg(
            count("*").alias("events")
        )
        window_ends = sequence(
            col("minute") + seconds_interval(60),
            col("minute") + seconds_interval(60 * minutes),
            seconds_interval(60),
        )
        batch_counts = per_minute.select(
            "category", "user_id", explode(window_ends).alias("as_of"), "events"
        )
        combined_counts = presence.along_with(batch_counts)
        per_user = combined_counts.groupBy("category", "user_id", "as_of").agg(
            F.sum("events").alias("events")
        )
        totals = per_user.groupBy("category", "as_of").agg(
            F.sum("events").alias("events"), count("*").alias("users")
        )
        # Commit the gauge first, so a batch retried between the two commits reads the same presence state.
        gauge.replace(
            totals.withColumn("state", when(is_final, "final").otherwise("open")),
            load_id,
            ["open"],
        )
        presence.replace(per_user.filter(~is_final), load_id)

    run_streams(
        spark, output, {"gauge": build_load_writer(deliveries, process_batch)}, every
    )
    return gauge.read().drop("state")
