"""Inactivity-based sessionization and joins from sessions back to their events.

Events for a key always share a session if they fall in one time slot as wide as the gap. Events are
therefore aggregated by key and slot, with partial aggregation before the shuffle, and only the slots are
sorted. With a five-minute gap, even a hot key has at most 288 slots a day, regardless of event volume.

Timestamps are compared as is; :func:`clickweave.operators.events.timestamped_events` truncates them to seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    dense_rank,
    explode,
    flatten,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from clickweave.functions.times import floor_time, seconds_interval
from clickweave.operators.events import truncate_to_seconds
from clickweave.operators.nulls import null_safe_join, filter_not_null
from clickweave.operators.ordering import with_row_sequence, with_time_rank
from clickweave.schema import GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY
from clickweave.sources.scratch import materialize


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    width: int = GAP_SECONDS,
    time: str = "event_time",
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return one span per key and time ``slot``, with its start, end, ``events`` count and any ``measures``."""
    if width < 1:
        raise ValueError(f"a gap or slot must last at least one second, not {width}")
    slots = (
        filter_not_null(events, time)
        .withColumn("slot", floor_time(time, width))
        .groupBy(*keys, "slot")
    )
    return slots.agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.count("*").alias("events"),
        *measures,
    )


def assign_session_seq(
    spans: DataFrame, keys: Sequence[str] = SESSION_KEY, gap: int = GAP_SECONDS
) -> DataFrame:
    """Add ``session_seq``, the per-key sequence number of the session each span belongs to.

    A span is any row with ``session_start`` and ``session_end`` and no internal inactivity of ``gap`` seconds
    or more, such as a time slot, a stored session or a session built with a shorter gap. Spans may overlap.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        col("session_start") < max_prior_end + seconds_interval(gap), 0
    ).otherwise(1)
    return spans.withColumn("session_seq", is_new_session).withColumn(
        "session_seq", F.sum("session_seq").over(window)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's spans that are less than ``gap`` seconds apart, aggregating any ``measures`` over them."""
    return (
        assign_session_seq(spans, keys, gap)
        .groupBy(*keys, "session_seq")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            *measures,
        )
    )


def build_gap_sessions(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Return one row per session: the keys, ``session_seq``, ``session_start``, ``session_end`` and ``events``.

    Inactivity of ``gap`` seconds or more ends a session. Null keys are grouped like any other key; events
    with a null timestamp are dropped.
    """
    return merge_spans(aggregate_time_slots(events, keys, gap, time), keys, gap)


def attach_sessions(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    time: str = "event_time",
    how: str = "left",
    slot_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Join each event to the session that has the same key and contains its timestamp.

    Exploding each session into the time slots it overlaps turns the range join into an equi-join. This
    spreads a hot key across tasks and compares an event only with the sessions in its own slot. There is
    at most one such session if ``slot_seconds`` does not exceed the gap between sessions.
    """
    covered_slots = sequence("_slot", "session_end", seconds_interval(slot_seconds))
    slotted_sessions = sessions.withColumn(
        "_slot", floor_time("session_start", slot_seconds)
    )
    slotted_events = events.withColumn("_slot", floor_time(time, slot_seconds))
    in_session = col(time).between(col("session_start"), col("session_end"))
    joined = null_safe_join(
        slotted_events,
        slotted_sessions.withColumn("_slot", explode(covered_slots)),
        ["_slot", *keys],
        how,
        in_session,
    )
    return joined.drop("_slot")


def add_session_bounds(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Add the start and end of each event's inactivity session, dropping events with a null timestamp."""
    sessions = build_gap_sessions(events, keys, gap, time).select(
        *keys, *SESSION_BOUNDS
    )
    return attach_sessions(events, sessions, keys, time, "inner")


def with_end_rank(sessions: DataFrame) -> DataFrame:
    """Add ``session_id``, the dense rank of ``session_end``. Sessions with the same end time share an ID."""
    return with_time_rank(materialize(sessions), "session_end", "session_id")


def with_unique_ids(
    sessions: DataFrame, keys: Sequence[str] = SESSION_KEY, first: int = 1
) -> DataFrame:
    """Add a unique, sequential ``session_id`` starting at ``first``, ordered by session end and then keys."""
    numbered = with_row_sequence(materialize(sessions), [], ["session_end", *keys])
    return numbered.select(
        *sessions.columns, (col("row_position") + (first - 1)).alias("session_id")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Truncate timestamps to seconds and add the start, end and end rank of each event's inactivity session.

    Events with a null timestamp are kept, with null session columns.
    """
    events = truncate_to_seconds(events, time)
    sessions = build_gap_sessions(events, keys, gap, time).select(
        *keys, *SESSION_BOUNDS
    )
    return attach_sessions(events, with_end_rank(sessions), keys, time)


def rollup_sessions(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Return one row per session with ``times``, an ascending array of all its event timestamps.

    Timestamps are collected per session, not per key, and duplicates are shuffled as counts. The array still
    grows with the session, so prefer :func:`add_session_bounds` when one row per event is sufficient.
    """
    time_counts = filter_not_null(events, time).groupBy(*keys, time).count()
    sorted_counts = sort_array(collect_list(struct(time, "count")))
    times = flatten(
        transform(
            sorted_counts,
            lambda entry: array_repeat(entry[time], entry["count"].cast("int")),
        )
    )
    return (
        add_session_bounds(time_counts, keys, gap, time)
        .groupBy(*keys, *SESSION_BOUNDS)
        .agg(times.alias("times"))
    )


def preview_sessions(
    events: DataFrame,
    count: int = 30,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Return the first ``count`` rows of :func:`sessionize` by session ID, keys and time, numbered in ``row_pos``.

    These rows all belong to the ``count`` earliest-ending sessions, so only those are ranked and broadcast.
    """
    events = truncate_to_seconds(events, time)
    earliest_sessions = (
        build_gap_sessions(events, keys, gap, time)
        .orderBy("session_end", *keys)
        .limit(count)
    )
    end_rank = dense_rank().over(Window.orderBy("session_end")).cast("long")
    sessions = earliest_sessions.select(
        *keys, *SESSION_BOUNDS, end_rank.alias("session_id")
    )
    in_session = col(time).between(col("session_start"), col("session_end"))
    enriched = null_safe_join(events, broadcast(sessions), keys, where=in_session)
    order_cols = [
        "session_id",
        *keys,
        time,
        *(name for name in events.columns if name not in (*keys, time)),
    ]
    row_pos = row_number().over(Window.orderBy(*order_cols))
    return (
        enriched.orderBy(*order_cols).limit(count).select(row_pos.alias("row_pos"), "*")
    )


def query_sessions(
    events: DataFrame, sql: str, view: str = "session_events", gap: int = GAP_SECONDS
) -> DataFrame:
    """Register the result of :func:`sessionize` as the temporary view ``view`` and run ``sql``."""
    sessionize(events, gap=gap).createOrReplaceTempView(view)
    return events.sparkSession.sql(sql)
