"""Sessionization on conditions beyond inactivity: a product change, a custom rule or a maximum duration.

All variants use whole-second precision, and a key's events within the same second always share a session.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from clickweave.functions.durations import duration
from clickweave.functions.times import (
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    second_bit,
    seconds_interval,
)
from clickweave.operators.events import (
    truncate_to_seconds,
    distinct_interactions,
    event_sequence,
    timestamped_events,
)
from clickweave.operators.nulls import null_safe_join
from clickweave.operators.ordering import (
    BLOCK_TO_OVERLAP,
    with_row_sequence,
    task_count,
    with_neighbour,
    with_time_rank,
)
from clickweave.operators.sessions import (
    aggregate_time_slots,
    attach_sessions,
    merge_spans,
    with_end_rank,
)
from clickweave.operators.skew import (
    MAX_COPIES_PER_ROW,
    replicate_rows,
    rebalance_large_counts,
)
from clickweave.schema import GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY
from clickweave.sources.scratch import materialize

_BLOCK_SECONDS = 3600

# A new session can start every second, so events are joined to sessions on narrow time slots.
_ATTACH_SECONDS = 30


def _with_breaks(flagged: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add ``_opened``, the latest session break in the ``block`` as of each row, and ``_final``, its last break."""
    running_window = Window.partitionBy("block", *keys).orderBy(time)
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_break = F.max(when(col("opens"), col(time)))
    return flagged.withColumns(
        {
            "_opened": latest_break.over(running_window),
            "_final": latest_break.over(block_window),
        }
    )


def _run_ends(
    df: DataFrame,
    group_cols: Sequence[str],
    run_cols: Sequence[str],
    detail_cols: Sequence[str],
    time: str,
) -> DataFrame:
    """Return the last ``time`` per run and ``detail_cols`` value. Equal ``run_cols`` must be contiguous in a group.

    Without detail columns, this is the run's last row. Selecting it from sorted rows needs no buffering, whereas
    an aggregation buffers every run twice.
    """
    if detail_cols:
        return df.groupBy(*group_cols, *run_cols, *detail_cols).agg(
            F.max(time).alias(time)
        )
    window = Window.partitionBy(*group_cols).orderBy(time)
    next_run = struct(*(lead(name).over(window).alias(name) for name in run_cols))
    is_run_end = lead(time).over(window).isNull() | (next_run != struct(*run_cols))
    return (
        df.withColumn("_ends", is_run_end)
        .filter("_ends")
        .select(*group_cols, *run_cols, time)
    )


def _sessions_from_breaks(
    flagged: DataFrame,
    keys: Sequence[str],
    time: str,
    detail_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build one row per session and ``detail_cols`` value from rows whose ``opens`` flag marks session starts.

    Each time ``block`` of a key is split into fragments independently. A fragment between two breaks is a complete
    session. Only fragments at the two block boundaries are shuffled together by key and merged.
    """
    with_breaks = _with_breaks(flagged, keys, time)
    salted = with_breaks.withColumn(
        "_lane", when(col("_opened") < col("_final"), col("block"))
    )
    fragments = _run_ends(
        salted, ["block", *keys], ["_opened", "_lane"], detail_cols, time
    )
    if tasks:
        fragments = fragments.repartition(tasks, "_lane", *keys)

    start = F.max("_opened").over(Window.partitionBy("_lane", *keys).orderBy(time))
    merged = _run_ends(
        fragments.withColumn("session_start", start),
        ["_lane", *keys],
        ["session_start"],
        detail_cols,
        time,
    )
    sessions = merged.withColumnRenamed(time, "session_end")
    if detail_cols:
        session_window = Window.partitionBy("session_start", "_lane", *keys)
        sessions = sessions.withColumn(
            "session_end", F.max("session_end").over(session_window)
        )
    return sessions.select(*keys, *SESSION_BOUNDS, *detail_cols)


def _enrich_with_sessions(
    events: DataFrame, flagged: DataFrame, keys: Sequence[str], time: str, tasks: int
) -> DataFrame:
    ranked = with_end_rank(_sessions_from_breaks(flagged, keys, time, tasks=tasks))
    return attach_sessions(
        truncate_to_seconds(events, time),
        ranked,
        keys,
        time,
        slot_seconds=_ATTACH_SECONDS,
    )


def _mark_changes(
    interactions: DataFrame, item: str, keys: Sequence[str], gap: int, time: str
) -> DataFrame:
    is_session_start = col("neighbour").isNull() | (col("neighbour")[item] != col(item))
    return with_neighbour(interactions, keys, [time, item], gap).withColumn(
        "opens", is_session_start
    )


def change_sessions(
    events: DataFrame,
    item: str = "product",
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Build sessions that end on inactivity or a change of ``item``, returning one row per session and item.

    Events are ordered by time and item, and a comparison with a null item is never a change. A session has
    multiple items only if they occur in the same second or are separated by a null.
    """
    interactions = distinct_interactions(
        timestamped_events(events, time), item, keys, time
    )
    return _sessions_from_breaks(
        _mark_changes(interactions, item, keys, gap, time), keys, time, [item]
    )


def sessionize_on_change(
    events: DataFrame,
    item: str = "product",
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Add the session start, end and end rank to each event, with sessions as defined by :func:`change_sessions`."""
    return events_and_change_sessions(events, item, keys, gap, time)[0]


def events_and_change_sessions(
    events: DataFrame,
    item: str = "product",
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> tuple[DataFrame, DataFrame]:
    """Compute the results of :func:`sessionize_on_change` and :func:`change_sessions` in one pass over the events.

    Events are shuffled twice: once to deduplicate, and once into time blocks, where most are assigned a session.
    Only events in session fragments at a block boundary require a join.
    """
    # Alias the passthrough columns to avoid name collisions with temporary columns.
    aliases = {
        name: f"_carried_{name}"
        for name in events.columns
        if name not in (*keys, time, item)
    }
    renamed = timestamped_events(events, time).withColumnsRenamed(aliases)
    deduplicated = renamed.groupBy(*renamed.columns).agg(count("*").alias("_copies"))
    fragment_events = materialize(
        _with_partial_sessions(deduplicated, item, keys, gap, time)
    )
    complete = fragment_events.filter("_whole")
    merged = _merge_partial_sessions(fragment_events.filter("NOT _whole"), keys)

    session_cols = [*SESSION_BOUNDS, "session_id"]
    ranked = with_time_rank(
        complete.unionByName(merged), "session_end", "session_id"
    ).select(*deduplicated.columns, *session_cols)
    if not fragment_events.filter(col("_copies") > MAX_COPIES_PER_ROW).isEmpty():
        ranked = rebalance_large_counts(ranked, "_copies")
    enriched = replicate_rows(ranked, "_copies").toDF(*events.columns, *session_cols)
    null_time_events = events.filter(col(time).isNull())

    interior_sessions, boundary_sessions = (
        df.filter("_new_item").select(*keys, *SESSION_BOUNDS, item)
        for df in (complete, merged)
    )
    return enriched.unionByName(
        null_time_events, allowMissingColumns=True
    ), interior_sessions.union(boundary_sessions.distinct())


def _with_partial_sessions(
    df: DataFrame, item: str, keys: Sequence[str], gap: int, time: str
) -> DataFrame:
    """Add the bounds of each row's session fragment within its block, and flag complete sessions as ``_whole``.

    A fragment that continues an earlier session has a null start. ``_first`` flags one row per fragment, and
    ``_new_item`` flags one row per fragment and item.
    """
    fragment_window = Window.partitionBy("block", *keys, "_opened").orderBy(item)
    is_first = row_number().over(fragment_window) == 1
    with_bounds = _with_breaks(
        _mark_changes(df, item, keys, gap, time), keys, time
    ).withColumns(
        {
            "session_start": col("_opened"),
            "session_end": F.max(time).over(
                fragment_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_first": is_first,
            "_new_item": is_first
            | ~lag(item).over(fragment_window).eqNullSafe(col(item)),
        }
    )
    ends_before_overlap = col("session_end") <= col("block") + seconds_interval(
        gap * BLOCK_TO_OVERLAP
    )
    is_complete = col("_opened").isNotNull() & (
        (col("_opened") < col("_final")) | ends_before_overlap
    )
    return with_bounds.select(
        *df.columns, *SESSION_BOUNDS, "_first", "_new_item", is_complete.alias("_whole")
    )


def _merge_partial_sessions(
    boundary_events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace fragment bounds with full session bounds. A key has at most two boundary fragments per block."""
    fragments = boundary_events.filter("_first").select(*keys, *SESSION_BOUNDS)
    with_start = fragments.withColumn(
        "_start",
        F.max("session_start").over(Window.partitionBy(*keys).orderBy("session_end")),
    )
    end = F.max("session_end").over(Window.partitionBy(*keys, "_start"))
    sessions = materialize(
        with_start.select(*keys, "session_end", "_start", end.alias("_end"))
    )
    joined = null_safe_join(boundary_events, sessions, [*keys, "session_end"]).drop(
        *SESSION_BOUNDS
    )
    return joined.withColumnsRenamed({"_start": "session_start", "_end": "session_end"})


def sessionize_on_global_change(
    events: DataFrame,
    item: str = "product",
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Sessionize like :func:`sessionize_on_change`, but compare ``item`` with the previous event across all keys.

    Events are globally ordered by time, keys and item, so one user's click can end another user's session.
    """
    order_cols = [time, *keys, item]
    tasks = task_count(events)
    sequenced = with_row_sequence(
        timestamped_events(events, time).select(*order_cols),
        [],
        order_cols,
        tasks=tasks,
    )
    previous_row = col("previous_row")
    item_changed = previous_row[item] != col(item)
    # A key's events within one second are adjacent, so they can be deduplicated without a shuffle.
    is_first_in_second = ~previous_row.dropFields(item).eqNullSafe(struct(time, *keys))
    deduplicated = sequenced.filter(is_first_in_second | item_changed).select(
        *keys, time, item_changed.alias("changed")
    )
    is_session_start = col("neighbour").isNull() | col("changed")
    flagged = with_neighbour(deduplicated, keys, [time], gap, tasks=tasks).withColumn(
        "opens", is_session_start
    )
    return _enrich_with_sessions(events, flagged, keys, time, tasks)


def sessionize_on_rule(
    events: DataFrame,
    rule: Column | str,
    keys: Sequence[str] = SESSION_KEY,
    time: str = "event_time",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Assign each event to a session, starting a new one in every second in which an event matches ``rule``.

    The rule is a Column or SQL expression over the event's columns and ``gap_seconds``, the time since the key's
    previous event ordered by time and ``tiebreak``. It is the only break condition, and null is treated as false.
    """
    break_condition = expr(rule) if isinstance(rule, str) else rule
    history = event_sequence(timestamped_events(events, time), keys, time, tiebreak)
    start_flags = history.groupBy(*keys, time).agg(
        bool_or((col("rnm") == 1) | break_condition).alias("opens")
    )
    flagged = start_flags.withColumn("block", floor_time(time, _BLOCK_SECONDS))
    tasks = task_count(events)
    return _enrich_with_sessions(
        events, flagged.repartition(tasks, "block", *keys), keys, time, tasks
    )


def bounded_sessions(
    events: DataFrame,
    max_seconds: int = 900,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = GAP_SECONDS,
    time: str = "event_time",
) -> DataFrame:
    """Build inactivity sessions, splitting each at the first event at least ``max_seconds`` after its start.

    Each split depends on the previous one, so a long session must be scanned sequentially. The scan reads one
    bitmap of active seconds per minute instead of raw events, which are counted per resulting session afterwards.
    """
    events = timestamped_events(events, time).select(*keys, time)
    width = math.gcd(60, gap, max_seconds)
    slots = aggregate_time_slots(
        events, keys, width, time, [bit_or(second_bit(time, width)).alias("active")]
    )
    bitmaps = collect_list(struct(epoch_seconds("slot").alias("at"), "active"))
    sessions = materialize(merge_spans(slots, keys, gap, [bitmaps.alias("bitmaps")]))

    starts = aggregate(
        sort_array("bitmaps"),
        array(epoch_seconds("session_start")),
        lambda acc, slot: _add_start(acc, slot, max_seconds, width),
    )
    split_points = sessions.filter(duration() >= max_seconds).select(
        *keys, "session_end", explode(starts).alias("at")
    )
    capped_end = least(
        "session_end", from_epoch_seconds("at") + seconds_interval(max_seconds - 1)
    )
    spans = split_points.select(
        *keys,
        from_epoch_seconds("at").alias("session_start"),
        capped_end.alias("session_end"),
    )
    grouped_events = attach_sessions(events, spans, keys, time, "inner").groupBy(
        *keys, "session_start"
    )
    split_sessions = grouped_events.agg(
        F.max(time).alias("session_end"), count("*").alias("events")
    )
    return split_sessions.unionByName(
        sessions.filter(duration() < max_seconds).select(*split_sessions.columns)
    )


def _add_start(starts: Column, slot: Column, max_seconds: int, width: int) -> Column:
    """Append to ``starts`` the slot's first active second at least ``max_seconds`` after the last start, if any."""
    cutoff_offset = element_at(starts, -1) + max_seconds - slot["at"]
    bits_to_skip = least(greatest(cutoff_offset, lit(0)), lit(width)).cast("int")
    candidate_bits = slot["active"].bitwiseAND(
        call_function("shiftleft", lit(-1).cast("long"), bits_to_skip)
    )
    lowest_bit = bit_count(candidate_bits.bitwiseAND(-candidate_bits) - 1)
    return when(candidate_bits == 0, starts).otherwise(
        concat(starts, array(slot["at"] + lowest_bit))
    )
