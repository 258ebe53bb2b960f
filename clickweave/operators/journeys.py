"""Funnel analysis, path analysis and sequential pattern mining within sessions, on events with second precision."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    get,
    lag,
    lit,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickweave.functions.times import seconds_between
from clickweave.llm.batches import map_batches
from clickweave.operators.nulls import null_safe_join
from clickweave.operators.ordering import top_n_per_group
from clickweave.operators.sessions import aggregate_time_slots, assign_session_seq
from clickweave.operators.subsequences import Pattern, count_supporters
from clickweave.schema import GAP_SECONDS, SESSION_KEY
from clickweave.sources.scratch import materialize

# Ordered steps of the purchase funnel, as (output column, event type) pairs.
PURCHASE_STEPS = (
    ("viewed", "view"),
    ("checked", "stock_check"),
    ("carted", "cart_add"),
)

_NUMBERED_SESSION = (*SESSION_KEY, "session_seq")
_SEPARATOR = ">"

# Target number of actions per stored session row. A row can exceed this because time slots are never split.
ROW_ACTIONS = 1000


def funnel(
    events: DataFrame,
    steps: Sequence[tuple[str, str]] = PURCHASE_STEPS,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Compute the session count at each funnel step and the mean seconds from first to last step, per category.

    Each step matches the earliest event of its type at or after the previous step. Each time slot keeps only
    the distinct timestamps of those event types, which avoids joining events to sessions.
    """
    step_names = [name for name, _ in steps]
    event_time = col("event_time")
    times = [
        collect_set(when(col("event_type") == event_type, event_time)).alias(name)
        for name, event_type in steps
    ]
    slots = assign_session_seq(
        aggregate_time_slots(events, width=gap, measures=times), gap=gap
    )
    for prev_name, name in zip(["session_start", *step_names], step_names):
        slots = slots.withColumn(
            name,
            F.min(_first_at_or_after(name, prev_name)).over(
                Window.partitionBy(*_NUMBERED_SESSION)
            ),
        )
    session_steps = slots.select(*_NUMBERED_SESSION, *step_names).distinct()
    return session_steps.groupBy("category").agg(
        F.count("*").alias("sessions"),
        *(F.count(name).alias(name) for name in step_names),
        avg(seconds_between(step_names[0], step_names[-1])).alias("mean_seconds"),
    )


def _first_at_or_after(times: str, earliest: str) -> Column:
    return array_min(F.filter(times, lambda time: time >= col(earliest)))


def _slot_actions(events: DataFrame, gap: int) -> DataFrame:
    """Return one row per key and time slot, with its sorted distinct (time, type) pairs in ``actions``."""
    action = when(col("event_type").isNotNull(), struct("event_time", "event_type"))
    return aggregate_time_slots(
        events, width=gap, measures=[sort_array(collect_set(action)).alias("actions")]
    )


def _path_fragments(events: DataFrame, gap: int) -> DataFrame:
    """Return the ``steps`` each time slot adds to its session's path, with their offset in ``before``."""
    slots = assign_session_seq(
        _slot_actions(events.fillna({"event_type": "unknown"}), gap), gap=gap
    )
    session_window = Window.partitionBy(*_NUMBERED_SESSION).orderBy("slot")
    event_types = col("actions")["event_type"]
    with_prev_type = slots.withColumns(
        {
            "kinds": event_types,
            "last_kind": lag(element_at(event_types, -1)).over(session_window),
        }
    )

    def is_type_change(event_type: Column, index: Column) -> Column:
        return ~event_type.eqNullSafe(coalesce(get("kinds", index - 1), "last_kind"))

    type_changes = with_prev_type.withColumn(
        "turns", F.filter("kinds", is_type_change)
    ).filter(size("turns") > 0)
    # Paths are compared as strings, so an event type that contains the separator counts as multiple steps.
    fragments = type_changes.withColumn(
        "steps", split(array_join("turns", _SEPARATOR), _SEPARATOR)
    )
    offset = F.sum(size("steps")).over(session_window) - size("steps")
    return fragments.select(*_NUMBERED_SESSION, "steps", offset.alias("before"))


def _path_text(steps: Column) -> Column:
    """Build an aggregate that concatenates a session's non-null ``steps`` fragments into a path string."""
    fragments = collect_list(
        when(steps.isNotNull(), struct("before", steps.alias("steps")))
    )
    return array_join(flatten(sort_array(fragments)["steps"]), _SEPARATOR)


def _count_paths(fragments: DataFrame, opening_steps: int) -> DataFrame:
    """Count ``sessions`` and pick an ``example`` per category and path (``opening``, ``length``, ``fingerprint``)."""
    step_hashes = transform(
        "steps", lambda step, index: xxhash64(col("before") + index, step)
    )
    prefix_remaining = opening_steps - col("before")
    sessions = fragments.groupBy(*_NUMBERED_SESSION).agg(
        _path_text(
            when(
                prefix_remaining > 0, F.slice("steps", 1, prefix_remaining.cast("int"))
            )
        ).alias("opening"),
        F.sum(size("steps")).alias("length"),
        bit_xor(
            aggregate(
                step_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            )
        ).alias("fingerprint"),
    )
    # Append the separator to truncated paths so that distinct prefixes sort in the same order as their full paths.
    prefix = concat_ws(
        "", "opening", when(col("length") > opening_steps, _SEPARATOR)
    ).alias("opening")
    return sessions.groupBy("category", prefix, "length", "fingerprint").agg(
        F.count("*").alias("sessions"),
        F.min(struct(*_NUMBERED_SESSION)).alias("example"),
    )


def common_paths(
    events: DataFrame, count: int = 20, gap: int = GAP_SECONDS, opening_steps: int = 200
) -> DataFrame:
    """Return the ``count`` most common paths per category, e.g. ``view>zoom>view``, collapsing consecutive repeats.

    Paths are grouped by a prefix of ``opening_steps`` steps, their length and a 64-bit hash of all steps, which keeps
    rows small even for very long sessions. A longer path is reconstructed from an example session only if its count
    and prefix make it a top-N candidate. Ties are broken by the full path string, regardless of ``opening_steps``.
    """
    fragments = _path_fragments(events, gap)
    best_rank = rank().over(
        Window.partitionBy("category").orderBy(desc("sessions"), "opening")
    )
    path_counts = _count_paths(fragments, opening_steps).withColumn(
        "best_rank", best_rank
    )
    candidates = materialize(path_counts.filter(col("best_rank") <= count))
    fits_in_prefix = col("length") <= opening_steps
    paths = candidates.filter(fits_in_prefix).select(
        "category", col("opening").alias("path"), "sessions"
    )
    examples = candidates.filter(~fits_in_prefix).select("example.*", "sessions")
    if not examples.isEmpty():
        by_example = null_safe_join(fragments, examples, _NUMBERED_SESSION).groupBy(
            *examples.columns
        )
        paths = paths.union(
            by_example.agg(_path_text(col("steps")).alias("path")).select(
                *paths.columns
            )
        )
    ranked = top_n_per_group(paths, ["category"], [desc("sessions"), "path"], count)
    return ranked.select("category", "rank", "path", "sessions")


def frequent_sequences(
    events: DataFrame,
    min_support: float = 0.05,
    min_sessions: int = 20,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Mine each frequent ``pattern`` of event types at strictly increasing times, with its support in ``sessions``.

    Sessions are materialized once, and each pass extends the patterns by one event type. A pass shuffles only
    its counts and the sessions that span multiple rows. All patterns of a given length must fit in memory.
    """
    action_rows = materialize(_action_rows(events, gap))
    min_support_count = max(
        min_sessions,
        math.ceil(Fraction(str(min_support)) * action_rows.filter("part = 0").count()),
        1,
    )
    single_part = action_rows.filter("whole")
    multi_part = action_rows.filter("NOT whole")
    event_type = explode(array_distinct("kinds")).alias("kind")
    session_event_types = single_part.select("session", event_type).union(
        multi_part.select("session", event_type).distinct()
    )
    counts = session_event_types.select(
        array("kind").alias("pattern"), lit(1).cast("long").alias("sessions")
    )
    sorted_multi_part = multi_part.repartition("session").sortWithinPartitions(
        "session", "part"
    )

    levels = []
    while True:
        support_counts = counts.groupBy("pattern").agg(
            F.sum("sessions").alias("sessions")
        )
        levels.append(
            materialize(support_counts.filter(col("sessions") >= min_support_count))
        )
        candidates = _candidate_patterns(
            [tuple(pattern) for pattern, _ in levels[-1].collect()]
        )
        if not candidates:
            return reduce(DataFrame.union, levels)
        eligible_single_part = single_part.filter(size("kinds") > len(levels))
        sources = (
            df.select("part", "kinds", "later")
            for df in (eligible_single_part, sorted_multi_part)
        )
        partial_counts = (
            map_batches(df, count_supporters, levels[0].schema, patterns=candidates)
            for df in sources
        )
        counts = reduce(DataFrame.union, partial_counts)


def _action_rows(events: DataFrame, gap: int) -> DataFrame:
    """Return one row per session ``part``, with ordered event types (``kinds``) and time-increase flags (``later``).

    Most sessions fit in part 0 and are flagged ``whole``. Only multi-part sessions have a non-null ``session``.
    """
    times = col("actions")["event_time"]
    is_later = zip_with(
        times,
        array_prepend(times, None),
        lambda time, prev_time: ~time.eqNullSafe(prev_time),
    )
    array_columns = {
        "kinds": col("actions")["event_type"],
        "later": F.slice(is_later, 1, size("actions")),
    }
    slots = assign_session_seq(
        _slot_actions(events, gap).withColumns(array_columns).drop("actions"), gap=gap
    )
    running_count = F.sum(size("kinds")).over(
        Window.partitionBy(*_NUMBERED_SESSION).orderBy("session_start")
    )
    sorted_slots = sort_array(collect_list(struct("session_start", "kinds", "later")))
    parts = (
        slots.withColumn("part", floor((running_count - size("kinds")) / ROW_ACTIONS))
        .withColumn(
            "whole", F.max("part").over(Window.partitionBy(*_NUMBERED_SESSION)) == 0
        )
        .groupBy(*_NUMBERED_SESSION, "part", "whole")
        .agg(*(flatten(sorted_slots[name]).alias(name) for name in array_columns))
    )
    session = when(~col("whole"), struct(*_NUMBERED_SESSION)).alias("session")
    return parts.select(session, "part", "whole", *array_columns)


def _candidate_patterns(frequent_patterns: list[Pattern]) -> list[Pattern]:
    """Generate sorted candidates of length k + 1 whose length-k prefix and suffix are both frequent."""
    extensions_by_prefix = defaultdict(list)
    for pattern in frequent_patterns:
        extensions_by_prefix[pattern[:-1]].append(pattern[-1])
    return sorted(
        (*pattern, event_type)
        for pattern in frequent_patterns
        for event_type in extensions_by_prefix[pattern[1:]]
    )
