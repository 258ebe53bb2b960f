"""Changes to previously published sessions caused by late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from clickweave.operators.events import LATE_SECONDS, is_late, timestamped_events
from clickweave.operators.sessions import aggregate_time_slots, merge_spans
from clickweave.operators.snapshots import compute_delta_from_union
from clickweave.schema import GAP_SECONDS, SESSION, SESSION_KEY


def compute_late_event_delta(
    deliveries: DataFrame, late_seconds: int = LATE_SECONDS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute the delta between sessions built from on-time events and sessions built from all events.

    Sessions are matched on key and start time, so a changed start produces a delete and an insert. Events
    are read once: on-time slots feed both snapshots, while late slots feed only the new one.
    """
    slots = aggregate_time_slots(
        timestamped_events(deliveries.withColumn("late", is_late(late_seconds))),
        [*SESSION_KEY, "late"],
        gap,
    )
    snapshot_flags = when(col("late"), lit([True])).otherwise(lit([False, True]))
    snapshot_slots = slots.repartition(*SESSION_KEY).withColumn(
        "is_new", explode(snapshot_flags)
    )
    sessions = merge_spans(
        snapshot_slots, [*SESSION_KEY, "is_new"], gap
    ).withColumnRenamed("session_end", "end")
    delta = compute_delta_from_union(sessions, SESSION, ["end", "events"])
    return delta.select(
        *SESSION, "status", "old_end", "new_end", "old_events", "new_events"
    )
