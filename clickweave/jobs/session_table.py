"""Maintain a session table incrementally without reprocessing earlier events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from clickweave.functions.times import day_of, seconds_interval, week_of
from clickweave.jobs.loads import compute_load_checksum, iter_loads_by_date
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import aggregate_time_slots, merge_spans
from clickweave.schema import GAP_SECONDS, SESSION_KEY
from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table

_SESSION_SCHEMA = (
    "category string, user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "events bigint, first_load date, last_load date, session_week date"
)


class SessionTable:
    """A table of sessions partitioned by start week, tracking the first and last load that contributed to each."""

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP_SECONDS):
        self.table = Table(spark, path, "session_week", schema=_SESSION_SCHEMA)
        self.gap = gap

    def read(self) -> DataFrame:
        """Return the sessions from all committed loads."""
        return self.table.read().drop("session_week")

    def add(self, events: DataFrame, load_date: str) -> None:
        """Merge a load unless already committed. Its events may extend or merge existing sessions.

        Each existing session is treated as a single interval, since merging needs its bounds but not its events.
        Only the week partitions the load can affect are read and rewritten. Reusing a committed load's date
        with different events raises an error.
        """
        checksum = compute_load_checksum(events.select(*SESSION_KEY, "event_time"))
        if self.table.has_taken(load_date, checksum):
            return
        events = timestamped_events(events)
        load_date_col = lit(load_date).cast("date")
        spans = (
            aggregate_time_slots(events, width=self.gap)
            .drop("slot")
            .withColumns({"first_load": load_date_col, "last_load": load_date_col})
        )
        affected_weeks = self._weeks_in_reach(events)
        load_aggs = [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        sessions = merge_spans(
            self.table.along_with(spans, affected_weeks),
            gap=self.gap,
            measures=load_aggs,
        ).drop("session_seq")
        sessions = materialize(
            sessions.withColumn("session_week", week_of("session_start"))
        )
        self.table.replace(
            sessions, load_date, affected_weeks, checksum, _day_ranges_by_week(sessions)
        )

    def _weeks_in_reach(self, events: DataFrame) -> list[str]:
        """Return the existing week partitions whose date range is within the session gap of any event."""
        if not self.table.exists():
            return []
        event_time = col("event_time")
        gap = seconds_interval(self.gap)
        event_ranges = (
            events.select(_day_number(event_time - gap), _day_number(event_time + gap))
            .distinct()
            .collect()
        )
        partition_ranges = self.table.facts().items()
        return [
            week
            for week, (first_day, last_day) in partition_ranges
            if any(low <= last_day and first_day <= high for low, high in event_ranges)
        ]


def _day_ranges_by_week(sessions: DataFrame) -> dict[str, list[int]]:
    """Map each week to its start date and latest session end date, both as days since the epoch."""
    week_stats = sessions.groupBy("session_week").agg(
        _day_number(F.max("session_end")).alias("last")
    )
    day_ranges = week_stats.select(
        col("session_week").cast("string"), unix_date("session_week"), "last"
    )
    return {week: day_range for week, *day_range in day_ranges.collect()}


def _day_number(time: Column) -> Column:
    return unix_date(day_of(time))


def build_session_table(
    deliveries: DataFrame, output: str, gap: int = GAP_SECONDS
) -> DataFrame:
    """Update and return the session table at ``output``, applying one load per arrival week not yet committed.

    Pass only complete weeks: each week is committed once, and replaying it with different events raises an error.
    """
    session_table = SessionTable(deliveries.sparkSession, output, gap)
    for week_start, events in iter_loads_by_date(
        deliveries.drop("product", "event_type"), week_of("received_at")
    ):
        session_table.add(events, week_start)
    return session_table.read()
