"""Sessionize the clickstream. A session is emitted once no event within the watermark can change it.

Jobs that need only session bounds use Spark's session windows. Jobs that need the events themselves
buffer them in a table, because a single bot session can be too large for one state store row.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    session_window,
    when,
)

from clickweave.functions.durations import duration_band
from clickweave.functions.times import day_of, seconds_interval, timestamp_ntz_literal
from clickweave.operators.breaks import change_sessions
from clickweave.operators.events import truncate_to_seconds, timestamped_events
from clickweave.operators.products import (
    PRODUCT_KEY,
    aggregate_time_by_product,
    top_products,
)
from clickweave.operators.sessions import (
    aggregate_time_slots,
    attach_sessions,
    merge_spans,
)
from clickweave.schema import (
    EVENT_FIELDS,
    GAP_SECONDS,
    SESSION,
    SESSION_BOUNDS,
    SESSION_KEY,
    to_ddl,
)
from clickweave.sources.scratch import materialize
from clickweave.sources.table import MergedTable, Table
from clickweave.streaming.clicks import (
    filter_accepted_events,
    get_batch_watermark,
    observe_arrivals,
    build_rejected_writer,
    apply_watermark,
)
from clickweave.streaming.runner import (
    run_streams,
    build_stateful_load_writer,
    build_file_writer,
    build_load_writer,
)

_DURATION_BUCKETS_SCHEMA = "day date, category string, band string, sessions bigint"
_ENRICHED_SCHEMA = (
    f"{to_ddl(EVENT_FIELDS)}, session_start timestamp_ntz, session_end timestamp_ntz"
)
_TOTALS_SCHEMA = "category string, product string, seconds bigint"
_RANKING_SCHEMA = "category string, rank int, product string, seconds bigint"


def emit_closed_sessions(deliveries: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return a stream with one row per inactivity-based session, emitted once the watermark has passed it."""
    # Spark merges adjacent session windows, but exactly ``gap`` seconds of inactivity must end a session.
    window = session_window("clock", f"{gap * 1000 - 1} milliseconds")
    sessions = apply_watermark(deliveries).groupBy(*SESSION_KEY, window)
    bounds = F.min("event_time").alias("session_start"), F.max("event_time").alias(
        "session_end"
    )
    closed_sessions = sessions.agg(*bounds, F.count("*").alias("events")).drop(
        "session_window"
    )
    return truncate_to_seconds(
        truncate_to_seconds(closed_sessions, "session_start"), "session_end"
    )


def emit_sessions(
    deliveries: DataFrame,
    output: str,
    gap: int = GAP_SECONDS,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each closed session to the ``sessions`` directory and return its contents."""
    spark = deliveries.sparkSession
    sessions = emit_closed_sessions(deliveries, gap)
    writers = {
        "sessions": build_file_writer(sessions, f"{output}/sessions"),
        "rejected": build_rejected_writer(deliveries, output),
    }
    run_streams(spark, output, writers, every, state_partitions)
    return spark.read.schema(sessions.schema).parquet(f"{output}/sessions")


def _sum_last_column(rows: DataFrame) -> DataFrame:
    """Sum the last column, grouping by all other columns."""
    *keys, measure = rows.columns
    return rows.groupBy(*keys).agg(F.sum(measure).alias(measure))


def count_bands(
    deliveries: DataFrame,
    output: str,
    gap: int = GAP_SECONDS,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain and return the ``bands`` table: known users' closed session counts by day, category and duration."""
    spark = deliveries.sparkSession
    bands = MergedTable(
        spark, f"{output}/bands", _DURATION_BUCKETS_SCHEMA, _sum_last_column
    )

    def upsert_batch(sessions: DataFrame, load_id: str) -> None:
        grouped = sessions.groupBy(
            day_of("session_start").alias("day"),
            "category",
            duration_band().alias("band"),
        )
        bands.upsert(grouped.agg(F.count("user_id").alias("sessions")), load_id)

    writers = {
        "bands": build_stateful_load_writer(
            emit_closed_sessions(deliveries, gap), bands, upsert_batch
        )
    }
    run_streams(spark, output, writers, every, state_partitions)
    return bands.read()


def _horizon(
    batch: DataFrame, gap: int, arrival_metrics: Observation | None = None
) -> Column:
    """Return the cutoff for closing sessions: the last second that is a full ``gap`` before any future event."""
    return get_batch_watermark(batch, arrival_metrics) - seconds_interval(gap)


def _session_state(cutoff: Column) -> Column:
    return when(col("session_end") <= cutoff, "final").otherwise("open")


def _collect_time_literal(rows: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal, so that filters on it can be pushed down to the scan."""
    return timestamp_ntz_literal(rows.agg(agg_expr.cast("string")).first()[0])


def _join_open_sessions(events: DataFrame, open_sessions: DataFrame) -> DataFrame:
    """Inner join events to open session bounds, first filtering out events before the oldest open session."""
    spans = materialize(open_sessions.select(*SESSION_KEY, *SESSION_BOUNDS).distinct())
    recent_events = events.filter(
        col("event_time") >= _collect_time_literal(spans, F.min("session_start"))
    )
    return attach_sessions(recent_events, spans, how="inner")


def enrich_events(
    deliveries: DataFrame, output: str, gap: int = GAP_SECONDS, every: str | None = None
) -> DataFrame:
    """Append each accepted event with its final session bounds to the ``events`` table, and return the table.

    An event whose session is still open at the end of its batch is written once to the ``pending`` buffer; each
    batch rewrites only the session bounds in ``open``. A daily ``pending`` partition is dropped once no open
    session started on or before that day.
    """
    spark = deliveries.sparkSession
    events = Table(spark, f"{output}/events", schema=_ENRICHED_SCHEMA)
    pending = Table(spark, f"{output}/pending", "day")
    open_sessions = Table(spark, f"{output}/open")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_events = timestamped_events(filter_accepted_events(batch))
        spans = open_sessions.along_with(
            aggregate_time_slots(new_events, width=gap).drop("slot")
        )
        sessions = materialize(
            merge_spans(spans, gap=gap).withColumn(
                "state", _session_state(_horizon(batch, gap))
            )
        )
        closed_sessions = sessions.filter("state = 'final'").select(
            *SESSION_KEY, *SESSION_BOUNDS
        )
        days = closed_sessions.select(
            explode(sequence(*map(day_of, SESSION_BOUNDS)))
        ).distinct()
        candidate_events = pending.along_with(
            new_events, [day for (day,) in days.collect()]
        )
        events.append(
            attach_sessions(candidate_events, closed_sessions, how="inner"), load_id
        )
        # This commit order ensures that a replayed batch emits no duplicates and closes the same sessions.
        open_events = _join_open_sessions(
            new_events, sessions.filter("state = 'open'")
        ).drop(*SESSION_BOUNDS)
        pending.append(open_events.withColumn("day", day_of("event_time")), load_id)
        open_sessions.replace(sessions.filter("state = 'open'"), load_id)
        min_open_day = (
            open_sessions.read().agg(F.min(day_of("session_start"))).first()[0]
        )
        pending.drop(
            day
            for day in pending.partitions()
            if min_open_day is None or day < str(min_open_day)
        )

    run_streams(
        spark, output, {"events": build_load_writer(deliveries, process_batch)}, every
    )
    return events.read()


def _to_state_rows(batch: DataFrame) -> DataFrame:
    """Return the accepted events in the output schema of :func:`_compact_session_state`."""
    return (
        timestamped_events(filter_accepted_events(batch))
        .drop("event_type")
        .withColumn("began", lit(None).cast("timestamp_ntz"))
    )


def _compact_session_state(
    events: DataFrame, open_sessions: DataFrame, cutoff: Column
) -> DataFrame:
    """Compact each open session to its events after ``cutoff`` plus one row per product for earlier events.

    A compacted row stores the session start in ``began`` and takes the timestamp of the session's first remaining
    event. That timestamp is less than one gap after the cutoff, so no future event can precede it.
    """
    open_events = _join_open_sessions(events, open_sessions)
    event_time = col("event_time")
    recent_time = when(col("began").isNull() & (event_time > cutoff), event_time).alias(
        "event_time"
    )
    first_remaining_time = F.min(event_time).over(Window.partitionBy(*SESSION))
    state_columns = {
        "event_time": coalesce(event_time, first_remaining_time),
        "began": when(event_time.isNull(), col("session_start")),
    }
    return (
        open_events.select(*SESSION, "product", recent_time)
        .distinct()
        .withColumns(state_columns)
        .drop("session_start")
    )


def _resume_sessions(
    new_events: DataFrame, state_rows: DataFrame, gap: int
) -> DataFrame:
    """Build product sessions from ``new_events`` and the ``state_rows`` produced by :func:`_compact_session_state`.

    Only the few sessions that start at or before the last compacted row are reshuffled to merge with compacted rows.
    """
    bounds = (col("event_time").alias(bound) for bound in SESSION_BOUNDS)
    compacted = state_rows.filter("began IS NOT NULL").select(
        *SESSION_KEY, *bounds, "product", "began"
    )
    last_compacted_time = _collect_time_literal(compacted, F.max("session_start"))
    is_new = last_compacted_time.isNull() | (col("session_start") > last_compacted_time)
    events = new_events.union(state_rows.filter("began IS NULL"))
    # Parquet page skipping works on a stored boolean column, but not on a timestamp_ntz column.
    sessions = materialize(
        change_sessions(events, gap=gap).withColumn("is_new", is_new)
    )
    window = Window.partitionBy(*SESSION)
    start = coalesce(F.min("began").over(window), "session_start").alias(
        "session_start"
    )
    end = F.max("session_end").over(window).alias("session_end")
    merge_candidates = sessions.filter("is_new = false").unionByName(
        compacted, allowMissingColumns=True
    )
    resumed = materialize(
        merge_candidates.select(*SESSION_KEY, start, end, "product").distinct()
    )
    return sessions.filter("is_new").drop("is_new").union(resumed)


def rank_products(
    deliveries: DataFrame,
    output: str,
    count: int = 10,
    gap: int = GAP_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the ``ranking`` table of each category's top products by time spent.

    The supporting tables are ``sessions`` (product sessions), ``totals`` (time spent in closed sessions) and
    ``pending`` (events of open sessions). However long a session lasts, individual events are retained only
    while a late event could still split them into separate sessions.
    """
    spark = deliveries.sparkSession
    sessions = Table(spark, f"{output}/sessions", "state")
    totals = MergedTable(spark, f"{output}/totals", _TOTALS_SCHEMA, _sum_last_column)
    pending = Table(spark, f"{output}/pending")
    ranking = Table(spark, f"{output}/ranking", schema=_RANKING_SCHEMA)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        observed_batch, arrival_metrics = observe_arrivals(batch)
        new_events = _to_state_rows(batch)
        state_rows = pending.along_with(new_events.limit(0))
        resumed = _resume_sessions(_to_state_rows(observed_batch), state_rows, gap)
        # Building the sessions has evaluated the batch, so the observed metrics are now available.
        cutoff = _horizon(batch, gap, arrival_metrics)
        batch_sessions = resumed.withColumn("state", _session_state(cutoff))
        sessions.replace(batch_sessions, load_id, ["open"])
        totals.upsert(
            aggregate_time_by_product(batch_sessions.filter("state = 'final'")).select(
                *PRODUCT_KEY, "seconds"
            ),
            load_id,
        )
        ranking.replace(top_products(totals.read(), count), load_id)
        # Commit the pending events last so that a replayed batch rebuilds the same sessions.
        pending.replace(
            _compact_session_state(
                state_rows.union(new_events), sessions.read(["open"]), cutoff
            ),
            load_id,
        )

    run_streams(
        spark, output, {"ranking": build_load_writer(deliveries, process_batch)}, every
    )
    return ranking.read()
