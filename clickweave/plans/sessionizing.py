"""Queries for event ordering and sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickweave.operators import breaks, events, sessions
from clickweave.plans import inputs
from clickweave.plans.shared_sql import (
    GAP_SESSIONS,
    GAP_BREAK_CONDITION,
    PACIFIC_TO_UTC,
    PRODUCT_SESSIONS,
    SESSIONS_TEMPLATE,
    TIMED_EVENTS,
)
from clickweave.schema import GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY

_RANKED_EVENTS = """
    SELECT category, product, user_id, event_time, event_type, session_start, session_end,
           dense_rank() OVER (ORDER BY session_end) AS session_id
    FROM enriched"""

_ALL_EVENTS = f"""{_RANKED_EVENTS}
    UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM click_events WHERE event_time IS NULL"""

_UNCUT_SESSIONS = SESSIONS_TEMPLATE.format(
    events="FROM click_events WHERE event_time IS NOT NULL", rule=GAP_BREAK_CONDITION
)


def sessionize_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events using a five-minute inactivity timeout."""
    return sessions.sessionize(inputs.events(spark, data_dir))


SESSIONIZE_GAP_SQL = f"WITH {GAP_SESSIONS} {_ALL_EVENTS}"


def sessionize_product_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, splitting on inactivity or when the user switches products."""
    return breaks.sessionize_on_change(inputs.events(spark, data_dir))


SESSIONIZE_PRODUCT_CHANGE_SQL = f"WITH {PRODUCT_SESSIONS} {_ALL_EVENTS}"


def sessionize_product_change_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, splitting on inactivity or a product change from the previous event in global order."""
    return breaks.sessionize_on_global_change(inputs.events(spark, data_dir))


_CHANGES_IN_LOG = f"""
    SELECT *, product <> lag(product) OVER log AS changed FROM ({TIMED_EVENTS})
    WINDOW log AS (ORDER BY event_time, category NULLS FIRST, user_id NULLS FIRST, product NULLS FIRST)"""

SESSIONIZE_PRODUCT_CHANGE_GLOBAL_SQL = f"""
    WITH {SESSIONS_TEMPLATE.format(events=_CHANGES_IN_LOG, rule="gap >= 300 OR changed")} {_ALL_EVENTS}"""


def sessionize_custom_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with an example custom break condition: inactivity or a login."""
    break_condition = (col("gap_seconds") >= GAP_SECONDS) | (
        col("event_type") == "login"
    )
    return breaks.sessionize_on_rule(inputs.events(spark, data_dir), break_condition)


SESSIONIZE_CUSTOM_BREAK_SQL = f"""
    WITH {SESSIONS_TEMPLATE.format(events=TIMED_EVENTS, rule="gap >= 300 OR event_type = 'login'")} {_ALL_EVENTS}"""


def sessionize_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions capped at 15 minutes so continuous activity cannot produce an unbounded session."""
    return breaks.bounded_sessions(inputs.events(spark, data_dir), max_seconds=900)


SESSIONIZE_MAX_LENGTH_SQL = f"""
    WITH RECURSIVE {GAP_SESSIONS},
    timeline AS (SELECT (category, user_id, session_seq) AS run, * FROM enriched),
    starts AS (
        SELECT run, min(event_time) AS opened FROM timeline GROUP BY run
        UNION ALL
        SELECT run, min(event_time) FROM starts JOIN timeline USING (run)
        WHERE event_time >= opened + INTERVAL 900 SECOND GROUP BY run)
    SELECT category, user_id, opened AS session_start, max(event_time) AS session_end, count(*) AS events
    FROM starts JOIN timeline USING (run)
    WHERE event_time >= opened AND event_time < opened + INTERVAL 900 SECOND GROUP BY ALL"""


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gap-based session with all its event timestamps, preserving sub-second precision."""
    return sessions.rollup_sessions(inputs.events(spark, data_dir))


SESSION_ROLLUP_SQL = f"""
    WITH {_UNCUT_SESSIONS}
    SELECT category, user_id, session_start, session_end, list(event_time ORDER BY event_time) AS times
    FROM enriched GROUP BY ALL"""


def session_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join timestamped events to their session's number, bounds and event count, preserving sub-second precision."""
    events_df = inputs.events(spark, data_dir)
    return sessions.attach_sessions(
        events_df, sessions.build_gap_sessions(events_df), how="inner"
    )


SESSION_ATTACH_SQL = f"""
    WITH {_UNCUT_SESSIONS}
    SELECT category, product, user_id, event_time, event_type, session_seq, session_start, session_end,
           count(*) OVER (PARTITION BY category, user_id, session_seq) AS events
    FROM enriched"""


def sessionize_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and add their session bounds, preserving sub-second precision."""
    return sessions.add_session_bounds(inputs.events(spark, data_dir).distinct())


SESSIONIZE_AGGREGATE_SQL = f"""
    WITH {_UNCUT_SESSIONS}
    SELECT DISTINCT category, product, user_id, event_time, event_type, session_start, session_end FROM enriched"""


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive session numbers, both globally and per user and category."""
    sessions_df = inputs.load_sessions(spark, data_dir).select(
        *SESSION_KEY, *SESSION_BOUNDS, "session_seq"
    )
    return sessions.with_unique_ids(sessions_df)


SESSION_IDS_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, user_id, session_start, session_end, session_seq,
           row_number() OVER (ORDER BY session_end, category NULLS FIRST, user_id NULLS FIRST) AS session_id
    FROM sessions"""


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's row number and the seconds since the previous event, per user and category."""
    return events.event_sequence(
        inputs.events(spark, data_dir), tiebreak=["product", "event_type"]
    )


EVENT_SEQUENCE_SQL = """
    SELECT * EXCLUDE (received_at), row_number() OVER w AS rnm,
           epoch(date_trunc('second', event_time) - date_trunc('second', lag(event_time) OVER w))::BIGINT AS gap_seconds
    FROM click_events
    WINDOW w AS (PARTITION BY category, user_id
                 ORDER BY event_time NULLS FIRST, product NULLS FIRST, event_type NULLS FIRST)"""


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a UTC timestamp and epoch seconds to each event, converted from Pacific local time."""
    return events.with_utc_time(inputs.events(spark, data_dir))


NORMALIZE_EVENT_TIME_SQL = f"""
    SELECT * EXCLUDE (received_at), date_trunc('second', {PACIFIC_TO_UTC}) AS utc_time,
           epoch(utc_time)::BIGINT AS epoch_seconds
    FROM click_events"""


def sql_over_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad hoc SQL query on sessionized events, counting sessions, events and users per category."""
    query = """
        SELECT category, count(DISTINCT struct(user_id, session_id)) AS sessions,
               count(*) AS events, count(DISTINCT user_id) AS users
        FROM session_events WHERE session_id IS NOT NULL GROUP BY category"""
    return sessions.query_sessions(inputs.events(spark, data_dir), query)


SQL_OVER_SESSIONS_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, count(*) AS sessions, sum(events)::BIGINT AS events, count(DISTINCT user_id) AS users
    FROM sessions GROUP BY ALL"""


def session_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 sessionized events, ordered by session ID."""
    return sessions.preview_sessions(inputs.events(spark, data_dir), count=30)


SESSION_PREVIEW_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT (row_number() OVER w)::INT AS row_pos, * FROM ({_RANKED_EVENTS})
    WINDOW w AS (ORDER BY session_id, category NULLS FIRST, user_id NULLS FIRST,
                          event_time, product NULLS FIRST, event_type NULLS FIRST)
    QUALIFY row_pos <= 30"""
