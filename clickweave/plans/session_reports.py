"""Queries for session metrics, user activity and clickstream data quality."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import events, metrics, quality, revisions, users
from clickweave.plans import inputs
from clickweave.plans.shared_sql import (
    DURATION_BUCKET,
    GAP_SESSIONS,
    GAP_BREAK_CONDITION,
    SESSIONS_TEMPLATE,
    TIMED_EVENTS,
)


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event-weighted and unweighted mean session duration per category."""
    return metrics.average_duration(inputs.load_sessions(spark, data_dir))


AVG_SESSION_DURATION_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, (200 * sum(duration * events) + sum(events)) // (2 * sum(events)) / 100 AS average_time,
           (200 * sum(duration) + count(*)) // (2 * count(*)) / 100 AS session_average
    FROM sessions GROUP BY ALL"""


def median_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median session duration per category, over distinct durations and over all sessions."""
    return metrics.median_duration(inputs.load_sessions(spark, data_dir))


MEDIAN_SESSION_DURATION_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, median(DISTINCT duration) AS median, median(duration) AS session_median
    FROM sessions GROUP BY ALL"""


def session_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and users per category and duration bucket (under 1, 1-5 and over 5 minutes)."""
    return metrics.duration_bands(inputs.load_sessions(spark, data_dir))


SESSION_DURATION_BUCKETS_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, {DURATION_BUCKET} AS band, count(user_id) AS sessions, count(DISTINCT user_id) AS users
    FROM sessions GROUP BY ALL"""


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session metrics per category, with category subtotals and a grand total."""
    return metrics.daily_report(inputs.load_sessions(spark, data_dir))


DAILY_SESSION_REPORT_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT ['day', 'category', 'total'][1 + grouping(category) + grouping(day)] AS level, category, day,
           count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (events = 1) AS bounces,
           sum(duration)::BIGINT AS seconds, list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90
    FROM (SELECT *, session_start::DATE AS day FROM sessions)
    GROUP BY ROLLUP (category, day) HAVING count(*) > 0"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations across five candidate inactivity timeouts."""
    return metrics.gap_sensitivity(
        events.timestamped_events(inputs.events(spark, data_dir))
    )


SESSION_GAP_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""(WITH {SESSIONS_TEMPLATE.format(events=TIMED_EVENTS, rule=f"gap >= {gap}")}
    SELECT category, {gap} AS gap_seconds, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces,
           sum(duration)::BIGINT AS seconds, max(duration) AS longest
    FROM sessions GROUP BY category)""" for gap in metrics.CANDIDATE_GAPS
)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak session concurrency and the time it was reached, per category and day."""
    return metrics.peak_concurrency(inputs.load_sessions(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
    WITH {GAP_SESSIONS},
    ticks AS (SELECT *, unnest(generate_series(session_start, session_end, INTERVAL 1 SECOND)) AS tick FROM sessions),
    crowds AS (
        SELECT category, tick, count(*) AS crowd, count(*) FILTER (tick IN (session_start, tick::DATE)) AS arrivals
        FROM ticks GROUP BY ALL)
    SELECT category, tick::DATE AS day, sum(arrivals)::BIGINT AS open_sessions, max(crowd) AS peak,
           first(tick ORDER BY crowd DESC, tick) AS peak_time
    FROM crowds GROUP BY ALL"""


def robot_filtered_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean session duration per category with and without bot traffic."""
    return metrics.robot_impact(inputs.load_sessions(spark, data_dir))


ROBOT_FILTERED_DURATIONS_SQL = f"""
    WITH {GAP_SESSIONS},
    robots AS (SELECT DISTINCT user_id, true AS robot FROM sessions WHERE events >= 50 AND duration < 10 * events)
    SELECT category, count(*) AS sessions, count(robot) AS robot_sessions,
           sum(duration * events) / sum(events) AS average_time,
           sum(duration * events) FILTER (robot IS NULL) / sum(events) FILTER (robot IS NULL) AS human_average_time
    FROM sessions LEFT JOIN robots USING (user_id) GROUP BY ALL"""


def click_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate deliveries, late events and future timestamps per arrival date."""
    return quality.build_quality_report(inputs.read_deliveries(spark, data_dir))


CLICK_QUALITY_REPORT_SQL = """
    SELECT received_at::DATE AS day, count(*) AS deliveries,
           count(*) FILTER (coalesce(category, '') = '' OR coalesce(user_id, '') = '') AS missing_key,
           count(*) FILTER (event_time IS NULL) AS missing_time,
           count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late,
           count(*) FILTER (event_time > received_at) AS ahead, count(*) FILTER (nth > 1) AS repeats
    FROM (SELECT *, row_number() OVER w AS nth FROM click_events
          WINDOW w AS (PARTITION BY category, product, user_id, event_time, event_type ORDER BY received_at))
    GROUP BY ALL"""


def arrival_tolerance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a stream would drop, and the sessions affected, under five candidate delay tolerances."""
    return quality.build_tolerance_report(inputs.read_deliveries(spark, data_dir))


ARRIVAL_TOLERANCE_REPORT_SQL = f"""
    WITH {GAP_SESSIONS},
    trials AS (
        SELECT *, abs(epoch(received_at - exact_time)) > tolerance_seconds AS rejected
        FROM (SELECT *, unnest({list(quality.CANDIDATE_TOLERANCES)}) AS tolerance_seconds FROM enriched))
    SELECT category, tolerance_seconds, count(*) AS events, count(*) FILTER (rejected) AS rejected_events,
           count(DISTINCT (user_id, session_seq)) AS sessions,
           count(DISTINCT (user_id, session_seq)) FILTER (rejected) AS affected_sessions
    FROM trials GROUP BY ALL"""


def late_event_session_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inserts, updates and deletes to published sessions caused by events arriving over an hour late."""
    return revisions.compute_late_event_delta(inputs.read_deliveries(spark, data_dir))


_PUNCTUAL_EVENTS = (
    f"{TIMED_EVENTS} AND received_at <= click_events.event_time + INTERVAL 1 HOUR"
)

LATE_EVENT_SESSION_DELTA_SQL = f"""
    SELECT coalesce(o.category, n.category) AS category, coalesce(o.user_id, n.user_id) AS user_id,
           coalesce(o.session_start, n.session_start) AS session_start,
           CASE WHEN o.events IS NULL THEN 'inserted' WHEN n.events IS NULL THEN 'deleted' ELSE 'updated' END AS status,
           o.session_end AS old_end, n.session_end AS new_end, o.events AS old_events, n.events AS new_events
    FROM (WITH {SESSIONS_TEMPLATE.format(events=_PUNCTUAL_EVENTS, rule=GAP_BREAK_CONDITION)} FROM sessions) o
    FULL JOIN (WITH {GAP_SESSIONS} FROM sessions) n ON o.session_start = n.session_start
        AND o.category IS NOT DISTINCT FROM n.category AND o.user_id IS NOT DISTINCT FROM n.user_id
    WHERE o.events IS DISTINCT FROM n.events OR o.session_end <> n.session_end"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cross-category visits with the number of category sessions per visit."""
    return users.build_visits(inputs.load_sessions(spark, data_dir))


_VISITS = f"""{GAP_SESSIONS},
    rests AS (
        SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS rest
        FROM enriched WHERE user_id IS NOT NULL),
    visits AS (
        SELECT *, count(*) FILTER (rest >= 300) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM rests)"""

USER_VISITS_SQL = f"""
    WITH {_VISITS}
    SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
           count(DISTINCT [category]) AS categories, count(DISTINCT (category, session_seq)) AS sessions
    FROM visits GROUP BY user_id, visit"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category-to-category transitions within visits."""
    return users.count_category_transitions(inputs.events(spark, data_dir))


CATEGORY_TRANSITIONS_SQL = """
    WITH touches AS (
        SELECT DISTINCT user_id, date_trunc('second', event_time) AS at_time, category FROM click_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    moves AS (
        SELECT user_id, lag(category) OVER w AS from_category, category AS to_category FROM touches
        WINDOW w AS (PARTITION BY user_id ORDER BY at_time, category NULLS FIRST)
        QUALIFY at_time < lag(at_time) OVER w + INTERVAL 300 SECOND AND from_category IS DISTINCT FROM to_category)
    SELECT from_category, to_category, count(*) AS moves, count(DISTINCT user_id) AS users FROM moves GROUP BY ALL"""


def latest_session_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each user with session totals and their latest session."""
    return users.build_user_profiles(inputs.load_sessions(spark, data_dir))


LATEST_SESSION_PER_USER_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT user_id, count(*) OVER w AS sessions, (sum(duration) OVER w)::BIGINT AS seconds,
           count(DISTINCT session_start::DATE) OVER w AS active_days,
           category AS last_category, session_start AS last_start, session_end AS last_end
    FROM sessions WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (w ORDER BY session_end DESC, session_start DESC, category NULLS FIRST) = 1"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a user's first session in a category."""
    return users.compute_weekly_retention(inputs.load_sessions(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH {GAP_SESSIONS},
    weeks AS (
        SELECT *, date_trunc('week', session_start)::DATE AS week,
               date_trunc('week', min(session_start) OVER (PARTITION BY category, user_id))::DATE AS cohort_week
        FROM sessions WHERE user_id IS NOT NULL),
    active AS (
        SELECT category, cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(DISTINCT user_id) AS users
        FROM weeks GROUP BY ALL)
    SELECT *, users / first(users) OVER (PARTITION BY category, cohort_week ORDER BY week_offset) AS share
    FROM active"""
