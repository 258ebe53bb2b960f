"""Batch jobs exposed as named queries: each reads a data directory's tables and writes outputs to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.jobs import click_sessions, score_files, score_tables
from clickweave.jobs.click_cleanup import TEXT_COLUMNS, clean_clicks
from clickweave.jobs.click_ingest import ingest_clicks
from clickweave.jobs.csv_profile import profile_sources
from clickweave.jobs.session_analysis import analyse_sessions
from clickweave.jobs.session_export import export_sessions
from clickweave.jobs.session_table import build_session_table
from clickweave.plans import inputs
from clickweave.plans.shared_sql import (
    CLICK_RECORDS,
    COMPARED_SNAPSHOTS,
    LATEST_VALID_CHANGES,
    GAP_SESSIONS,
    GAP_BREAK_CONDITION,
    GAP_OR_PRODUCT_BREAK_CONDITION,
    PACIFIC_TO_UTC,
    PAIRED_DELTA_TEMPLATE,
    SCORE_RECORDS,
    SESSIONS_TEMPLATE,
    TOP_TEN_PRODUCTS,
    UNIQUE_RECORDS_TEMPLATE,
)
from clickweave.schema import SCORE_KEY
from clickweave.sources.scratch import scratch_path
from clickweave.sources.warehouse import read_table, table_path

_TIMED_RECORDS = f"FROM ({CLICK_RECORDS}) WHERE NOT skipped AND event_time IS NOT NULL"


def session_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on CSV clicks: mean and median duration, duration buckets and top ten products per category."""
    return analyse_sessions(
        spark,
        table_path(data_dir, "click_lines"),
        scratch_path(spark, "session-analysis"),
    )


_UTC_RECORDS = f"SELECT * REPLACE (date_trunc('second', {PACIFIC_TO_UTC}) AS event_time) {_TIMED_RECORDS}"

SESSION_ANALYSIS_JOB_SQL = f"""
    WITH ranking AS (WITH {SESSIONS_TEMPLATE.format(events=_UTC_RECORDS, rule=GAP_OR_PRODUCT_BREAK_CONDITION)} {TOP_TEN_PRODUCTS}),
    {SESSIONS_TEMPLATE.format(events=_UTC_RECORDS, rule=GAP_BREAK_CONDITION)}
    SELECT category, (200 * sum(duration * events) + sum(events)) // (2 * sum(events)) / 100 AS average_time,
           median(DISTINCT duration) AS median, count(user_id) FILTER (duration < 60) AS short_sessions,
           count(user_id) FILTER (duration BETWEEN 60 AND 300) AS medium_sessions,
           count(user_id) FILTER (duration > 300) AS long_sessions,
           (SELECT list(product ORDER BY rank) FROM ranking r
            WHERE r.category IS NOT DISTINCT FROM sessions.category) AS top_products
    FROM sessions GROUP BY category"""


def event_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV clicks as strings and number the events in time order per user and category."""
    return click_sessions.number_events(spark, table_path(data_dir, "click_lines"))


EVENT_SEQUENCE_JOB_SQL = f"""
    SELECT category, product, user_id, time_text AS event_time, event_type,
           row_number() OVER (PARTITION BY category, user_id ORDER BY time_text NULLS FIRST, file_id, line_no) AS rnm
    FROM ({CLICK_RECORDS}) WHERE NOT skipped"""


def typed_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV clicks with the event schema and add each event's session start, end and ID."""
    return click_sessions.sessionize_records(spark, table_path(data_dir, "click_lines"))


TYPED_SESSION_JOB_SQL = f"""
    WITH {SESSIONS_TEMPLATE.format(events=_TIMED_RECORDS, rule=GAP_BREAK_CONDITION)}
    SELECT category, user_id, event_time, session_start, session_end,
           dense_rank() OVER (ORDER BY session_end, category NULLS FIRST, user_id NULLS FIRST) - 1 AS session_id,
           if(category IS NULL OR user_id IS NULL, NULL, product) AS product,
           if(category IS NULL OR user_id IS NULL, NULL, event_type) AS event_type
    FROM enriched"""


def aggregate_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sessionize unsorted CSV clicks, assigning consecutive session IDs from zero."""
    return click_sessions.sessionize_distinct(
        spark, table_path(data_dir, "click_lines")
    )


AGGREGATE_SESSION_JOB_SQL = f"""
    SELECT DISTINCT category, user_id, event_time, session_id, session_start, session_end, product, event_type
    FROM ({TYPED_SESSION_JOB_SQL})"""


def most_recent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each user's latest CSV score record in two columns: one for all ties, one for exactly one row."""
    return score_files.mark_most_recent(
        spark, table_path(data_dir, "score_lines"), side="old"
    )


MOST_RECENT_JOB_SQL = f"""
    SELECT user_id, score_date, score,
           if(score_date = max(score_date) OVER w, 'most_recent', '') AS status_all,
           if(score_date IS NOT NULL AND row_number() OVER w = 1, 'most_recent', '') AS status_single
    FROM ({SCORE_RECORDS}) WHERE side = 'old'
    WINDOW w AS (PARTITION BY user_id ORDER BY score_date DESC NULLS LAST, file_id DESC, line_no DESC)"""


def snapshot_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two CSV score snapshots and return the inserted, updated and deleted records."""
    snapshots_path = table_path(data_dir, "score_lines")
    return score_files.compare_snapshots(
        spark, old=snapshots_path, new=snapshots_path, keys=SCORE_KEY
    )


SNAPSHOT_DELTA_JOB_SQL = f"""
    WITH records AS ({SCORE_RECORDS})
    {PAIRED_DELTA_TEMPLATE.format(old="(FROM records WHERE side = 'old')", new="(FROM records WHERE side = 'new')")}"""


def click_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV clicks, load valid records into a table partitioned by day and quarantine the rest."""
    return ingest_clicks(
        spark, table_path(data_dir, "click_lines"), scratch_path(spark, "click-ingest")
    )


CLICK_INGEST_JOB_SQL = f"""
    WITH records AS (FROM ({CLICK_RECORDS}) WHERE NOT skipped)
    SELECT file_id, line_no, outcome, category, product, user_id, event_time, event_type
    FROM records WHERE outcome = 'loaded'
    UNION ALL BY NAME SELECT file_id, line_no, outcome FROM records WHERE outcome <> 'loaded'"""


def score_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV score snapshots, keeping one record per user and date and quarantining the other lines."""
    return score_files.ingest_scores(
        spark, table_path(data_dir, "score_lines"), scratch_path(spark, "score-ingest")
    )


SCORE_INGEST_JOB_SQL = f"""
    WITH records AS (
        SELECT *, CASE WHEN len(fields) <> 3 THEN 'field_count'
                       WHEN user_id IS NULL OR score_date IS NULL THEN 'bad_key'
                       WHEN score IS NULL AND fields[3] IS NOT NULL THEN 'bad_score' END AS fault
        FROM ({SCORE_RECORDS}))
    SELECT file_id, line_no, side, if(row_number() OVER w = 1, 'loaded', 'superseded') AS outcome,
           user_id, score_date, score
    FROM records WHERE fault IS NULL
    WINDOW w AS (PARTITION BY side, user_id, score_date ORDER BY file_id DESC, line_no DESC)
    UNION ALL BY NAME SELECT file_id, line_no, side, fault AS outcome FROM records WHERE fault IS NOT NULL"""


def session_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export session-enriched events as CSV partitioned by session start day, then read them back."""
    return export_sessions(
        inputs.events(spark, data_dir), scratch_path(spark, "session-export")
    )


SESSION_EXPORT_JOB_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT session_start::DATE AS session_day, nullif(category, '') AS category, nullif(product, '') AS product,
           nullif(user_id, '') AS user_id, event_time, nullif(event_type, '') AS event_type, session_start, session_end
    FROM enriched"""


def session_table_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table in weekly incremental loads, where late events extend and merge stored sessions."""
    return build_session_table(
        inputs.read_deliveries(spark, data_dir), scratch_path(spark, "session-table")
    )


SESSION_TABLE_INCREMENTAL_JOB_SQL = f"""
    WITH {GAP_SESSIONS}
    SELECT category, user_id, session_start, session_end, count(*) AS events,
           date_trunc('week', min(received_at))::DATE AS first_load,
           date_trunc('week', max(received_at))::DATE AS last_load
    FROM enriched GROUP BY ALL"""


def snapshot_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stored score table to a new snapshot by merging only the delta, with soft deletes."""
    old, new = (
        read_table(spark, data_dir, name) for name in ("scores_old", "scores_new")
    )
    return score_tables.sync_snapshot(old, new, scratch_path(spark, "snapshot-sync"))


SNAPSHOT_SYNC_JOB_SQL = f"""
    SELECT user_id, score_date, if(status = 'deleted', old_score, new_score) AS score, status AS last_action
    FROM ({COMPARED_SNAPSHOTS})"""


def score_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a score change feed into the stored snapshot in daily loads, handling out-of-order changes."""
    snapshot, changes = (
        read_table(spark, data_dir, name) for name in ("scores_new", "score_changes")
    )
    return score_tables.merge_changes(
        snapshot, changes, scratch_path(spark, "score-merge")
    )


SCORE_MERGE_JOB_SQL = f"""
    SELECT user_id, score_date, if(change_no IS NULL, s.score, c.score) AS score, change_no AS last_change_no
    FROM ({UNIQUE_RECORDS_TEMPLATE.format(snapshot="scores_new")}) s
    FULL JOIN ({LATEST_VALID_CHANGES}) c USING (user_id, score_date)
    WHERE status IS DISTINCT FROM 'deleted'"""


def csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the click and score CSV files, using each file's own header."""
    sources = {
        "clicks": table_path(data_dir, "click_lines"),
        "scores": table_path(data_dir, "score_lines"),
    }
    return profile_sources(spark, sources, scratch_path(spark, "csv-profile"))


def click_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, padding and Unicode variants in the click log to a canonical spelling."""
    return clean_clicks(
        inputs.read_deliveries(spark, data_dir), scratch_path(spark, "click-cleanup")
    )


_TIDY = ", ".join(
    f"nullif(trim(nfc_normalize({name}), ' '), '') AS tidy_{name}"
    for name in TEXT_COLUMNS
)
_USES = ", ".join(
    f"count(*) OVER (PARTITION BY tidy_{name}) AS uses_{name}" for name in TEXT_COLUMNS
)
_STANDARD = ", ".join(
    f"first(tidy_{name}) OVER (PARTITION BY lower(tidy_{name}) ORDER BY uses_{name} DESC, tidy_{name}) AS {name}"
    for name in TEXT_COLUMNS
)

CLICK_CLEANUP_JOB_SQL = f"""
    WITH tidied AS (SELECT *, [category, product, user_id, event_type] AS given, {_TIDY} FROM click_events),
    counted AS (SELECT *, {_USES} FROM tidied),
    cleaned AS (SELECT event_time, received_at, given, {_STANDARD} FROM counted)
    SELECT category, product, user_id, event_time, event_type, received_at,
           given IS DISTINCT FROM [category, product, user_id, event_type] AS changed
    FROM cleaned"""
