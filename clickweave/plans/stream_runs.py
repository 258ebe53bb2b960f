"""Streaming jobs exposed as queries: each replays a stored table in arrival order and returns the final result."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.shared_sql import (
    DURATION_BUCKET,
    LATEST_VALID_CHANGES,
    EXPORT_GRID,
    GAP_BREAK_CONDITION,
    GAP_OR_PRODUCT_BREAK_CONDITION,
    SESSIONS_TEMPLATE,
    TIMED_EVENTS,
    TOP_TEN_PRODUCTS,
)
from clickweave.sources.scratch import scratch_path
from clickweave.sources.warehouse import read_table
from clickweave.streaming import clicks, conversions, exports, scores, sessions
from clickweave.streaming.inbox import replay

# State is only evicted between batches, so a whole batch must fit in executor memory, and each partition in one task.
STATE_BATCH_ROWS = 5_000_000
STATE_TASK_ROWS = 250_000

_BATCHES = 3

_IS_ACCEPTED = "click_events.event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR"
_ACCEPTED_EVENTS = f"{TIMED_EVENTS} AND {_IS_ACCEPTED}"
_ACCEPTED_SESSIONS = SESSIONS_TEMPLATE.format(
    events=_ACCEPTED_EVENTS, rule=GAP_BREAK_CONDITION
)


def _replay_clicks(
    spark: SparkSession, data_dir: str, batches: int = _BATCHES
) -> DataFrame:
    return replay(
        read_table(spark, data_dir, "click_events"),
        scratch_path(spark, "click-inbox"),
        batches,
        close=True,
    )


def _run_stateful_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``job``, scaling the batch count to the table size and the state partitions to the batch size and cores."""
    row_count = read_table(spark, data_dir, "click_events").count()
    batches = max(_BATCHES, math.ceil(row_count / STATE_BATCH_ROWS))
    partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / batches / STATE_TASK_ROWS),
    )
    return job(
        _replay_clicks(spark, data_dir, batches),
        scratch_path(spark, job.__name__),
        state_partitions=partitions,
    )


def _replay_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        read_table(spark, data_dir, "score_changes"),
        scratch_path(spark, "change-inbox"),
    )


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream, emitting each event once."""
    return _run_stateful_job(clicks.deduplicate, spark, data_dir)


STREAM_CLICK_DEDUP_SQL = (
    f"SELECT DISTINCT * EXCLUDE (received_at) FROM click_events WHERE {_IS_ACCEPTED}"
)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per category and minute over a five-minute sliding window."""
    return clicks.active_users(
        _replay_clicks(spark, data_dir), scratch_path(spark, "active-users")
    )


STREAM_ACTIVE_USERS_SQL = f"""
    SELECT category, date_trunc('minute', event_time) + to_minutes(ahead) AS as_of,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM ({_ACCEPTED_EVENTS}))
    WHERE user_id IS NOT NULL GROUP BY ALL"""


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream by inactivity gap, emitting each session once it is final."""
    return _run_stateful_job(sessions.emit_sessions, spark, data_dir)


STREAM_GAP_SESSIONS_SQL = f"""
    WITH {_ACCEPTED_SESSIONS} SELECT category, user_id, session_start, session_end, events FROM sessions"""


def stream_session_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed event with its session start and end, emitting it once the session closes."""
    return sessions.enrich_events(
        _replay_clicks(spark, data_dir), scratch_path(spark, "session-enrich")
    )


STREAM_SESSION_ENRICH_SQL = f"""
    WITH {_ACCEPTED_SESSIONS}
    SELECT category, product, user_id, event_time, event_type, session_start, session_end FROM enriched"""


def stream_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain session counts per day, category and duration bucket."""
    return _run_stateful_job(sessions.count_bands, spark, data_dir)


STREAM_DURATION_BUCKETS_SQL = f"""
    WITH {_ACCEPTED_SESSIONS}
    SELECT session_start::DATE AS day, category, {DURATION_BUCKET} AS band, count(user_id) AS sessions
    FROM sessions GROUP BY ALL"""


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's top ten products by time spent, updating as product sessions close."""
    return sessions.rank_products(
        _replay_clicks(spark, data_dir), scratch_path(spark, "top-products")
    )


STREAM_TOP_PRODUCTS_SQL = f"""
    WITH {SESSIONS_TEMPLATE.format(events=_ACCEPTED_EVENTS, rule=GAP_OR_PRODUCT_BREAK_CONDITION)} {TOP_TEN_PRODUCTS}"""


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest reported score from records that arrive out of order."""
    return scores.track_latest_scores(
        _replay_score_changes(spark, data_dir), scratch_path(spark, "latest-score")
    )


STREAM_LATEST_SCORE_SQL = """
    SELECT user_id, score_date, score, change_no FROM score_changes
    WHERE user_id IS NOT NULL AND score_date IS NOT NULL AND status IN ('inserted', 'updated')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score_date DESC, change_no DESC) = 1"""


def stream_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the score change stream to the latest state per key, keeping deletes as tombstones."""
    return scores.compact_changes(
        _replay_score_changes(spark, data_dir), scratch_path(spark, "score-upsert")
    )


STREAM_SCORE_UPSERT_SQL = f"""
    SELECT user_id, score_date, change_no, status = 'deleted' AS deleted, if(deleted, NULL, score) AS score
    FROM ({LATEST_VALID_CHANGES})"""


def stream_snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delta between each incoming full snapshot and the previous one, and return the change counts."""
    inbox = scratch_path(spark, "export-inbox")
    exports.deliver_exports(read_table(spark, data_dir, "score_exports"), inbox)
    return exports.publish_deltas(spark, inbox, scratch_path(spark, "export-deltas"))


STREAM_SNAPSHOT_DELTA_SQL = f"""
    WITH {EXPORT_GRID}
    SELECT export_date, count(*) FILTER (status = 'inserted') AS inserted,
           count(*) FILTER (status = 'updated') AS updated, count(*) FILTER (status = 'deleted') AS deleted,
           count(*) FILTER (status = 'unchanged') AS unchanged
    FROM (SELECT DISTINCT export_date FROM score_exports) LEFT JOIN grid USING (export_date) GROUP BY ALL"""


def stream_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed view to the user's first cart add for that product within five minutes, if any."""
    return conversions.follow_views(
        _replay_clicks(spark, data_dir), scratch_path(spark, "view-conversion")
    )


STREAM_VIEW_CONVERSION_SQL = f"""
    WITH known AS (
        FROM ({_ACCEPTED_EVENTS}) WHERE category IS NOT NULL AND user_id IS NOT NULL AND product IS NOT NULL)
    SELECT v.category, v.user_id, v.product, v.event_time AS view_time, min(c.event_time) AS cart_time
    FROM known v LEFT JOIN known c
        ON c.event_type = 'cart_add' AND c.category = v.category AND c.user_id = v.user_id AND c.product = v.product
        AND c.event_time >= v.event_time AND c.event_time < v.event_time + INTERVAL 300 SECOND
    WHERE v.event_type = 'view' GROUP BY ALL"""
