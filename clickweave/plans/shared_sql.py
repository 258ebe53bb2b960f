"""CTEs and SQL fragments shared by the named queries."""

TIMED_EVENTS = """
    SELECT * REPLACE (date_trunc('second', event_time) AS event_time), click_events.event_time AS exact_time
    FROM click_events WHERE event_time IS NOT NULL"""

COMPLETE_EVENTS = f"{TIMED_EVENTS} AND category IS NOT NULL AND user_id IS NOT NULL AND product IS NOT NULL"

GAP_BREAK_CONDITION = "gap >= 300"
GAP_OR_PRODUCT_BREAK_CONDITION = "gap >= 300 OR product <> previous_product"

# Takes an ``events`` query and a break condition ``rule``; defines the ``enriched`` and ``sessions`` CTEs.
SESSIONS_TEMPLATE = """
paused AS (
    SELECT *, epoch(event_time - lag(event_time) OVER w) AS gap, lag(product) OVER w AS previous_product
    FROM ({events})
    WINDOW w AS (PARTITION BY category, user_id ORDER BY event_time, product NULLS FIRST)),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR {rule}) OVER w AS session_seq
    FROM paused WINDOW w AS (PARTITION BY category, user_id ORDER BY event_time)),
enriched AS (
    SELECT *, min(event_time) OVER w AS session_start, max(event_time) OVER w AS session_end
    FROM numbered WINDOW w AS (PARTITION BY category, user_id, session_seq)),
sessions AS (
    SELECT category, user_id, session_seq, session_start, session_end, count(*) AS events,
           epoch(session_end - session_start)::BIGINT AS duration, list(DISTINCT product) AS products
    FROM enriched GROUP BY ALL)"""

GAP_SESSIONS = SESSIONS_TEMPLATE.format(events=TIMED_EVENTS, rule=GAP_BREAK_CONDITION)
PRODUCT_SESSIONS = SESSIONS_TEMPLATE.format(
    events=TIMED_EVENTS, rule=GAP_OR_PRODUCT_BREAK_CONDITION
)

DURATION_BUCKET = "CASE WHEN duration < 60 THEN '< 1 min' WHEN duration <= 300 THEN '1 - 5 min' ELSE '> 5 mins' END"

PRODUCT_TIMES = """
    SELECT category, product, sum(duration)::BIGINT AS seconds, count(*) AS sessions
    FROM (SELECT *, unnest(products) AS product FROM sessions) GROUP BY ALL"""

TOP_TEN_PRODUCTS = f"""
    SELECT category, (row_number() OVER w)::INT AS rank, product, seconds FROM ({PRODUCT_TIMES})
    WINDOW w AS (PARTITION BY category ORDER BY seconds DESC, product NULLS FIRST) QUALIFY rank <= 10"""

# Deduplicates the ``snapshot`` table, dropping null keys and keeping the last row per key.
UNIQUE_RECORDS_TEMPLATE = """
    SELECT user_id, score_date, score FROM {snapshot} WHERE user_id IS NOT NULL AND score_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, score_date ORDER BY row_no DESC) = 1"""

# One row per key in either snapshot, with its old score, new score and change status.
COMPARED_SNAPSHOTS = f"""
    SELECT user_id, score_date, o.score AS old_score, n.score AS new_score,
           CASE WHEN o.user_id IS NULL THEN 'inserted' WHEN n.user_id IS NULL THEN 'deleted'
                WHEN o.score IS DISTINCT FROM n.score THEN 'updated' ELSE 'unchanged' END AS status
    FROM ({UNIQUE_RECORDS_TEMPLATE.format(snapshot="scores_old")}) o
    FULL JOIN ({UNIQUE_RECORDS_TEMPLATE.format(snapshot="scores_new")}) n USING (user_id, score_date)"""

# Diffs the ``old`` and ``new`` tables with a full outer join; duplicate keys match many-to-many.
PAIRED_DELTA_TEMPLATE = """
    SELECT DISTINCT user_id, score_date, coalesce(n.score, o.score) AS score,
           CASE WHEN o.score IS NULL THEN 'inserted' WHEN n.score IS NULL THEN 'deleted' ELSE 'updated' END AS status
    FROM {old} o FULL JOIN {new} n USING (user_id, score_date)
    WHERE (o.score = n.score) IS NOT TRUE"""

# Cross joins all exported keys with all export dates to derive each key's change status per export.
EXPORT_GRID = """
records AS (
    SELECT * FROM score_exports WHERE user_id IS NOT NULL AND score_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, user_id, score_date ORDER BY row_no DESC) = 1),
cells AS (
    SELECT export_date, user_id, score_date, row_no IS NOT NULL AS present, lag(row_no) OVER w IS NOT NULL AS was,
           lag(score) OVER w AS old_score, score AS new_score
    FROM (SELECT DISTINCT export_date FROM score_exports)
    JOIN (SELECT DISTINCT user_id, score_date FROM records) ON true
    LEFT JOIN records USING (export_date, user_id, score_date)
    WINDOW w AS (PARTITION BY user_id, score_date ORDER BY export_date)),
grid AS (
    SELECT *, CASE WHEN NOT was THEN 'inserted' WHEN NOT present THEN 'deleted'
                   WHEN old_score IS DISTINCT FROM new_score THEN 'updated' ELSE 'unchanged' END AS status
    FROM cells WHERE present OR was)"""

LATEST_VALID_CHANGES = """
    SELECT * FROM score_changes
    WHERE user_id IS NOT NULL AND score_date IS NOT NULL AND status IN ('inserted', 'updated', 'deleted')
    QUALIFY row_number() OVER (PARTITION BY user_id, score_date ORDER BY change_no DESC) = 1"""

# Ambiguous local times at the end of DST resolve to the earlier instant.
PACIFIC_TO_UTC = """least(timezone('America/Los_Angeles', event_time),
    timezone('America/Los_Angeles', event_time - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'"""

_SPLIT_LINES = r"""
    SELECT *, line_no = 1 OR replace(line_text, ' ', '') = '' AS skipped, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"?|[^,]*)', 1),
        lambda f: nullif(if(f LIKE '"%', replace(regexp_extract(f, '^"((?:\\"|[^"])*)', 1), '\"', '"'), f), '')
    ) AS fields"""

CLICK_RECORDS = rf"""
    SELECT file_id, line_no, skipped, fields[1] AS category, fields[2] AS product, fields[3] AS user_id,
           fields[4] AS time_text, fields[5] AS event_type,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?')
                 AND time_text >= '0001' THEN try_cast(time_text AS TIMESTAMP) END AS event_time,
           CASE WHEN len(fields) <> 5 THEN 'field_count' WHEN category IS NULL OR user_id IS NULL THEN 'missing_key'
                WHEN event_time IS NULL THEN 'bad_time' ELSE 'loaded' END AS outcome
    FROM ({_SPLIT_LINES} FROM click_lines)"""

SCORE_RECORDS = rf"""
    SELECT file_id, line_no, side, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(fields[2], '\d{{4}}-\d\d-\d\d') AND fields[2] >= '0001'
                THEN try_cast(fields[2] AS DATE) END AS score_date,
           CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN try_cast(fields[3] AS INT) END AS score
    FROM ({_SPLIT_LINES} FROM score_lines) WHERE NOT skipped"""
