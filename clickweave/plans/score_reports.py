"""Queries on the score snapshots: latest records, deltas and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickweave.operators import history, quality, snapshots
from clickweave.operators.nulls import filter_not_null
from clickweave.plans.shared_sql import (
    COMPARED_SNAPSHOTS,
    EXPORT_GRID,
    PAIRED_DELTA_TEMPLATE,
    UNIQUE_RECORDS_TEMPLATE,
)
from clickweave.schema import SCORE_FIELDS, SCORE_KEY
from clickweave.sources.scratch import scratch_path
from clickweave.sources.table import Table
from clickweave.sources.warehouse import read_table

_SIDES = ("old", "new")


def _read_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"scores_{side}") for side in _SIDES]


def mark_latest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging those on each user's latest date, including ties."""
    return snapshots.mark_latest(read_table(spark, data_dir, "scores_old"))


MARK_LATEST_TIES_SQL = """
    SELECT *, if(score_date = max(score_date) OVER (PARTITION BY user_id), 'most_recent', '') AS status
    FROM scores_old"""


def mark_latest_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging one latest record per user; ties go to the last row in the file."""
    return snapshots.mark_latest(
        read_table(spark, data_dir, "scores_old"), tiebreak=["row_no"]
    )


MARK_LATEST_SINGLE_SQL = """
    SELECT *, if(score_date IS NOT NULL AND row_number() OVER w = 1, 'most_recent', '') AS status FROM scores_old
    WINDOW w AS (PARTITION BY user_id ORDER BY score_date DESC NULLS LAST, row_no DESC)"""


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inserts, updates and deletes between two snapshots that may contain duplicate keys."""
    return snapshots.compute_snapshot_delta(
        *_read_snapshots(spark, data_dir), keys=SCORE_KEY
    )


SNAPSHOT_DELTA_SQL = PAIRED_DELTA_TEMPLATE.format(old="scores_old", new="scores_new")


def snapshot_delta_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed key with old and new scores, distinguishing null scores from missing records."""
    old_df, new_df = map(snapshots.unique_records, _read_snapshots(spark, data_dir))
    return snapshots.compute_keyed_delta(old_df, new_df, SCORE_KEY, ["score"])


SNAPSHOT_DELTA_UNIQUE_KEYS_SQL = (
    f"FROM ({COMPARED_SNAPSHOTS}) WHERE status <> 'unchanged'"
)


def latest_score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose latest record differs between the two snapshots."""

    def get_latest_per_user(snapshot_df: DataFrame) -> DataFrame:
        valid_df = filter_not_null(snapshot_df, *SCORE_KEY).withColumnRenamed(
            "score_date", "date"
        )
        return snapshots.get_latest_records(valid_df, ["user_id"], ["date", "row_no"])

    old_df, new_df = map(get_latest_per_user, _read_snapshots(spark, data_dir))
    return snapshots.compute_keyed_delta(old_df, new_df, ["user_id"], ["date", "score"])


_LATEST_OF = """
    FROM {snapshot} WHERE user_id IS NOT NULL AND score_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score_date DESC, row_no DESC) = 1"""

LATEST_SCORE_DELTA_SQL = f"""
    SELECT user_id, o.score_date AS old_date, o.score AS old_score, n.score_date AS new_date, n.score AS new_score,
           CASE WHEN old_date IS NULL THEN 'inserted' WHEN new_date IS NULL THEN 'deleted' ELSE 'updated' END AS status
    FROM ({_LATEST_OF.format(snapshot="scores_old")}) o
    FULL JOIN ({_LATEST_OF.format(snapshot="scores_new")}) n USING (user_id)
    WHERE old_date IS DISTINCT FROM new_date OR old_score IS DISTINCT FROM new_score"""


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations in either snapshot, which would make a delta unreliable."""
    old_violations_df, new_violations_df = (
        snapshots.find_primary_key_violations(snapshot_df).select(
            lit(side).alias("side"), "*"
        )
        for side, snapshot_df in zip(_SIDES, _read_snapshots(spark, data_dir))
    )
    return old_violations_df.union(new_violations_df).withColumnRenamed(
        "variants", "scores"
    )


SNAPSHOT_KEY_AUDIT_SQL = """
    SELECT side, user_id, score_date, count(*) AS records, count(DISTINCT [score]) AS scores,
           CASE WHEN user_id IS NULL OR score_date IS NULL THEN 'null_key'
                WHEN scores > 1 THEN 'conflict' ELSE 'repeat' END AS problem
    FROM (SELECT 'old' AS side, * FROM scores_old UNION ALL SELECT 'new', * FROM scores_new)
    GROUP BY side, user_id, score_date HAVING records > 1 OR problem = 'null_key'"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two snapshots by score date so that a delta can skip dates with identical rows."""
    return quality.reconcile(
        *_read_snapshots(spark, data_dir), by="score_date", columns=list(SCORE_FIELDS)
    )


SNAPSHOT_RECONCILIATION_SQL = """
    WITH records AS (
        SELECT user_id, score_date, score, count(*) FILTER (NOT is_new) AS olds, count(*) FILTER (is_new) AS news
        FROM (SELECT false AS is_new, * FROM scores_old UNION ALL SELECT true, * FROM scores_new) GROUP BY ALL)
    SELECT score_date, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows, bool_and(olds = news) AS identical
    FROM records GROUP BY ALL"""


def change_feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and out-of-order score changes per arrival date."""
    return quality.build_change_feed_report(
        read_table(spark, data_dir, "score_changes")
    )


CHANGE_FEED_QUALITY_REPORT_SQL = """
    WITH feed AS (
        SELECT *, received_at::DATE AS day, row_number() OVER (PARTITION BY change_no ORDER BY received_at) AS nth,
               user_id IS NOT NULL AND score_date IS NOT NULL
                   AND coalesce(status IN ('inserted', 'updated', 'deleted'), false) AS valid
        FROM score_changes),
    judged AS (
        SELECT *, max(change_no) FILTER (valid) OVER w AS known FROM feed
        WINDOW w AS (PARTITION BY user_id, score_date ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
    SELECT day, count(*) AS deliveries, count(*) FILTER (NOT valid) AS invalid,
           count(*) FILTER (valid AND nth > 1) AS repeats,
           count(*) FILTER (valid AND nth = 1 AND change_no < known) AS stale
    FROM judged GROUP BY ALL"""


def export_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog by diffing each full snapshot against the previous one."""
    return history.build_changelog(read_table(spark, data_dir, "score_exports"))


EXPORT_CHANGELOG_SQL = f"""
    WITH {EXPORT_GRID}
    SELECT export_date, user_id, score_date, old_score, new_score, status FROM grid WHERE status <> 'unchanged'"""


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with one row per record version and its validity period."""
    table = Table(spark, scratch_path(spark, "score-history"))
    table.replace(
        history.build_version_history(read_table(spark, data_dir, "score_exports"))
    )
    return table.read()


SCORE_VERSIONS_SQL = f"""
    WITH {EXPORT_GRID}
    SELECT user_id, score_date, (count(*) FILTER (present) OVER w)::INT AS version, new_score AS score,
           export_date AS valid_from, lead(export_date) OVER w AS valid_to
    FROM grid WHERE status <> 'unchanged'
    WINDOW w AS (PARTITION BY user_id, score_date ORDER BY export_date) QUALIFY present"""


def score_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of scored users and the sum and mean of their latest scores as of each day."""
    return history.daily_score_totals(read_table(spark, data_dir, "scores_new"))


SCORE_AS_OF_DAY_SQL = f"""
    WITH records AS ({UNIQUE_RECORDS_TEMPLATE.format(snapshot="(FROM scores_new WHERE score IS NOT NULL)")}),
    standings AS (
        FROM (SELECT DISTINCT score_date AS day FROM records) JOIN records ON score_date <= day
        QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY score_date DESC) = 1)
    SELECT day, count(*) AS users, count(*) FILTER (score_date = day) AS fresh_users,
           sum(score)::BIGINT AS total_score, avg(score) AS mean_score
    FROM standings GROUP BY day"""
