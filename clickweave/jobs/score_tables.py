"""Maintain score tables from full snapshots or a change data capture (CDC) feed.

Tables synced from snapshots are partitioned by score week, and a delta rewrites only the affected partitions.
Tables updated from a CDC feed append the latest record states from each load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickweave.functions.times import day_of, week_of
from clickweave.jobs.loads import compute_load_checksum, iter_loads_by_date
from clickweave.operators.history import (
    get_invalid_changes,
    newest_states,
    changes_to_states,
)
from clickweave.operators.snapshots import compute_keyed_delta, unique_records
from clickweave.schema import DELETED, SCORE_FIELDS, SCORE_KEY, UNCHANGED, to_ddl
from clickweave.sources.table import MergedTable, Table

_WEEK_COLUMN = "score_week"
_STATE_SCHEMA = to_ddl({**SCORE_FIELDS, "change_no": "bigint", "deleted": "boolean"})


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn(_WEEK_COLUMN, week_of("score_date"))


def merge_delta(
    target_table: Table, delta_df: DataFrame, load_id: str | None = None
) -> None:
    """Idempotently upsert the output of :func:`~clickweave.operators.snapshots.compute_keyed_delta`.

    Deletes are soft: the record keeps its last score and its ``last_action`` is set to ``deleted``.
    """
    score = when(col("status") == DELETED, col("old_score")).otherwise(col("new_score"))
    updates_df = _with_week(
        delta_df.select(
            *SCORE_KEY, score.alias("score"), col("status").alias("last_action")
        )
    )
    target_table.merge(
        updates_df,
        load_id,
        lambda existing, incoming: existing.join(
            incoming, list(SCORE_KEY), "anti"
        ).unionByName(incoming),
    )


def sync_snapshot(old: DataFrame, new: DataFrame, output: str) -> DataFrame:
    """Sync the ``scores`` table under ``output`` to the ``new`` snapshot and return its contents.

    If the table does not exist, it is initialized from ``old``. Changes are written to the ``delta`` table
    and then merged. Replaying the most recently synced snapshot is a no-op.
    """
    spark = new.sparkSession
    target_table = Table(spark, f"{output}/scores", _WEEK_COLUMN)
    delta_table = Table(spark, f"{output}/delta")
    if not target_table.exists():
        target_table.replace(
            _with_week(unique_records(old).withColumn("last_action", lit(UNCHANGED)))
        )
    checksum = compute_load_checksum(new)
    load_count = len(target_table.loads())
    if not target_table.has_taken(f"{load_count - 1}/{checksum}"):
        active_df = target_table.read().filter(col("last_action") != DELETED)
        delta_table.replace(
            compute_keyed_delta(active_df, unique_records(new), SCORE_KEY, ["score"])
        )
        merge_delta(target_table, delta_table.read(), f"{load_count}/{checksum}")
    return target_table.read().drop(_WEEK_COLUMN)


class ChangeStore:
    """Stores each record's latest state, including tombstones, in ``scores`` and invalid changes in ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        self.scores = MergedTable(
            spark, f"{output}/scores", _STATE_SCHEMA, newest_states
        )
        self.quarantine = Table(spark, f"{output}/quarantine")

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot if it does not exist. Any change overrides a snapshot record."""
        if not self.scores.exists():
            initial_state = {"change_no": lit(None).cast("long"), "deleted": lit(False)}
            self.scores.replace(unique_records(snapshot).withColumns(initial_state))

    def apply(
        self, changes: DataFrame, load_id: str, checksum: str | None = None
    ) -> None:
        """Upsert a load of changes unless already committed. Changes may be out of order or duplicated."""
        self.quarantine.append(get_invalid_changes(changes), load_id, checksum)
        self.scores.upsert(changes_to_states(changes), load_id, checksum)

    def read(self) -> DataFrame:
        """Return each record's key, latest applied ``change_no``, ``deleted`` flag and score."""
        return self.scores.read().select(*SCORE_KEY, "change_no", "deleted", "score")


def merge_changes(snapshot: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Store a snapshot, apply the changes in one load per arrival date, and return the non-deleted records.

    Pass only complete days: each day is committed once, and replaying it with different changes raises an error.
    """
    store = ChangeStore(snapshot.sparkSession, output)
    store.start_from(snapshot)
    for load_date, load_df in iter_loads_by_date(changes, day_of("received_at")):
        store.apply(load_df, load_date, compute_load_checksum(load_df))
    return (
        store.read()
        .filter(~col("deleted"))
        .select(*SCORE_KEY, "score", col("change_no").alias("last_change_no"))
    )
