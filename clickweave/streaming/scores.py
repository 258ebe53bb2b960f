"""Maintain tables from the score change stream. Rows are merged by change number, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickweave.jobs.score_tables import ChangeStore
from clickweave.operators.history import changes_to_states
from clickweave.operators.snapshots import get_latest_records
from clickweave.schema import SCORE_FIELDS, to_ddl
from clickweave.sources.table import MergedTable
from clickweave.streaming.runner import run_streams, build_load_writer

_LATEST_SCORE_SCHEMA = f"{to_ddl(SCORE_FIELDS)}, change_no bigint"


def compact_changes(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the ``scores`` table with the latest state of each changed record, and quarantine invalid changes."""
    store = ChangeStore(changes.sparkSession, output)
    run_streams(
        changes.sparkSession,
        output,
        {"scores": build_load_writer(changes, store.apply)},
        every,
    )
    return store.read()


def track_latest_scores(
    changes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the ``latest`` table of each user's most recent reported score. Deletes are ignored."""
    latest = MergedTable(
        changes.sparkSession,
        f"{output}/latest",
        _LATEST_SCORE_SCHEMA,
        _get_latest_scores,
    )

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        latest.upsert(
            changes_to_states(batch)
            .filter(~col("deleted"))
            .select(*SCORE_FIELDS, "change_no"),
            load_id,
        )

    run_streams(
        changes.sparkSession,
        output,
        {"latest": build_load_writer(changes, upsert_batch)},
        every,
    )
    return latest.read()


def _get_latest_scores(reported: DataFrame) -> DataFrame:
    return get_latest_records(reported, ["user_id"], ["score_date", "change_no"])
