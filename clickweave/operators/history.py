"""Score history: changelogs and versions from a series of exports, daily totals, and change data capture feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from clickweave.operators.nulls import filter_not_null
from clickweave.operators.snapshots import get_latest_records, unique_records
from clickweave.schema import DELETED, INSERTED, SCORE_KEY, UPDATED


def _key_occurrences(
    exports: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and export containing it, with its previous value and presence in adjacent exports.

    There is at most one export a day, which bounds both the broadcast calendar and each key's window.
    """
    dates = exports.select("export_date").distinct()
    calendar = dates.withColumn(
        "next_export", lead("export_date").over(Window.orderBy("export_date"))
    )
    records = unique_records(exports, ["export_date", *keys]).join(
        broadcast(calendar), "export_date"
    )
    key_window = Window.partitionBy(*keys).orderBy("export_date")
    return records.withColumns(
        {
            "was_there": lag("next_export")
            .over(key_window)
            .eqNullSafe(col("export_date")),
            "stays": lead("export_date")
            .over(key_window)
            .eqNullSafe(col("next_export")),
            "value_before": lag(value_col).over(key_window),
        }
    )


def build_changelog(
    exports: DataFrame, keys: Sequence[str] = SCORE_KEY, value_col: str = "score"
) -> DataFrame:
    """Diff each export against the previous one in a single pass. All keys in the first export are inserts."""
    current_value = col(value_col)
    previous_value = col("value_before")
    in_previous_export = col("was_there")

    def build_change(date_col: str, old: Column, new: Column, status: Column) -> Column:
        export_date = col(date_col).alias("export_date")
        return struct(
            export_date,
            *keys,
            old.alias(f"old_{value_col}"),
            new.alias(f"new_{value_col}"),
            status.alias("status"),
        )

    upsert_status = when(~in_previous_export, INSERTED).when(
        ~previous_value.eqNullSafe(current_value), UPDATED
    )
    changes = array(
        build_change(
            "export_date",
            when(in_previous_export, previous_value),
            current_value,
            upsert_status,
        ),
        build_change(
            "next_export", current_value, lit(None), when(~col("stays"), DELETED)
        ),
    )
    return filter_not_null(
        _key_occurrences(exports, keys, value_col).select(inline(changes)), "status"
    )


def build_version_history(
    exports: DataFrame, keys: Sequence[str] = SCORE_KEY, value_col: str = "score"
) -> DataFrame:
    """Build one SCD Type 2 row per key and run of consecutive exports with one value. ``valid_to`` is exclusive."""
    is_unchanged = col("was_there") & col("value_before").eqNullSafe(col(value_col))
    version = (
        count_if(~is_unchanged)
        .over(Window.partitionBy(*keys).orderBy("export_date"))
        .cast("int")
    )
    version_groups = (
        _key_occurrences(exports, keys, value_col)
        .withColumn("version", version)
        .groupBy(*keys, "version", value_col)
    )
    return version_groups.agg(
        F.min("export_date").alias("valid_from"),
        max_by("next_export", "export_date").alias("valid_to"),
    )


def daily_score_totals(scores: DataFrame) -> DataFrame:
    """Return the cumulative user count and the sum and mean of users' latest scores as of each score date.

    Accumulates each record's delta from the user's previous score, which avoids forward-filling users to every day.
    """
    records = unique_records(filter_not_null(scores, "score"))
    previous_score = lag("score").over(
        Window.partitionBy("user_id").orderBy("score_date")
    )
    daily_deltas = (
        records.withColumn("before", previous_score)
        .groupBy(col("score_date").alias("day"))
        .agg(
            count_if(col("before").isNull()).alias("newcomers"),
            count("*").alias("fresh_users"),
            F.sum(col("score").cast("long") - coalesce("before", lit(0))).alias("gain"),
        )
    )
    running_window = Window.orderBy("day")
    user_count = F.sum("newcomers").over(running_window)
    total_score = F.sum("gain").over(running_window)
    return daily_deltas.select(
        "day",
        user_count.alias("users"),
        "fresh_users",
        total_score.alias("total_score"),
        (total_score / user_count).alias("mean_score"),
    )


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change feed row: ``missing_key``, ``bad_status``, or null if it is valid."""
    is_valid_status = coalesce(
        col("status").isin(INSERTED, UPDATED, DELETED), lit(False)
    )
    return when(
        col("user_id").isNull() | col("score_date").isNull(), "missing_key"
    ).when(~is_valid_status, "bad_status")


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the change feed rows that cannot be applied, each with its rejection ``reason``."""
    return filter_not_null(
        changes.withColumn("reason", change_rejection_reason()), "reason"
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change to the resulting record state. A delete becomes a tombstone with a null score."""
    is_deleted = col("status") == DELETED
    return changes.filter(change_rejection_reason().isNull()).select(
        *SCORE_KEY,
        "change_no",
        is_deleted.alias("deleted"),
        when(~is_deleted, col("score")).alias("score"),
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Return the state with the highest ``change_no`` for each record. A null ``change_no`` ranks lowest.

    Tombstones are included, so a late-arriving older change cannot restore a deleted record.
    """
    sequence_number = coalesce("change_no", lit(-(2**63)))
    return get_latest_records(
        states.withColumn("_age", sequence_number), SCORE_KEY, ["_age"]
    ).drop("_age")
