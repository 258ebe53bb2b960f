"""Latest-record selection, deduplication and change detection between snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from clickweave.operators.nulls import null_safe_join, filter_not_null
from clickweave.schema import DELETED, INSERTED, SCORE_KEY, UPDATED

MOST_RECENT = "most_recent"


def _has_null(columns: Sequence[str]) -> Column:
    return greatest(lit(False), *(col(name).isNull() for name in columns))


def _union_snapshots(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return old.select(*columns, lit(False).alias("is_new")).union(
        new.select(*columns, lit(True))
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using partial aggregation before the shuffle."""
    if len(order_cols) == 1:
        # max_by allows a hash aggregate for fixed-width columns; a struct would force a sort aggregate.
        other_cols = [
            max_by(name, order_cols[0]).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*other_cols).select(*df.columns)
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def unique_records(
    snapshot: DataFrame, keys: Sequence[str] = SCORE_KEY, position: str = "row_no"
) -> DataFrame:
    """Drop rows with null keys and deduplicate by key, keeping the last row by ``position``."""
    return get_latest_records(filter_not_null(snapshot, *keys), keys, [position]).drop(
        position
    )


def mark_latest(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    date: str = "score_date",
    tiebreak: Sequence[str] = (),
    status: str = "status",
) -> DataFrame:
    """Add ``status``: ``most_recent`` for rows with their key's latest date, otherwise an empty string.

    If ``tiebreak`` uniquely identifies rows, only the greatest tied row is marked. Null dates are never
    marked. The join key includes the date and tiebreak columns, which spreads hot keys across partitions.
    """
    join_keys = [*keys, date, *tiebreak]
    latest = get_latest_records(
        filter_not_null(df, date).select(*join_keys), keys, [date, *tiebreak]
    )
    marked = null_safe_join(
        df, latest.withColumn(status, lit(MOST_RECENT)), join_keys, "left"
    )
    return marked.fillna({status: ""})


def compute_snapshot_delta(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_col: str = "score"
) -> DataFrame:
    """Return the distinct ``(keys, value_col, status)`` changes between snapshots that may have duplicate keys.

    The result matches a full outer join on ``keys``, where a missing side has a null value and keys containing
    a null never match. A pair is ``inserted`` if its old value is null, otherwise ``deleted`` if its new value
    is null, otherwise ``updated`` if the values differ. Each change reports the new value, falling back to
    the old value if it is null.

    Statuses are derived from per-key aggregates of the opposite snapshot, avoiding a many-to-many join.
    """
    value = col(value_col)
    in_old = col("in_old")
    in_new = col("in_new")
    distinct_values = (
        _union_snapshots(old, new, [*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    key_stats = distinct_values.groupBy(*keys).agg(
        F.min(when(in_old, value)).alias("old_min"),
        F.max(when(in_old, value)).alias("old_max"),
        bool_and(when(in_old, value.isNotNull())).alias("old_filled"),
        bool_and(when(in_new, value.isNotNull())).alias("new_filled"),
    )
    has_null_key = _has_null(keys)
    old_null_or_missing = has_null_key | ~coalesce("old_filled", lit(False))
    new_null_or_missing = has_null_key | ~coalesce("new_filled", lit(False))
    is_unmatched_old_null = (
        in_old & value.isNull() & (has_null_key | col("new_filled").isNull())
    )
    differs_from_old = (value != col("old_min")) | (value != col("old_max"))
    statuses = array(
        when((in_new & old_null_or_missing) | is_unmatched_old_null, INSERTED),
        when(in_old & value.isNotNull() & new_null_or_missing, DELETED),
        when(in_new & ~has_null_key & differs_from_old, UPDATED),
    )
    changes = null_safe_join(distinct_values, key_stats, keys).select(
        *keys, value_col, explode(statuses).alias("status")
    )
    return filter_not_null(changes, "status")


def compute_delta_from_union(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the same delta as :func:`compute_keyed_delta` from a union of both snapshots, flagged by ``is_new``."""
    side_filters = {"old": ~col("is_new"), "new": col("is_new")}
    paired = df.groupBy(*keys).agg(
        *(
            bool_or(condition).alias(f"in_{side}")
            for side, condition in side_filters.items()
        ),
        *(
            F.max(when(condition, col(name))).alias(f"{side}_{name}")
            for side, condition in side_filters.items()
            for name in value_cols
        ),
    )
    before, after = (
        struct(*(col(f"{side}_{name}").alias(name) for name in value_cols))
        for side in side_filters
    )
    status = (
        when(~col("in_old"), INSERTED)
        .when(~col("in_new"), DELETED)
        .when(before != after, UPDATED)
    )
    return filter_not_null(paired.withColumn("status", status), "status").drop(
        "in_old", "in_new"
    )


def compute_keyed_delta(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key between two uniquely keyed tables, with ``old_*``, ``new_*`` and ``status``.

    Keys and values use null-safe comparison: only a missing row counts as an insert or a delete.
    """
    return compute_delta_from_union(
        _union_snapshots(old, new, [*keys, *value_cols]), keys, value_cols
    )


def find_primary_key_violations(
    snapshot: DataFrame, keys: Sequence[str] = SCORE_KEY, value_col: str = "score"
) -> DataFrame:
    """Return primary key violations, classified in ``problem`` as ``null_key``, ``conflict`` or ``repeat``."""
    key_counts = (
        snapshot.groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("records"), count("*").alias("variants"))
    )
    violation_type = (
        when(_has_null(keys), "null_key")
        .when(col("variants") > 1, "conflict")
        .when(col("records") > 1, "repeat")
    )
    return filter_not_null(key_counts.withColumn("problem", violation_type), "problem")
