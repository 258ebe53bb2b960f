"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from clickweave.functions.durations import duration, duration_band
from clickweave.functions.hashing import fingerprint
from clickweave.functions.times import day_of
from clickweave.operators.nulls import null_safe_join, filter_not_null

# Log2 of the sketch sizes, giving standard errors of about 0.8% (HLL) and 0.3% (theta).
_HLL_SIZE = 14
_THETA_SIZE = 17


def _build_user_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(fingerprint("user_id"), _HLL_SIZE)


def estimate_duration_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate session duration percentiles per category, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        duration(), [pct / 100 for pct in percentiles], accuracy
    )
    return sessions.groupBy("category").agg(
        count("*").alias("sessions"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def estimate_users_by_duration_bucket(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct users per category and duration bucket, excluding null user IDs."""
    buckets = filter_not_null(sessions, "user_id").groupBy(
        "category", duration_band().alias("band")
    )
    return buckets.agg(
        count("*").alias("sessions"),
        hll_sketch_estimate(_build_user_sketch()).alias("users"),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users per category and day, at most 16 kB each."""
    daily_groups = filter_not_null(events, "user_id", "event_time").groupBy(
        "category", day_of("event_time").alias("day")
    )
    return daily_groups.agg(_build_user_sketch().alias("sketch"))


def estimate_rolling_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing ``window_days`` distinct users for each active day, using only daily sketches."""
    exploded = sketches.withColumn("age", explode(lit(list(range(window_days)))))
    is_current_day = col("age") == 0
    estimates = exploded.groupBy("category", date_add("day", "age").alias("day")).agg(
        bool_or(is_current_day).alias("active"),
        hll_sketch_estimate(hll_union_agg(when(is_current_day, col("sketch")))).alias(
            "day_users"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_users"),
    )
    return estimates.filter("active").drop("active")


def build_snapshot_sketch(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a theta ``sketch`` of a snapshot's distinct records, at most 2 MB."""
    return snapshot.agg(
        theta_sketch_agg(fingerprint(*columns), _THETA_SIZE).alias("sketch")
    )


def estimate_snapshot_drift(old_sketch: DataFrame, new_sketch: DataFrame) -> DataFrame:
    """Estimate distinct record counts and drift, the fraction of records found in only one of two snapshots."""
    unioned = old_sketch.toDF("old").unionByName(
        new_sketch.toDF("new"), allowMissingColumns=True
    )
    sketch_pair = unioned.agg(
        *(first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    )
    estimate = theta_sketch_estimate
    diff_count = estimate(theta_difference("old", "new")) + estimate(
        theta_difference("new", "old")
    )
    shared_count = estimate(theta_intersection("old", "new"))
    return sketch_pair.select(
        estimate("old").alias("old_records"),
        estimate("new").alias("new_records"),
        estimate(theta_union("old", "new", _THETA_SIZE)).alias("all_records"),
        (diff_count / greatest(diff_count + shared_count, lit(1))).alias("drift"),
    )


def find_heavy_hitter_products(
    product_sessions: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return products with at least ``min_share`` of their category's session time, and their total ``seconds``.

    Partial aggregation before the shuffle is exact and costs no more than a sketch would.
    Products just below ``min_share`` are included so that rounding cannot cause false negatives.
    """
    durations = product_sessions.select(
        "category", "product", duration().alias("seconds")
    ).filter("seconds > 0")
    product_totals = durations.groupBy("category", "product").agg(
        F.sum("seconds").alias("seconds")
    )
    category_totals = product_totals.groupBy("category").agg(
        F.sum("seconds").alias("total")
    )
    joined = null_safe_join(product_totals, category_totals, ["category"])
    return joined.filter(col("seconds") >= col("total") * min_share * 0.999).drop(
        "total"
    )
