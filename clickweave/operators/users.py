"""User-level session analytics: visits, profiles, retention and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickweave.functions.durations import duration
from clickweave.functions.times import day_of, epoch_seconds, week_of
from clickweave.operators.events import timestamped_events
from clickweave.operators.nulls import filter_not_null
from clickweave.operators.ordering import with_neighbour
from clickweave.operators.sessions import merge_spans
from clickweave.schema import GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY

_SAMPLE_BUCKETS = 1_000_000


def build_visits(sessions: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Merge each known user's sessions across categories into visits, using the same inactivity ``gap``."""
    # Wrap the category in a struct so that null counts as a distinct value.
    measures = [
        count_distinct(struct("category")).alias("categories"),
        count("*").alias("sessions"),
    ]
    visits = merge_spans(
        filter_not_null(sessions, "user_id"), ["user_id"], gap, measures
    )
    return visits.drop("session_seq").withColumnsRenamed(
        {"session_start": "visit_start", "session_end": "visit_end"}
    )


def count_category_transitions(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count category changes between consecutive events in a visit, and the distinct known users making each.

    Events are deduplicated and ordered by timestamp (truncated to seconds), then category.
    """
    distinct_events = (
        timestamped_events(filter_not_null(events, "user_id"))
        .select("user_id", "event_time", "category")
        .distinct()
    )
    event_pairs = filter_not_null(
        with_neighbour(distinct_events, ["user_id"], ["event_time", "category"], gap),
        "neighbour",
    )
    return (
        event_pairs.filter(~col("neighbour.category").eqNullSafe(col("category")))
        .groupBy(
            col("neighbour.category").alias("from_category"),
            col("category").alias("to_category"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )


def build_user_profiles(sessions: DataFrame) -> DataFrame:
    """Return each known user's totals and latest session, by latest end, then latest start, then lowest category."""
    recency_key = struct(
        -epoch_seconds("session_end"), duration(), "category", *SESSION_BOUNDS
    )
    totals = (
        filter_not_null(sessions, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.sum(duration()).alias("seconds"),
            count_distinct(day_of("session_start")).alias("active_days"),
            F.min(recency_key).alias("latest"),
        )
    )
    latest_fields = {
        "last_category": "category",
        "last_start": "session_start",
        "last_end": "session_end",
    }
    return totals.withColumns(
        {name: col("latest")[field] for name, field in latest_fields.items()}
    ).drop("latest")


def compute_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly active users and retention rate per category and cohort (week of first session)."""
    user_weeks = (
        filter_not_null(sessions, "user_id")
        .select(*SESSION_KEY, week_of("session_start").alias("week"))
        .distinct()
    )
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy(*SESSION_KEY))
    )
    offset = (datediff("week", "cohort_week") / 7).cast("int")
    active_users = cohorts.groupBy(
        "category", "cohort_week", offset.alias("week_offset")
    ).agg(count("*").alias("users"))
    cohort_size = F.max("users").over(Window.partitionBy("category", "cohort_week"))
    return active_users.withColumn("share", col("users") / cohort_size)


def sample_users(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for about ``fraction`` of known users, sampled deterministically by user ID and ``seed``."""
    hash_bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_SAMPLE_BUCKETS))
    return filter_not_null(df, "user_id").filter(
        hash_bucket < round(fraction * _SAMPLE_BUCKETS)
    )
