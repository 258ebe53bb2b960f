"""Session duration metrics. Unless noted otherwise, each function takes a DataFrame with one row per session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    min_by,
    percentile,
    sequence,
    stack,
    struct,
    when,
)

from clickweave.functions.durations import (
    BAND_LABELS,
    BAND_LIMITS,
    duration,
    duration_band,
    event_weighted_duration,
    rounded_ratio,
)
from clickweave.functions.times import day_of, epoch_seconds, seconds_interval
from clickweave.operators.nulls import null_safe_join
from clickweave.operators.sessions import aggregate_time_slots
from clickweave.schema import SESSION_KEY
from clickweave.sources.scratch import materialize

CANDIDATE_GAPS = (60, 300, 900, 1800, 3600)


def average_duration(sessions: DataFrame, by: str = "category") -> DataFrame:
    """Compute mean seconds to two decimals, event-weighted (``average_time``) and unweighted (``session_average``)."""
    return sessions.groupBy(by).agg(
        rounded_ratio(F.sum(event_weighted_duration()), F.sum("events")).alias(
            "average_time"
        ),
        rounded_ratio(F.sum(duration()), count("*")).alias("session_average"),
    )


def median_duration(sessions: DataFrame, by: str = "category") -> DataFrame:
    """Compute exact medians over distinct durations (``median``) and over all sessions (``session_median``).

    Both are derived from a histogram with at most one entry per second of the longest session.
    """
    histogram = sessions.groupBy(by, duration().alias("duration")).count()
    return histogram.groupBy(by).agg(
        median("duration").alias("median"),
        percentile("duration", 0.5, col("count")).alias("session_median"),
    )


def duration_bands(
    sessions: DataFrame,
    by: str = "category",
    limits: Sequence[int] = BAND_LIMITS,
    labels: Sequence[str] = BAND_LABELS,
) -> DataFrame:
    """Count ``sessions`` and distinct ``users`` per non-empty duration band. Null user IDs are not counted."""
    return sessions.groupBy(by, duration_band(limits, labels).alias("band")).agg(
        count("user_id").alias("sessions"), count_distinct("user_id").alias("users")
    )


def daily_report(sessions: DataFrame) -> DataFrame:
    """Roll up sessions, users, bounces, seconds and exact p90 duration by category and day, by category and overall."""
    facts = sessions.select(
        "category",
        day_of("session_start").alias("day"),
        "user_id",
        duration().alias("duration"),
        (col("events") == 1).alias("bounce"),
    )
    level = col("level")
    group_keys = ["level", "category", "day"]
    with_level = materialize(facts).withColumn(
        "level", explode(lit(["day", "category", "total"]))
    )
    rollup_rows = with_level.withColumns(
        {
            "category": when(level != "total", col("category")),
            "day": when(level == "day", col("day")),
        }
    )
    totals = rollup_rows.groupBy(*group_keys).agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count_if("bounce").alias("bounces"),
        F.sum("duration").alias("seconds"),
    )
    group_window = Window.partitionBy(*group_keys)
    reaches_p90 = (
        F.sum("count").over(group_window.orderBy("duration")) * 10
        >= F.sum("count").over(group_window) * 9
    )
    histogram = (
        rollup_rows.groupBy(*group_keys, "duration")
        .count()
        .withColumn("covers", reaches_p90)
    )
    p90 = (
        histogram.filter("covers")
        .groupBy(*group_keys)
        .agg(F.min("duration").alias("p90"))
    )
    return null_safe_join(totals, p90, group_keys)


def gap_sensitivity(
    events: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS
) -> DataFrame:
    """Compute session counts and durations per category and inactivity timeout, from events with second precision.

    All timeouts share one pass over time slots sized to the shortest timeout: the gap before a slot
    either starts a new session or extends the current one.
    """
    slots = aggregate_time_slots(events, width=min(gaps)).withColumns(
        {"first": epoch_seconds("session_start"), "last": epoch_seconds("session_end")}
    )
    first_time = col("first")
    last_time = col("last")
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("first")
    max_gap = lit(max(gaps))
    with_gaps = slots.withColumns(
        {
            "before": coalesce(first_time - lag(last_time).over(key_window), max_gap),
            "after": coalesce(lead(first_time).over(key_window) - last_time, max_gap),
        }
    )
    gap_before = col("before")
    gap_after = col("after")
    with_elapsed = with_gaps.withColumns(
        {
            f"age_{gap}": last_time
            - F.max(when(gap_before >= gap, first_time)).over(key_window)
            for gap in gaps
        }
    )

    def build_metrics(gap: int) -> Column:
        return struct(
            lit(gap).alias("gap_seconds"),
            count_if(gap_before >= gap).alias("sessions"),
            count_if(
                (col("events") == 1) & (gap_before >= gap) & (gap_after >= gap)
            ).alias("bounces"),
            F.sum(
                last_time - first_time + when(gap_before < gap, gap_before).otherwise(0)
            ).alias("seconds"),
            F.max(f"age_{gap}").alias("longest"),
        )

    reports = with_elapsed.groupBy("category").agg(
        array(*map(build_metrics, gaps)).alias("reports")
    )
    return reports.select("category", inline("reports"))


def peak_concurrency(sessions: DataFrame, by: str = "category") -> DataFrame:
    """Compute active sessions, peak concurrency and the first second at that peak, per calendar day.

    Session starts and ends are pre-aggregated to a net change per second, so a day's sweep has at most 86,401 steps.
    """
    day_offsets = sequence(
        lit(0), datediff(day_of("session_end"), day_of("session_start"))
    )
    session_days = sessions.withColumn("nth", explode(day_offsets)).withColumn(
        "day", day_of("session_start") + col("nth")
    )
    start_time = greatest("session_start", col("day").cast("timestamp_ntz"))
    end_time = least(
        col("session_end") + seconds_interval(1),
        date_add("day", 1).cast("timestamp_ntz"),
    )
    deltas = session_days.select(
        by,
        "day",
        stack(lit(2), start_time, lit(1), end_time, lit(-1)).alias("at", "step"),
    )
    net_deltas = deltas.groupBy(by, "day", "at").agg(
        F.sum("step").alias("net"), count_if(col("step") > 0).alias("opened")
    )
    concurrency = net_deltas.withColumn(
        "open", F.sum("net").over(Window.partitionBy(by, "day").orderBy("at"))
    )
    return concurrency.groupBy(by, "day").agg(
        F.sum("opened").alias("open_sessions"),
        F.max("open").alias("peak"),
        min_by("at", struct(-col("open"), "at")).alias("peak_time"),
    )


def robot_impact(
    sessions: DataFrame, min_events: int = 50, seconds_per_event: int = 10
) -> DataFrame:
    """Compute the event-weighted mean duration per category, with and without bot sessions.

    A user is flagged as a bot in all categories if any of their sessions has at least ``min_events`` events
    and averages less than ``seconds_per_event`` seconds per event.
    """
    is_high_rate = (col("events") >= min_events) & (
        duration() < col("events") * seconds_per_event
    )
    user_stats = sessions.groupBy(*SESSION_KEY).agg(
        count("*").alias("sessions"),
        F.sum("events").alias("events"),
        F.sum(event_weighted_duration()).alias("event_seconds"),
        bool_or(is_high_rate & col("user_id").isNotNull()).alias("hectic"),
    )
    with_bot_flag = user_stats.withColumn(
        "robot", bool_or("hectic").over(Window.partitionBy("user_id"))
    )

    def compute_mean_duration(condition: Column) -> Column:
        total = F.sum(when(condition, col("event_seconds")))
        return total.cast("double") / F.sum(when(condition, col("events")))

    return with_bot_flag.groupBy("category").agg(
        F.sum("sessions").alias("sessions"),
        F.sum(when(col("robot"), col("sessions")).otherwise(0)).alias("robot_sessions"),
        compute_mean_duration(lit(True)).alias("average_time"),
        compute_mean_duration(~col("robot")).alias("human_average_time"),
    )
