"""Data quality reports for the click log and change feed, and table reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from clickweave.functions.hashing import fingerprint
from clickweave.functions.times import day_of, seconds_interval
from clickweave.operators.events import LATE_SECONDS, is_late, timestamped_events
from clickweave.operators.history import change_rejection_reason
from clickweave.operators.sessions import aggregate_time_slots, merge_spans
from clickweave.schema import EVENT_COLUMNS, GAP_SECONDS, SCORE_KEY

CANDIDATE_TOLERANCES = (60, 600, 3600, 21_600, 86_400)


def build_quality_report(
    deliveries: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Count deliveries per arrival day for each data quality issue that affects sessionization.

    A delivery counts as a duplicate (``repeats``) if the same event was already received on any day.
    """
    is_missing_key = (coalesce("category", lit("")) == "") | (
        coalesce("user_id", lit("")) == ""
    )
    issue_counts = deliveries.groupBy(day_of("received_at").alias("day")).agg(
        count("*").alias("deliveries"),
        count_if(is_missing_key).alias("missing_key"),
        count_if(col("event_time").isNull()).alias("missing_time"),
        count_if(is_late(late_seconds)).alias("late"),
        count_if(col("event_time") > col("received_at")).alias("ahead"),
    )
    first_arrivals = deliveries.groupBy(*EVENT_COLUMNS).agg(
        day_of(F.min("received_at")).alias("day")
    )
    unique_counts = first_arrivals.groupBy("day").agg(count("*").alias("originals"))
    duplicate_count = col("deliveries") - coalesce("originals", lit(0))
    return (
        issue_counts.join(unique_counts, "day", "left")
        .withColumn("repeats", duplicate_count)
        .drop("originals")
    )


def build_tolerance_report(
    deliveries: DataFrame,
    tolerances: Sequence[int] = CANDIDATE_TOLERANCES,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Report per category what a stream would drop at each tolerance between event time and arrival time.

    ``rejected_events`` exceed the tolerance in either direction; ``affected_sessions`` contain at least one of them.
    """
    time_diff = col("distance")
    events = timestamped_events(
        deliveries.withColumn("distance", F.abs(col("received_at") - col("event_time")))
    )
    column_names = {tolerance: f"beyond_{tolerance}" for tolerance in tolerances}
    rejected_counts = [
        count_if(time_diff > seconds_interval(tolerance)).alias(name)
        for tolerance, name in column_names.items()
    ]
    slots = aggregate_time_slots(events, width=gap, measures=rejected_counts)
    sessions = merge_spans(
        slots,
        gap=gap,
        measures=[F.sum(name).alias(name) for name in column_names.values()],
    )

    def build_metrics(tolerance: int) -> Column:
        return struct(
            lit(tolerance).alias("tolerance_seconds"),
            F.sum("events").alias("events"),
            F.sum(column_names[tolerance]).alias("rejected_events"),
            count("*").alias("sessions"),
            count_if(col(column_names[tolerance]) > 0).alias("affected_sessions"),
        )

    reports = sessions.groupBy("category").agg(
        array(*map(build_metrics, tolerances)).alias("reports")
    )
    return reports.select("category", inline("reports"))


def build_change_feed_report(changes: DataFrame) -> DataFrame:
    """Count a change feed's total, ``invalid``, duplicate (``repeats``) and ``stale`` deliveries per arrival day.

    A valid change is stale if it arrives after a newer change to the same record, which a blind upsert would
    overwrite. Changes are sorted per record and day, then compared with the high-water mark of earlier days too.
    """
    with_day = changes.withColumn("day", day_of("received_at"))
    daily_counts = with_day.groupBy("day").agg(
        count("*").alias("deliveries"),
        count(change_rejection_reason()).alias("invalid"),
    )
    first_arrival_aggs = F.min("received_at").alias("received_at"), F.min("day").alias(
        "day"
    )
    valid_changes = (
        with_day.filter(change_rejection_reason().isNull())
        .groupBy("change_no", *SCORE_KEY)
        .agg(*first_arrival_aggs)
    )
    running_max = F.max("change_no").over(
        Window.partitionBy(*SCORE_KEY, "day").orderBy("received_at", "change_no")
    )
    prior_days_window = (
        Window.partitionBy(*SCORE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max = valid_changes.groupBy(*SCORE_KEY, "day").agg(
        F.max("change_no").alias("newest")
    )
    high_water_marks = daily_max.select(
        *SCORE_KEY, "day", F.max("newest").over(prior_days_window).alias("known")
    )
    unique_counts = (
        valid_changes.join(high_water_marks, [*SCORE_KEY, "day"])
        .withColumn("known", greatest("known", running_max))
        .groupBy("day")
        .agg(
            count("*").alias("originals"),
            count_if(col("change_no") < col("known")).alias("stale"),
        )
    )
    duplicate_count = col("deliveries") - col("invalid") - col("originals")
    return (
        daily_counts.join(unique_counts, "day", "left")
        .fillna(0)
        .select(*daily_counts.columns, duplicate_count.alias("repeats"), "stale")
    )


def reconcile(
    old: DataFrame, new: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Return both tables' row counts and whether their ``columns`` are ``identical``, for each value of ``by``.

    The checksum is a sum of 64-bit row hashes, so it ignores row order but counts duplicates. Only the aggregates
    are shuffled, so finding the partitions that need a delta costs about one scan.
    """
    checksum = fingerprint(*columns).cast("decimal(20,0)")
    negated_old = old.select(
        by, lit(False).alias("is_new"), (-checksum).alias("checksum")
    )
    return (
        negated_old.union(new.select(by, lit(True), checksum))
        .groupBy(by)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
            (F.sum("checksum") == 0).alias("identical"),
        )
    )
