"""Streaming view-to-cart conversion: track each view until it converts or its conversion window expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, collect_set, explode

from clickweave.functions.times import floor_time, seconds_interval
from clickweave.operators.events import timestamped_events
from clickweave.operators.nulls import filter_not_null
from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table
from clickweave.streaming.clicks import filter_accepted_events, get_batch_watermark
from clickweave.streaming.runner import run_streams, build_load_writer

_CONVERSION_KEY = ("category", "user_id", "product")
_VIEWS_SCHEMA = "category string, user_id string, product string, view_time timestamp_ntz, cart_time timestamp_ntz"


def compute_view_conversions(events: DataFrame, within: int) -> DataFrame:
    """Return each view with its first matching cart add in ``[view_time, view_time + within seconds)``, if any."""
    event_type = col("event_type")
    event_time = col("event_time")
    view_time = col("view_time")
    bucketed = events.withColumn("slot", floor_time("event_time", within))
    candidate_buckets = explode(array("slot", col("slot") - seconds_interval(within)))
    carts = bucketed.filter(event_type == "cart_add").withColumn(
        "slot", candidate_buckets
    )
    cart_times = carts.groupBy(*_CONVERSION_KEY, "slot").agg(
        collect_set(event_time).alias("times")
    )
    views = bucketed.filter(event_type == "view").select(
        *_CONVERSION_KEY, "slot", event_time.alias("view_time")
    )
    first_cart_time = array_min(
        F.filter(
            "times",
            lambda ts: (ts >= view_time) & (ts < view_time + seconds_interval(within)),
        )
    )
    return views.join(cart_times, [*_CONVERSION_KEY, "slot"], "left").select(
        *_CONVERSION_KEY, view_time, first_cart_time.alias("cart_time")
    )


def follow_views(
    deliveries: DataFrame, output: str, within: int = 300, every: str | None = None
) -> DataFrame:
    """Append each distinct view to the ``views`` table once its outcome is final, and return the table.

    The ``pending`` table buffers roughly the last hour of views and cart adds, which may still match a late event.
    """
    spark = deliveries.sparkSession
    views = Table(spark, f"{output}/views", schema=_VIEWS_SCHEMA)
    pending = Table(spark, f"{output}/pending")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_events = filter_not_null(
            timestamped_events(filter_accepted_events(batch)), *_CONVERSION_KEY
        ).filter(col("event_type").isin("view", "cart_add"))
        events = materialize(pending.along_with(new_events).distinct())
        cutoff_time = get_batch_watermark(batch) - seconds_interval(within)
        views.append(
            compute_view_conversions(events, within).filter(
                col("view_time") <= cutoff_time
            ),
            load_id,
        )
        # Commit the pending events last, so a retried batch finalizes the same views.
        pending.replace(events.filter(col("event_time") > cutoff_time), load_id)

    run_streams(
        spark, output, {"views": build_load_writer(deliveries, process_batch)}, every
    )
    return views.read()
