"""Attribution of cart additions to products viewed earlier in the same session."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickweave.functions.times import floor_time
from clickweave.operators.nulls import filter_not_null
from clickweave.operators.products import PRODUCT_KEY
from clickweave.operators.sessions import attach_sessions, build_gap_sessions
from clickweave.schema import GAP_SECONDS, SESSION, SESSION_KEY
from clickweave.sources.scratch import materialize


def attribute_carts(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return each product's ``carts`` count and its first-touch, last-touch and linear attribution credit.

    A cart addition's touchpoints are the session's views up to and including its second, ordered by time and
    product. If there are none, the added product gets the credit. Cart additions are never joined to views:
    a view's linear credit is a running sum over subsequent cart additions.
    """
    event_type = col("event_type")
    product_events = filter_not_null(events, "product").filter(
        event_type.isin("view", "cart_add")
    )
    count_exprs = count_if(event_type == "view").alias("views"), count_if(
        event_type == "cart_add"
    ).alias("carts")
    event_counts = product_events.groupBy(*SESSION_KEY, "event_time", "product").agg(
        *count_exprs
    )
    sessionized = attach_sessions(
        event_counts, build_gap_sessions(events, gap=gap), how="inner"
    )
    touchpoint = when(col("views") > 0, struct("event_time", "product"))
    activity = sessionized.select(
        struct(*SESSION).alias("session"), *PRODUCT_KEY, "event_time", "views", "carts"
    )

    with_touches = _with_running_aggregates(
        activity,
        asc,
        touches=(F.sum, col("views")),
        first=(F.min, touchpoint),
        last=(F.max, touchpoint),
    )
    with_shares = _with_running_aggregates(
        with_touches, desc, share=(F.sum, try_divide("carts", "touches"))
    )

    carts = col("carts")
    zero = lit(0).cast("long")
    linear_credit = when(col("touches") == 0, carts).otherwise(
        col("views") * zeroifnull("share")
    )
    product_row = col("product"), carts, zero, zero, linear_credit
    first_touch_row = coalesce("first.product", "product"), zero, carts, zero, lit(0.0)
    last_touch_row = coalesce("last.product", "product"), zero, zero, carts, lit(0.0)
    measures = "carts", "first_credit", "last_credit", "even_credit"
    credits = with_shares.filter((carts > 0) | (linear_credit > 0)).select(
        "category",
        stack(lit(3), *product_row, *first_touch_row, *last_touch_row).alias(
            "product", *measures
        ),
    )
    return credits.groupBy(*PRODUCT_KEY).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _with_running_aggregates(
    df: DataFrame,
    sort_order: Callable[[str], Column],
    **measures: tuple[Callable, Column]
) -> DataFrame:
    """Add running sums, minima or maxima per ``session`` by time. Session-wide windows read only hourly aggregates."""
    values = {name: value for name, (_, value) in measures.items()}
    bucketed = materialize(
        df.withColumns({"hour": floor_time("event_time", 3600), **values})
    )
    hourly_aggs = bucketed.groupBy("session", "hour").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items())
    )
    prior_hours_window = (
        Window.partitionBy("session")
        .orderBy(sort_order("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = hourly_aggs.withColumns(
        {
            name: agg_fn(name).over(prior_hours_window)
            for name, (agg_fn, _) in measures.items()
        }
    )

    # Seed each hour with the aggregate of the preceding hours, as a row with a null event_time.
    seeded = bucketed.unionByName(carryover, allowMissingColumns=True)
    running_window = Window.partitionBy("session", "hour").orderBy(
        col("event_time").isNotNull(), sort_order("event_time")
    )
    running_aggs = {
        name: agg_fn(name).over(running_window)
        for name, (agg_fn, _) in measures.items()
    }
    return filter_not_null(seeded.withColumns(running_aggs), "event_time")
