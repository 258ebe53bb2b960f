"""Product-level session metrics: time spent, rankings, entries and exits, switches and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    lit,
    stack,
    struct,
)

from clickweave.functions.durations import duration
from clickweave.functions.times import week_of
from clickweave.operators.events import distinct_interactions, timestamped_events
from clickweave.operators.nulls import null_safe_join, filter_not_null
from clickweave.operators.ordering import top_n_per_group, with_neighbour
from clickweave.operators.sessions import (
    aggregate_time_slots,
    attach_sessions,
    build_gap_sessions,
)
from clickweave.operators.snapshots import compute_delta_from_union
from clickweave.schema import GAP_SECONDS, SESSION, SESSION_KEY
from clickweave.sources.scratch import materialize

PRODUCT_KEY = ("category", "product")


def aggregate_time_by_product(product_sessions: DataFrame) -> DataFrame:
    """Aggregate ``seconds`` and ``sessions`` per product, attributing each session's full duration to the product.

    Expects the output of :func:`clickweave.operators.breaks.change_sessions`.
    """
    return product_sessions.groupBy(*PRODUCT_KEY).agg(
        F.sum(duration()).alias("seconds"), F.count("*").alias("sessions")
    )


def top_products(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products per category by ``seconds``, breaking ties by product with nulls first."""
    ranked = top_n_per_group(totals, ["category"], [desc("seconds"), "product"], count)
    return ranked.select("category", "rank", "product", "seconds")


def compute_weekly_ranking_changes(
    product_sessions: DataFrame, count: int = 10
) -> DataFrame:
    """Return the products that entered, left or changed rank in a category's top ``count``, week over week.

    Weeks with no sessions in any category are omitted.
    """
    weekly = product_sessions.groupBy(
        *PRODUCT_KEY, week_of("session_start").alias("week")
    )
    totals = weekly.agg(F.sum(duration()).alias("seconds"))
    ranked = materialize(
        top_n_per_group(
            totals, ["category", "week"], [desc("seconds"), "product"], count
        )
    )
    # Each ranking is the new snapshot for its own week and the old snapshot for the following week.
    snapshot_columns = stack(
        lit(2), "week", lit(True), date_add("week", 7), lit(False)
    ).alias("week", "is_new")
    changes = compute_delta_from_union(
        ranked.select(*PRODUCT_KEY, "rank", snapshot_columns),
        ["category", "week", "product"],
        ["rank"],
    )
    return changes.join(ranked.select("week").distinct(), "week", "semi").select(
        *changes.columns
    )


def aggregate_session_products(
    events: DataFrame, gap: int = GAP_SECONDS, min_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per gap-based session and product, with ``first`` and ``last`` times and an ``events`` count.

    Also computes the minimum of each column in ``min_columns``. Events are pre-aggregated by time slot before
    being joined to sessions.
    """
    min_aggs = [F.min(name).alias(name) for name in min_columns]
    slots = aggregate_time_slots(
        events, [*SESSION_KEY, "product"], gap, measures=min_aggs
    )
    product_spans = slots.withColumnsRenamed(
        {"session_start": "first", "session_end": "last"}
    )
    sessions = build_gap_sessions(events, gap=gap).select(*SESSION, "session_end")
    return (
        attach_sessions(product_spans, sessions, time="first", how="inner")
        .groupBy(*SESSION, "session_end", "product")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            *min_aggs
        )
    )


def count_entries_and_exits(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count sessions, entries, exits and single-product sessions for each product.

    Events with a null product extend a session but never count as its entry or exit.
    """
    session_products = materialize(
        filter_not_null(aggregate_session_products(events, gap), "product").select(
            *SESSION, "product", "first", "last"
        )
    )
    endpoints = session_products.groupBy(*SESSION).agg(
        F.min(struct("first", "product"))["product"].alias("entry"),
        F.max(struct("last", "product"))["product"].alias("exit"),
        (F.count("*") == 1).alias("alone"),
    )
    unpivoted_endpoints = stack(lit(2), "entry", lit(True), "exit", lit(False)).alias(
        "product", "enters"
    )
    endpoint_counts = (
        endpoints.select("category", "alone", unpivoted_endpoints)
        .groupBy(*PRODUCT_KEY)
        .agg(
            count_if("enters").alias("entries"),
            count_if(~col("enters")).alias("exits"),
            count_if(col("enters") & col("alone")).alias("sole"),
        )
    )
    session_counts = session_products.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("sessions")
    )
    return null_safe_join(session_counts, endpoint_counts, PRODUCT_KEY, "left").fillna(
        0, ["entries", "exits", "sole"]
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null category, user, product and timestamp, truncating timestamps to seconds."""
    return timestamped_events(filter_not_null(events, *SESSION_KEY, "product"))


def extract_product_switches(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return one timestamped row per user switch from ``from_product`` to ``to_product`` in under ``gap`` seconds."""
    interactions = distinct_interactions(filter_complete_events(events))
    paired = with_neighbour(interactions, SESSION_KEY, ["event_time", "product"], gap)
    endpoints = col("neighbour.product").alias("from_product"), col("product").alias(
        "to_product"
    )
    transitions = paired.select(*SESSION_KEY, "event_time", *endpoints)
    return transitions.filter(col("from_product") != col("to_product"))


def count_product_switches(switches: DataFrame) -> DataFrame:
    """Count ``switches`` and distinct ``users`` per directed product pair, with its ``share`` of the source's switches."""
    counts = switches.groupBy("category", "from_product", "to_product").agg(
        F.count("*").alias("switches"), count_distinct("user_id").alias("users")
    )
    total_outgoing = F.sum("switches").over(
        Window.partitionBy("category", "from_product")
    )
    return counts.withColumn("share", col("switches") / total_outgoing)
