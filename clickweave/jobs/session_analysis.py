"""Main job: sessionize CSV click files by inactivity gap and by product change, then report on each category."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from clickweave.functions.durations import BAND_LABELS
from clickweave.functions.times import to_utc
from clickweave.operators.breaks import events_and_change_sessions
from clickweave.operators.events import timestamped_events
from clickweave.operators.metrics import (
    average_duration,
    duration_bands,
    median_duration,
)
from clickweave.operators.ordering import with_time_rank
from clickweave.operators.products import aggregate_time_by_product, top_products
from clickweave.operators.sessions import attach_sessions, build_gap_sessions
from clickweave.schema import EVENT_COLUMNS, EVENT_FIELDS, GAP_SECONDS, SHOP_TIME_ZONE
from clickweave.sources.csv_files import read_fields, cast_columns
from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table

_REPORTS = {
    "mean_durations": average_duration,
    "median_durations": median_duration,
    "duration_bands": duration_bands,
}
_BAND_COLUMNS = ("short_sessions", "medium_sessions", "long_sessions")


def analyse_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    zone: str = SHOP_TIME_ZONE,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Write the enriched events and four reports, and return a summary with one row per category.

    Timestamps are read as local time in ``zone`` and stored in UTC. Each table under ``output`` is also registered
    as a temporary view: ``gap_session_events``, ``product_session_events``, ``mean_durations``,
    ``median_durations``, ``duration_bands`` and ``top_products``. Raw records are registered as ``click_records``.
    """
    records = read_fields(spark, source, EVENT_COLUMNS)
    records.createOrReplaceTempView("click_records")
    events = materialize(
        timestamped_events(cast_columns(records, EVENT_FIELDS)).withColumn(
            "event_time", to_utc("event_time", zone)
        )
    )
    # The two sessionizations are independent, so run them concurrently to overlap their small stages.
    with ThreadPoolExecutor(1) as pool:
        ranking_future = pool.submit(
            inheritable_thread_target(spark)(_analyse_products), events, output, gap
        )
        return _build_overview(
            *_analyse_durations(events, output, gap), ranking_future.result()
        )


def _write_report(df: DataFrame, output: str, name: str) -> DataFrame:
    table = Table(df.sparkSession, f"{output}/{name}")
    table.replace(df)
    stored_df = table.read()
    stored_df.createOrReplaceTempView(name)
    return stored_df


def _analyse_durations(events: DataFrame, output: str, gap: int) -> list[DataFrame]:
    sessions = materialize(build_gap_sessions(events, gap=gap).drop("session_seq"))
    sessions_with_ids = with_time_rank(
        sessions.drop("events"), "session_end", "session_id"
    )
    _write_report(
        attach_sessions(events, sessions_with_ids), output, "gap_session_events"
    )
    return [
        _write_report(report_fn(sessions), output, name)
        for name, report_fn in _REPORTS.items()
    ]


def _analyse_products(events: DataFrame, output: str, gap: int) -> DataFrame:
    enriched_df, sessions = events_and_change_sessions(events, gap=gap)
    _write_report(enriched_df, output, "product_session_events")
    return _write_report(
        top_products(aggregate_time_by_product(sessions)), output, "top_products"
    )


def _build_overview(
    means: DataFrame, medians: DataFrame, bands: DataFrame, ranking: DataFrame
) -> DataFrame:
    band_counts = [
        F.sum(when(col("band") == label, col("sessions")).otherwise(0))
        for label in BAND_LABELS
    ]
    ranked_products = sort_array(
        collect_list(when(col("rank").isNotNull(), struct("rank", "product")))
    )["product"]
    reports = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (means, medians, bands, ranking),
    )
    return reports.groupBy("category").agg(
        *(F.max(name).alias(name) for name in ("average_time", "median")),
        *(
            session_count.alias(name)
            for name, session_count in zip(_BAND_COLUMNS, band_counts, strict=True)
        ),
        ranked_products.alias("top_products"),
    )
