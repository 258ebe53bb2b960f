"""Number or sessionize events read directly from CSV click files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickweave.operators.nulls import filter_not_null
from clickweave.operators.ordering import with_row_sequence
from clickweave.operators.sessions import (
    attach_sessions,
    build_gap_sessions,
    with_unique_ids,
)
from clickweave.schema import EVENT_COLUMNS, GAP_SECONDS, SESSION_BOUNDS, SESSION_KEY
from clickweave.sources.csv_files import (
    resolve_header_names,
    is_data_line,
    read_events,
    read_lines,
    split_lines,
)
from clickweave.sources.scratch import materialize

_PAYLOAD_COLUMNS = ("product", "event_type")


def number_events(
    spark: SparkSession, source: str, view: str = "raw_clicks"
) -> DataFrame:
    """Add a row number ``rnm`` per user and category, ordered by raw timestamp string and then file order.

    Also registers the raw records as the temporary view ``view``, using the column names from the CSV header.
    """
    lines = read_lines(spark, source)
    records = split_lines(lines.filter(is_data_line()), EVENT_COLUMNS)
    records = materialize(records.select(*EVENT_COLUMNS, "file_id", "line_no"))
    records.select(*EVENT_COLUMNS).toDF(
        *resolve_header_names(lines, EVENT_COLUMNS)
    ).createOrReplaceTempView(view)
    numbered_df = with_row_sequence(
        records, SESSION_KEY, ["event_time", "file_id", "line_no"]
    )
    return numbered_df.select(*EVENT_COLUMNS, col("row_position").alias("rnm"))


def _read_attributed_events(spark: SparkSession, source: str) -> DataFrame:
    """Read timestamped events, setting the payload columns to null where the user or category is missing."""
    has_session_key = col("category").isNotNull() & col("user_id").isNotNull()
    events = filter_not_null(read_events(spark, source), "event_time")
    return events.withColumns(
        {name: when(has_session_key, col(name)) for name in _PAYLOAD_COLUMNS}
    )


def _with_numbered_sessions(events: DataFrame, gap: int) -> DataFrame:
    events = materialize(events)
    sessions = build_gap_sessions(events, gap=gap).select(*SESSION_KEY, *SESSION_BOUNDS)
    return attach_sessions(events, with_unique_ids(sessions, first=0), how="inner")


def sessionize_records(
    spark: SparkSession, source: str, gap: int = GAP_SECONDS
) -> DataFrame:
    """Add the session start, end and unique ID to each timestamped record, preserving fractional seconds."""
    enriched_df = _with_numbered_sessions(_read_attributed_events(spark, source), gap)
    return enriched_df.select(
        *SESSION_KEY, "event_time", *SESSION_BOUNDS, "session_id", *_PAYLOAD_COLUMNS
    )


def sessionize_distinct(
    spark: SparkSession, source: str, gap: int = GAP_SECONDS
) -> DataFrame:
    """Deduplicate timestamped records and add the session start, end and zero-based ID."""
    enriched_df = _with_numbered_sessions(
        _read_attributed_events(spark, source).distinct(), gap
    )
    return enriched_df.select(
        *SESSION_KEY, "event_time", "session_id", *SESSION_BOUNDS, *_PAYLOAD_COLUMNS
    )
