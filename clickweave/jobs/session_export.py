"""Export sessionized events as CSV files partitioned by session start date."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickweave.functions.times import day_of
from clickweave.operators.events import timestamped_events
from clickweave.operators.sessions import add_session_bounds
from clickweave.schema import EVENT_COLUMNS, GAP_SECONDS
from clickweave.sources import files

# In quoted fields, quotes and backslashes are backslash-escaped. Whitespace and line breaks are preserved.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_sessions(
    events: DataFrame, output: str, gap: int = GAP_SECONDS
) -> DataFrame:
    """Replace the CSV export in ``output/sessions`` and read it back. Empty strings are returned as null.

    The export uses plain ``session_day=<date>`` partitions; a session that spans midnight is written entirely to
    its start date's partition. Data is written to a hidden staging directory and then renamed into place. The
    previous export is kept as ``_superseded-<id>``, which readers of ``output`` ignore.
    """
    spark = events.sparkSession
    run_id = uuid.uuid4().hex
    export_path = f"{output}/sessions"
    staging_path = f"{output}/_draft-{run_id}"
    enriched_df = add_session_bounds(
        timestamped_events(events).select(*EVENT_COLUMNS), gap=gap
    )
    export_df = enriched_df.select(
        day_of("session_start").alias("session_day"), col("*")
    )
    export_df.hint("rebalance", "session_day").write.partitionBy("session_day").options(
        **CSV_OPTIONS
    ).csv(staging_path)
    if files.exists(spark, export_path):
        files.rename(spark, export_path, f"{output}/_superseded-{run_id}")
    files.rename(spark, staging_path, export_path)
    return (
        spark.read.schema(export_df.schema)
        .options(**CSV_OPTIONS)
        .csv(export_path)
        .select(*export_df.columns)
    )
