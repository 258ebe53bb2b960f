"""Validate CSV click files and load them into an event table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from clickweave.functions.hashing import checksum
from clickweave.functions.times import day_of
from clickweave.schema import EVENT_COLUMNS, EVENT_FIELDS
from clickweave.sources.csv_files import (
    is_data_line,
    read_lines,
    split_lines,
    cast_columns,
)
from clickweave.sources.scratch import materialize
from clickweave.sources.table import LoadConflictError, Table

LOADED, SKIPPED = "loaded", "skipped"


def classify_click_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and an ``outcome``: skipped, loaded, or a rejection reason.

    Only rejected lines keep their raw text.
    """
    outcome = (
        when(~is_data_line(), SKIPPED)
        .when(~col("complete"), "field_count")
        .when(col("category").isNull() | col("user_id").isNull(), "missing_key")
        .when(col("event_time").isNull(), "bad_time")
        .otherwise(LOADED)
    )
    classified_df = cast_columns(
        split_lines(lines, EVENT_COLUMNS), EVENT_FIELDS
    ).withColumn("outcome", outcome)
    rejected_text = when(~col("outcome").isin(LOADED, SKIPPED), col("line_text"))
    return classified_df.select(
        "file_id",
        "line_no",
        "outcome",
        *EVENT_COLUMNS,
        rejected_text.alias("line_text"),
    )


class ClickStore:
    """Stores valid click lines in the ``events`` table and rejected lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        self.events = Table(spark, f"{output}/events", "event_day")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def add(self, classified_df: DataFrame, load_id: str) -> None:
        """Append classified lines. Appends are idempotent per table and load, so a rerun writes only missing data."""
        valid_df = classified_df.filter(col("outcome") == LOADED).withColumn(
            "event_day", day_of("event_time")
        )
        self.events.append(valid_df.drop("outcome", "line_text"), load_id)
        rejected_df = classified_df.filter(~col("outcome").isin(LOADED, SKIPPED))
        self.quarantine.append(
            rejected_df.select(
                "file_id", "line_no", "line_text", col("outcome").alias("reason")
            ),
            load_id,
        )

    def outcomes(self) -> DataFrame:
        """Return every stored line with its outcome and, if it was loaded, its fields."""
        loaded_df = self.events.read().select(
            "file_id", "line_no", lit(LOADED).alias("outcome"), *EVENT_COLUMNS
        )
        rejected_df = self.quarantine.read().select(
            "file_id", "line_no", col("reason").alias("outcome")
        )
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def ingest_clicks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest new files from ``source`` into the tables under ``output`` and return every stored line's outcome.

    The ``files`` manifest table assigns each file to a load before its lines are written, so an interrupted load
    resumes with the same files. Raises ``LoadConflictError`` if a registered file has changed, or was removed
    before its load completed.
    """
    store = ClickStore(spark, output)
    manifest = Table(spark, f"{output}/files")
    classified_df = materialize(classify_click_lines(read_lines(spark, source)))
    new_files = source_files = materialize(
        classified_df.groupBy("file_id").agg(
            checksum(*classified_df.columns).alias("checksum")
        )
    )
    if manifest.exists():
        known_files = (
            manifest.read()
            .withColumnRenamed("checksum", "taken")
            .join(source_files, "file_id", "left")
        )
        is_pending = ~col("load").isin(store.quarantine.loads())
        if conflict := known_files.filter(
            coalesce(col("checksum") != col("taken"), is_pending)
        ).first():
            raise LoadConflictError(
                f"file {conflict.file_id} has changed, or has gone before its load was finished"
            )
        new_files = source_files.join(manifest.read(), "file_id", "anti")
    if not manifest.exists() or not new_files.isEmpty():
        new_load_id = f"files-{len(manifest.loads())}"
        manifest.append(new_files.withColumn("load", lit(new_load_id)), new_load_id)

    completed_loads = set(store.quarantine.loads())
    for load_id in manifest.loads():
        if load_id not in completed_loads:
            store.add(
                classified_df.join(
                    manifest.read().filter(col("load") == load_id), "file_id", "semi"
                ),
                load_id,
            )
    return store.outcomes()
