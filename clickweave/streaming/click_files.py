"""Streaming ingestion of CSV click files from a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from clickweave.jobs.click_ingest import (
    LOADED,
    SKIPPED,
    ClickStore,
    classify_click_lines,
)
from clickweave.sources.csv_files import number_lines, with_file_splits
from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table
from clickweave.streaming.runner import run_streams, build_load_writer

_FILE_STATS_SCHEMA = "file_id string, skipped bigint, rejected bigint, loaded bigint, first_time timestamp_ntz, last_time timestamp_ntz"


def compute_file_stats(classified_lines: DataFrame) -> DataFrame:
    """Return each file's skipped, rejected and loaded line counts, and the event time range of its loaded lines."""
    outcome = col("outcome")
    loaded_time = when(outcome == LOADED, col("event_time"))
    return classified_lines.groupBy("file_id").agg(
        count_if(outcome == SKIPPED).alias("skipped"),
        count_if(~outcome.isin(SKIPPED, LOADED)).alias("rejected"),
        count_if(outcome == LOADED).alias("loaded"),
        F.min(loaded_time).alias("first_time"),
        F.max(loaded_time).alias("last_time"),
    )


def watch_click_files(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new file in ``source`` once with the batch ingest logic, and return the ``accounts`` stats table."""
    store = ClickStore(spark, output)
    file_stats = Table(spark, f"{output}/accounts", schema=_FILE_STATS_SCHEMA)

    def process_batch(lines: DataFrame, load_id: str) -> None:
        classified_lines = materialize(classify_click_lines(number_lines(lines)))
        store.add(classified_lines, load_id)
        file_stats.append(compute_file_stats(classified_lines), load_id)

    text_df = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).text(source)
    run_streams(
        spark,
        output,
        {"accounts": build_load_writer(with_file_splits(text_df), process_batch)},
        every,
    )
    return file_stats.read()
