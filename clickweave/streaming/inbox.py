"""Read and write inboxes: landing directories that receive Parquet files in ``received_at`` order."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.types import StructType, TimestampNTZType

from clickweave.functions.times import timestamp_ntz_literal
from clickweave.sources import files

# Timestamp of the end-of-stream marker row. It advances every watermark past all real events.
END_OF_STREAM = "9999-12-31 00:00:00"

# Maximum number of replay partitions a task writes concurrently. Small row groups limit the task's buffer
# memory and let readers split a file across several tasks.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 4 << 20


def is_end_marker() -> Column:
    """Return a predicate matching the marker row written by :func:`close_inbox`."""
    return col("received_at") == timestamp_ntz_literal(END_OF_STREAM)


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the inbox as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def close_inbox(spark: SparkSession, folder: str) -> None:
    """Write the end-of-stream marker so that jobs flush their open sessions."""
    _build_end_marker(spark.read.parquet(folder)).write.mode("append").parquet(folder)


def _build_end_marker(df: DataFrame) -> DataFrame:
    marker_columns = [
        (
            timestamp_ntz_literal(END_OF_STREAM)
            if field.dataType == TimestampNTZType()
            else lit(None)
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in df.schema
    ]
    return df.sparkSession.range(1, numPartitions=1).select(*marker_columns)


def replay(
    history: DataFrame, folder: str, batches: int = 3, close: bool = False
) -> DataFrame:
    """Replay a stored table as a stream of at most ``batches`` micro-batches, using a new inbox at ``folder``.

    Use this to backfill a streaming job. Each batch covers one range of arrival times. The rows are written
    once, then moved into the inbox batch by batch. Every batch is padded to the same number of files, so the
    stream reads complete batches in order.
    """
    spark = history.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    staging = files.TemporaryFolder(spark, f"{folder}/_staging")
    df = history.union(_build_end_marker(history)) if close else history
    paths_by_batch = _write_arrival_ranges(df, f"{staging.path}/rows", batches) or [[]]
    history.limit(0).write.parquet(f"{staging.path}/filler")
    empty_parquet = files.read_bytes(
        spark, _list_paths(spark, f"{staging.path}/filler")[0]
    )
    files_per_batch = max(1, *map(len, paths_by_batch))
    for batch_id, paths in enumerate(paths_by_batch):
        now = files.await_clock_tick(spark, folder)
        targets = [
            f"{folder}/replay-{batch_id:05d}-{i:05d}.parquet"
            for i in range(files_per_batch)
        ]
        for path, target in zip(paths, targets):
            files.rename(spark, path, target)
            files.set_modification_time(spark, target, now)
        for target in targets[len(paths) :]:
            files.write_bytes_atomically(spark, target, empty_parquet)
    staging.remove()
    return read_inbox(spark, folder, history.schema, files_per_batch)


def _write_arrival_ranges(
    df: DataFrame, folder: str, num_ranges: int
) -> list[list[str]]:
    """Write up to ``num_ranges`` arrival-time partitions with similar row counts and return each one's file paths."""
    spark = df.sparkSession
    range_id = when(col("received_at").isNull(), 0)
    quantiles = percentile_approx(
        "received_at", [i / num_ranges for i in range(1, num_ranges + 1)]
    )
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    for i, upper_bound in enumerate(upper_bounds[:-1]):
        range_id = range_id.when(
            col("received_at") <= timestamp_ntz_literal(upper_bound), i
        )
    partitioned = df.withColumn("stretch_no", range_id.otherwise(num_ranges - 1))
    if num_ranges > _MAX_OPEN_FILES:
        partitioned = partitioned.hint("rebalance", "stretch_no")
    _write_unsorted(partitioned, folder, "stretch_no")
    return [
        paths
        for i in range(num_ranges)
        if (paths := _list_paths(spark, f"{folder}/stretch_no={i}"))
    ]


def _write_unsorted(df: DataFrame, folder: str, partition_by: str) -> None:
    """Write partitions concurrently, in a separate session so the setting does not affect other threads' writes."""
    spark = df.sparkSession
    write_session = df.sparkSession.newSession()
    view = f"replay_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            write_session.conf.set(key, value)
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES + 1
    )
    df.createGlobalTempView(view)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        view_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            folder, partitionBy=partition_by
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _list_paths(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in files.list_names(spark, folder)]
