"""Start a job's streaming queries and await their termination."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickweave.sources.scratch import scratch_scope
from clickweave.sources.table import BATCH_PREFIX, Table

BatchWriter = Callable[[DataFrame, str], None]

_query_start_lock = threading.Lock()


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Apply the settings that a query copies at startup, and restore the session's configuration on exit."""
    # Merge sessions before the shuffle, so a hot key's task receives only a few sessions per input partition.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_streams(
    spark: SparkSession,
    output: str,
    writers: Mapping[str, DataStreamWriter],
    every: str | None,
    state_partitions: int | None = None,
) -> None:
    """Run named queries concurrently until all available input is processed.

    If ``every`` is a trigger interval such as ``1 minute``, they run indefinitely instead. If one query fails,
    the others are stopped and its error is raised. ``state_partitions`` defaults to the session's shuffle
    partition count and cannot be changed after a query's first start.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        with _query_start_lock, _stream_settings(spark, state_partitions):
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{output}/checkpoints/{name}"
                    )
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def build_file_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to Parquet files. The file sink's metadata log ensures exactly-once output."""
    return stream.writeStream.format("parquet").option("path", path)


def build_load_writer(stream: DataFrame, write_batch: BatchWriter) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``write_batch`` with a load id that is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            write_batch(batch, f"{BATCH_PREFIX}{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def build_stateful_load_writer(
    stream: DataFrame, table: Table, write_batch: BatchWriter
) -> DataStreamWriter:
    """Like :func:`build_load_writer`, but for a stateful stream.

    Spark saves state only if every batch is fully evaluated, so already committed batches go to the noop sink.
    """

    def write_or_discard(batch: DataFrame, load_id: str) -> None:
        if table.has_taken(load_id):
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, load_id)

    return build_load_writer(stream, write_or_discard)
