"""Publish the delta of each full snapshot as it arrives.

A snapshot spans many files and must never be compared while partially written. The producer therefore writes it
to ``exports/export_date=<date>`` in the inbox first, then adds a marker file containing the date to ``ready``.
The stream reads these ready markers, which must arrive in date order: a marker that arrives after a newer
snapshot has been published fails the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from clickweave.operators.history import build_changelog
from clickweave.schema import DELETED, INSERTED, SCORE_KEY, UNCHANGED, UPDATED
from clickweave.sources import files
from clickweave.sources.table import LoadConflictError, Table
from clickweave.sources.warehouse import TABLES
from clickweave.streaming.runner import run_streams, build_load_writer

_CHANGE_COUNTS_SCHEMA = "export_date date, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


def deliver_exports(exports: DataFrame, inbox: str) -> None:
    """Write snapshots and their ready markers to an inbox. They must be newer than all previous snapshots."""
    spark = exports.sparkSession
    exports.hint("rebalance", "export_date").write.parquet(
        f"{inbox}/exports", "append", "export_date"
    )
    ready_days = files.list_names(spark, f"{inbox}/ready")
    for partition_dir in files.list_names(spark, f"{inbox}/exports"):
        day = partition_dir.removeprefix("export_date=")
        if day not in ready_days:
            files.publish_text(spark, f"{inbox}/ready/{day}", day)


def count_changes(exports: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged keys in each export."""
    key_counts = exports.groupBy("export_date").agg(
        count_distinct(*SCORE_KEY).alias("keys")
    )
    change_counts = (
        changes.groupBy("export_date")
        .pivot("status", [INSERTED, UPDATED, DELETED])
        .count()
    )
    unchanged = col("keys") - col(INSERTED) - col(UPDATED)
    return (
        key_counts.join(change_counts, "export_date", "left")
        .fillna(0)
        .withColumn(UNCHANGED, unchanged)
        .drop("keys")
    )


def publish_deltas(
    spark: SparkSession,
    inbox: str,
    output: str,
    exports_per_batch: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Append each snapshot's changes to the ``deltas`` table and its change counts to ``counts``. Return ``counts``.

    The ``latest`` table stores the most recent snapshot, so the inbox does not need to retain it.
    """
    deltas = Table(spark, f"{output}/deltas", "export_date")
    counts = Table(spark, f"{output}/counts", schema=_CHANGE_COUNTS_SCHEMA)
    latest = Table(spark, f"{output}/latest")
    export_date = col("export_date")

    def publish_batch(markers: DataFrame, _: str) -> None:
        max_day = markers.agg(F.max("value")).first()[0]
        last_published = max(latest.loads(), default="")
        older_markers = markers.filter(col("value") < last_published)
        if late_marker := older_markers.join(
            counts.read(), col("value") == export_date.cast("string"), "anti"
        ).first():
            raise LoadConflictError(
                f"the snapshot of {late_marker.value} was announced after that of {last_published}"
            )
        days = [
            day
            for day in files.list_names(spark, f"{inbox}/ready")
            if last_published < day <= max_day
        ]
        if not days:
            return
        snapshots = (
            spark.read.schema(TABLES["score_exports"])
            .parquet(f"{inbox}/exports")
            .filter(export_date.isin(days))
        )
        deltas.append(
            build_changelog(latest.along_with(snapshots)).filter(
                export_date.isin(days)
            ),
            max_day,
        )
        counts.append(count_changes(snapshots, deltas.read(days)), max_day)
        # Commit the snapshot last so that a replayed batch is compared with the same previous snapshot.
        latest.replace(snapshots.filter(export_date == max_day), max_day)

    markers = spark.readStream.option("maxFilesPerTrigger", exports_per_batch).text(
        f"{inbox}/ready/*"
    )
    run_streams(
        spark, output, {"deltas": build_load_writer(markers, publish_batch)}, every
    )
    return counts.read()
