"""Jobs for CSV score snapshots: flag the latest records, compare snapshots and ingest them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from clickweave.operators.snapshots import (
    MOST_RECENT,
    mark_latest,
    compute_snapshot_delta,
)
from clickweave.schema import SCORE_FIELDS, SCORE_KEY
from clickweave.sources.csv_files import (
    is_data_line,
    read_lines,
    read_scores,
    split_lines,
    cast_columns,
)
from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table

_LINEAGE_COLUMNS = ("file_id", "line_no")


def mark_most_recent(
    spark: SparkSession, source: str, side: str | None = None
) -> DataFrame:
    """Flag all records on each user's latest date in ``status_all``, and the last in file order in ``status_single``.

    ``side`` selects one snapshot when ``source`` contains several.
    """
    lines = read_lines(spark, source, {"side": side} if side else None).filter(
        is_data_line()
    )
    records = cast_columns(split_lines(lines, list(SCORE_FIELDS)), SCORE_FIELDS)
    flagged_df = mark_latest(
        materialize(records.select(*_LINEAGE_COLUMNS, *SCORE_FIELDS)),
        status="status_all",
    )
    return mark_latest(
        flagged_df, tiebreak=_LINEAGE_COLUMNS, status="status_single"
    ).drop(*_LINEAGE_COLUMNS)


def compare_snapshots(
    spark: SparkSession, old: str, new: str, keys: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Find the records inserted, updated and deleted between the ``old`` and ``new`` snapshots.

    Both paths may be the same if the lines there are labelled with their ``side``.
    """
    return compute_snapshot_delta(
        read_scores(spark, old, {"side": "old"}),
        read_scores(spark, new, {"side": "new"}),
        keys,
    )


def classify_score_lines(lines: DataFrame) -> DataFrame:
    """Assign each data line an ``outcome``: ``loaded``, ``superseded`` by a later line, or a rejection reason."""
    fields = split_lines(lines.filter(is_data_line()), list(SCORE_FIELDS))
    typed_df = cast_columns(
        fields.withColumn("has_score", col("score").isNotNull()), SCORE_FIELDS
    )
    rejection_reason = (
        when(~col("complete"), "field_count")
        .when(col("user_id").isNull() | col("score_date").isNull(), "bad_key")
        .when(col("has_score") & col("score").isNull(), "bad_score")
    )
    value_columns = [
        when(col("fault").isNull(), col(name)).alias(name) for name in SCORE_FIELDS
    ]
    validated_df = materialize(
        typed_df.withColumn("fault", rejection_reason).select(
            *_LINEAGE_COLUMNS, "side", "fault", *value_columns, "line_text"
        )
    )
    flagged_df = mark_latest(validated_df, ["side", *SCORE_KEY], "file_id", ["line_no"])
    outcome = coalesce(
        "fault", when(col("status") == MOST_RECENT, "loaded").otherwise("superseded")
    )
    return flagged_df.select(
        *_LINEAGE_COLUMNS, "side", outcome.alias("outcome"), *SCORE_FIELDS, "line_text"
    )


def ingest_scores(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each ``side`` in ``source`` as a snapshot deduplicated by key, quarantining invalid and superseded lines.

    A rerun overwrites both tables. Returns every stored line with its outcome.
    """
    lines = read_lines(spark, source)
    if "side" not in lines.columns:
        raise ValueError(
            f"the files of each snapshot must lie in a folder like {source}/side=old"
        )
    classified_df = classify_score_lines(lines)
    is_loaded = col("outcome") == "loaded"
    snapshots = Table(spark, f"{output}/snapshots", "snapshot")
    quarantine = Table(spark, f"{output}/quarantine")
    snapshots.replace(
        classified_df.filter(is_loaded)
        .drop("outcome", "line_text")
        .withColumn("snapshot", col("side"))
    )
    quarantine.replace(
        classified_df.filter(~is_loaded).withColumnRenamed("outcome", "reason")
    )
    loaded_df = snapshots.read().select(
        *_LINEAGE_COLUMNS, "side", lit("loaded").alias("outcome"), *SCORE_FIELDS
    )
    return loaded_df.union(
        quarantine.read().select(*_LINEAGE_COLUMNS, "side", "reason", *SCORE_FIELDS)
    )
