"""Skew-resistant row numbering, lag/lead and ranking that avoid sending an entire key or table to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clickweave.functions.times import floor_time, second_bit, seconds_interval
from clickweave.operators.nulls import null_safe_join
from clickweave.sources.scratch import materialize

# Keys with more than HOT_KEY_ROWS rows are sorted across multiple tasks, each handling up to about BLOCK_ROWS rows.
HOT_KEY_ROWS = 50_000
BLOCK_ROWS = 2_000_000

# Broadcast size limits. Any key outside the largest 10,000 holds less than 0.01% of the rows.
_BROADCAST_KEYS = 10_000
_BROADCAST_BLOCKS = 100_000

# Ratio of a time block's slide interval to its overlap with the next block.
BLOCK_TO_OVERLAP = 12

# Target rows per task for stages that buffer multiple copies of their rows in sorts and aggregations.
TASK_ROWS = 500_000

# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def task_count(df: DataFrame) -> int:
    """Return the task count for a memory-intensive stage. AQE sizes by compressed bytes and would use too few."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / TASK_ROWS),
    )


def with_row_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``row_position`` (1-based within ``keys``) and ``previous_row`` (the previous row's ``order_by`` columns).

    Rows are sorted ascending with nulls first, and ties are numbered arbitrarily. With no keys, the
    numbering is global. Non-skewed keys use a single window. Rows of hot keys are range-partitioned
    into evenly sized blocks (``tasks`` blocks, if set), and each block is then joined with the row offset
    and last row of the preceding blocks.
    """
    if not keys:
        return _sequence_in_blocks(
            df, keys, order_by, tasks or _block_count(df, df.count())
        )
    large_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > hot_key_rows)
    )
    hot_keys = materialize(large_keys.orderBy(desc("_rows")).limit(_BROADCAST_KEYS))
    hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
    if not hot_row_count:
        return _sequence_in_groups(df, keys, order_by)
    regular_rows, hot_rows = (
        null_safe_join(df, broadcast(hot_keys), keys, how) for how in ("anti", "semi")
    )
    numbered_hot_rows = _sequence_in_blocks(
        hot_rows, keys, order_by, tasks or _block_count(hot_rows, hot_row_count)
    )
    return _sequence_in_groups(regular_rows, keys, order_by).unionByName(
        numbered_hot_rows
    )


def _block_count(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / BLOCK_ROWS),
    )


def _sequence_in_groups(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    position = row_number().over(window).cast("long")
    # Lag each column separately: lagging a struct would duplicate its columns in every row being sorted.
    previous_row = struct(*(lag(name).over(window).alias(name) for name in order_by))
    return df.withColumns(
        {"row_position": position, "previous_row": when(position > 1, previous_row)}
    )


def _sequence_in_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_count: int
) -> DataFrame:
    # Salt with the input partition ID to spread duplicate rows; unlike a random salt, it is stable across task
    # retries. Range boundaries are sampled, so the blocks are materialized before being read twice.
    salted = df.withColumn("_origin", spark_partition_id())
    range_partitioned = salted.repartitionByRange(
        block_count, *keys, *order_by, "_origin"
    ).drop("_origin")
    # Record each block's last row while a task holds only that block. Taking the max of a struct later would
    # make Spark sort all the materialized blocks that a scan combines into one task.
    sorted_desc = range_partitioned.sortWithinPartitions(
        *keys, *order_by, ascending=False
    )
    last_row = when(
        monotonically_increasing_id() % _IDS_PER_PARTITION == 0, struct(*order_by)
    )
    blocks = materialize(
        sorted_desc.withColumns(
            {"_block": spark_partition_id(), "_block_end": last_row}
        )
    )
    group_keys = ["_block", *keys]

    counts = blocks.groupBy(*group_keys, "_block_end").agg(F.count("*").alias("_rows"))
    block_stats = counts.groupBy(*group_keys).agg(
        F.sum("_rows").alias("_rows"), F.max("_block_end").alias("_last")
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    block_offsets = block_stats.select(
        *group_keys,
        F.sum("_rows")
        .over(block_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_rows_before"),
        lag("_last").over(block_window).alias("_last_before"),
    ).filter(col("_rows_before").isNotNull())
    # Only a block's first key can continue from the previous block, so there is at most one offset row per block.
    if block_count <= _BROADCAST_BLOCKS:
        block_offsets = broadcast(block_offsets)

    locally_numbered = _sequence_in_groups(
        blocks.drop("_block_end").repartitionById(block_count, "_block"),
        group_keys,
        order_by,
    )
    joined = null_safe_join(locally_numbered, block_offsets, group_keys, "left")
    adjusted_columns = {
        "row_position": col("row_position") + coalesce("_rows_before", lit(0)),
        "previous_row": coalesce("previous_row", "_last_before"),
    }
    return joined.withColumns(adjusted_columns).drop(
        "_block", "_rows_before", "_last_before"
    )


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: int,
    following: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``neighbour``: the ``order_by`` columns of the key's previous row, or of its next row if ``following``.

    The first ``order_by`` column must be a timestamp. Rows ``within`` or more seconds apart are not neighbours,
    so each key can be split into overlapping time blocks that are processed independently. The result is
    partitioned by ``block`` and ``keys``, into ``tasks`` partitions if set. Deduplicate the input first, since
    duplicates fall in the same block.
    """
    time = col(order_by[0])
    slide_seconds = within * BLOCK_TO_OVERLAP
    blocks = df.withColumn(
        "block",
        F.window(time, f"{slide_seconds + within} seconds", f"{slide_seconds} seconds")[
            "start"
        ],
    )
    if tasks:
        blocks = blocks.repartition(tasks, "block", *keys)
    window = Window.partitionBy("block", *keys).orderBy(*order_by)
    neighbour_time = col("neighbour")[order_by[0]]
    if following:
        offset_fn = lead
        is_in_range = neighbour_time < time + seconds_interval(within)
        is_primary_block = time < col("block") + seconds_interval(slide_seconds)
    else:
        offset_fn = lag
        is_in_range = time < neighbour_time + seconds_interval(within)
        is_primary_block = time >= col("block") + seconds_interval(within)
    paired = blocks.withColumn(
        "neighbour", offset_fn(struct(*order_by)).over(window)
    ).filter(is_primary_block)
    return paired.withColumn("neighbour", when(is_in_range, col("neighbour")))


def with_time_rank(df: DataFrame, time: str, output_column: str) -> DataFrame:
    """Add the global dense rank of a non-null timestamp column with second precision.

    Avoids a global sort by building a bitmap of the seconds present in each minute; the rank is the number of set
    bits up to and including the row's second. Only the bitmaps (at most 1,440 per day) are sorted. Reads ``df`` twice.
    """
    with_minute = df.withColumn("_minute", floor_time(time, 60))
    bitmaps = with_minute.groupBy("_minute").agg(
        bit_or(second_bit(time)).alias("_seconds")
    )
    running_counts = materialize(
        bitmaps.withColumn(
            "_so_far", F.sum(bit_count("_seconds")).over(Window.orderBy("_minute"))
        )
    )
    bits_at_or_after = bit_count(col("_seconds").bitwiseAND(-second_bit(time)))
    return with_minute.join(running_counts, "_minute").select(
        *df.columns, (col("_so_far") - bits_at_or_after + 1).alias(output_column)
    )


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered in ``rank``.

    Spark applies the limit in each task before the shuffle, so no single task receives all rows of a large group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)
