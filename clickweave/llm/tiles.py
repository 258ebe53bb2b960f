"""Compare the members of hash buckets in bounded-size tiles, without emitting candidate pairs as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickweave.llm.batches import chunk_ranges, lengths_to_offsets, concat_ranges
from clickweave.llm.corpus import shuffle_partitions, with_group_aggregates

_PAIR_BATCH_SIZE = 1 << 15


def assign_tiles(entries: DataFrame, weight: Column) -> DataFrame:
    """Replicate entries into tiles so that each ``left``/``right`` pair in a ``bucket`` occurs in exactly one tile.

    Each entry has an ``id`` and may be on both sides. ``weight`` is the fraction of one tile side that it occupies.
    Oversized buckets are split into a grid of tiles. The result replaces ``bucket`` with ``tile``, and its ``left``
    and ``right`` flags apply within that tile.
    """
    split_counts = {
        f"{side}_parts": ceil(F.sum(when(col(side), weight)))
        for side in ("left", "right")
    }
    sized_df = with_group_aggregates(
        entries,
        "bucket",
        "id",
        "n_rows > 1 AND left_parts > 0 AND right_parts > 0",
        **split_counts,
    )
    height = col("left_parts")
    width = col("right_parts")
    row = pmod(F.hash("id"), height)
    column = pmod(F.hash("id"), width)
    row_cells = when(
        col("left"), sequence(row * width, (row + 1) * width - 1)
    ).otherwise(array())
    column_cells = when(
        col("right"), sequence(column, height * width - 1, width)
    ).otherwise(array())
    cell = col("cell")
    return sized_df.withColumn(
        "cell", explode(array_union(row_cells, column_cells))
    ).select(
        xxhash64("bucket", cell).alias("tile"),
        (col("left") & (floor(cell / width) == row)).alias("left"),
        (col("right") & (cell % width == column)).alias("right"),
        *entries.drop("bucket", "left", "right").columns,
    )


def repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by ``tile`` and sort each tile by ``id``.

    The explicit partition count prevents coalescing, since tiles cost more to process than their size suggests.
    """
    return df.repartition(shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "id"
    )


def tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's left/right pairs in chunks. ``batch`` must contain complete tiles."""
    tiles = batch["tile"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(batch[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    starts, ends = (
        np.searchsorted(tiles[right_rows], tiles[left_rows], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for low, high in chunk_ranges(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
        yield np.repeat(left_rows[low:high], counts[low:high]), right_rows[
            concat_ranges(starts[low:high], counts[low:high])
        ]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply union-find to pairs of rows in place. ``roots`` maps each row to the lowest row in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
