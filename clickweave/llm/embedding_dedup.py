"""Near-duplicate detection for embeddings: lattice LSH generates candidate pairs and cosine similarity verifies them.

Identical vectors are collapsed into one weighted vector. Each pair is compared only in the first hash table where the
lower-id vector probes the other's cell, so links can be counted within tiles without materializing them as rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from clickweave.llm.batches import (
    Batches,
    map_batches,
    binary_to_matrix,
    matrix_to_binary,
    rebatch_by_key,
)
from clickweave.llm.corpus import (
    salted_join_groups,
    deduplicate_by_key,
    store,
    store_small,
)
from clickweave.llm.lattice import LatticeHash
from clickweave.llm.tiles import (
    repartition_by_tile,
    assign_tiles,
    tile_pairs,
    union_components,
)
from clickweave.operators.graphs import connected_components

# Approximate maximum number of vectors on each side of a tile.
TILE_VECTORS = 512

_VECTORS_AT_ONCE = 256

# Minimum distance used to size cells, so that rounding errors cannot separate vectors with the same direction.
_LEAST_DISTANCE = 1e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    index: LatticeHash = LatticeHash(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two ``embedding`` vectors of equal dimension are linked if their cosine similarity is at least ``threshold`` and
    they match on the ``within`` column, if given. There are no false positives; the default index has 99.9% recall at
    the threshold, and higher for closer pairs. A vector has no links if it is null, empty or zero, contains a null or
    non-finite value, or has a null in ``within``. Rows with a null id are dropped, and duplicate ids keep the vector
    that sorts first. Other columns are not read, and empty input gives an empty result.
    """
    scope = (
        when(col(within).isNotNull(), xxhash64(within))
        if within
        else lit(0).cast("long")
    )
    ids = col("vec_id").cast("long")
    values = col("embedding").cast("array<double>")
    vectors = deduplicate_by_key(
        embeddings.select(ids, values, scope.alias("scope")),
        "vec_id",
        "embedding",
        "scope",
    )
    valid_df = vectors.filter("scope IS NOT NULL AND size(embedding) > 0")
    valid_df = valid_df.withColumn("scope", xxhash64("scope", size("embedding")))

    distance = max(math.sqrt(2 - 2 * threshold), _LEAST_DISTANCE)
    schema = "vec_id long, fingerprint binary, vector binary, cells array<long>"
    hashed_df = store(
        map_batches(valid_df, _hash_vectors, schema, index=index, distance=distance)
    )
    by_fingerprint = hashed_df.groupBy("fingerprint")
    groups = store_small(
        by_fingerprint.agg(F.min("vec_id").alias("id"), count("*").alias("n_rows"))
    )
    distinct_df = (
        hashed_df.withColumnRenamed("vec_id", "id")
        .join(groups.drop("fingerprint"), "id")
        .drop("fingerprint")
    )

    matches = store(_search_similar_vectors(distinct_df, index, threshold))
    link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(
        matches.select(col("id").alias("a"), col("root").alias("b")), store_small
    )
    groups_with_roots = groups.join(roots.withColumnRenamed("node", "id"), "id", "left")
    group_stats = store_small(groups_with_roots.join(link_counts, "id", "left"))
    members = salted_join_groups(
        hashed_df.select("vec_id", "fingerprint"), group_stats, "fingerprint", "vec_id"
    )
    component_id = coalesce("root", "id", "vec_id")
    return vectors.join(members, "vec_id", "left").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("n_rows") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _search_similar_vectors(
    distinct_df: DataFrame, index: LatticeHash, threshold: float
) -> DataFrame:
    position = col("place")
    cells_per_table = index.probes + 1
    entries = distinct_df.select(
        "id", posexplode("cells").alias("place", "bucket")
    ).select(
        "bucket",
        "id",
        floor(position / cells_per_table).alias("table"),
        lit(True).alias("left"),
        (position % cells_per_table == 0).alias("right"),
    )
    tiles = repartition_by_tile(
        assign_tiles(entries, lit(1 / TILE_VECTORS)).join(distinct_df, "id")
    )
    return map_batches(
        tiles,
        _verify,
        "id long, n_links long, root long",
        tables=index.tables,
        threshold=threshold,
    )


def _split_by_length(batch: pa.RecordBatch, lengths: pa.Array) -> Batches:
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _hash_vectors(batches: Batches, index: LatticeHash, distance: float) -> Batches:
    chunks = (
        batch.slice(i, _VECTORS_AT_ONCE)
        for batch in batches
        for i in range(0, len(batch), _VECTORS_AT_ONCE)
    )
    for chunk in chunks:
        for rows in _split_by_length(chunk, pc.list_value_length(chunk["embedding"])):
            vectors = (
                rows["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), -1)
            )
            max_abs = np.abs(vectors).max(axis=1, keepdims=True)
            is_valid = (np.isfinite(max_abs) & (max_abs > 0)).ravel()
            if not is_valid.any():
                continue
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            vectors = np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1])
            scopes = rows["scope"].to_numpy()[is_valid, None]
            cells = index.cells(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True), distance
            )
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"].filter(is_valid),
                    "fingerprint": [
                        xxh3_128_digest(row)
                        for row in np.hstack([scopes, vectors.view(np.int64)])
                    ],
                    "vector": matrix_to_binary(vectors),
                    "cells": list(cells.reshape(len(vectors), -1) + scopes),
                }
            )


def _verify(batches: Batches, tables: int, threshold: float) -> Batches:
    for chunk in rebatch_by_key(batches, "tile"):
        for batch in _split_by_length(chunk, pc.binary_length(chunk["vector"])):
            yield _count_links(batch, tables, threshold)


def _count_links(
    batch: pa.RecordBatch, tables: int, threshold: float
) -> pa.RecordBatch:
    ids, weights, table_ids = (
        batch[name].to_numpy() for name in ("id", "n_rows", "table")
    )
    vectors = binary_to_matrix(batch["vector"], np.float64)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cells = (
        batch["cells"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), tables, -1)
        .transpose(1, 2, 0)
        .copy()
    )
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left_idx, right_idx in tile_pairs(batch):
        is_new_pair = ids[left_idx] < ids[right_idx]
        for table, probed in enumerate(cells):
            left_idx = left_idx[is_new_pair]
            right_idx = right_idx[is_new_pair]
            is_new_pair = (table_ids[left_idx] <= table) | (
                probed.take(left_idx, 1) != probed[0, right_idx]
            ).all(axis=0)
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
        dot_products = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
        is_match = (
            dot_products / np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])
            >= threshold
        )
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(n_links, left_idx, weights[right_idx])
        np.add.at(n_links, right_idx, weights[left_idx])
        union_components(roots, left_idx, right_idx)
    return pa.record_batch({"id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )
