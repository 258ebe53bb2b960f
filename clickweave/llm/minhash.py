"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs if they share an LSH
band. Only the low bits of each MinHash value are stored, packed into bit planes, so a popcount estimates a pair's
similarity; pairs that pass this filter are then verified against their full shingle sets.

Buckets are searched in two passes. The first compares each member with its bucket's leader (the minimum id), which
connects a large duplicate cluster in linear time. The second compares members outside the leader's component with
all other members, so no edge is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    posexplode,
)
from xxhash import xxh3_128_digest

from clickweave.llm.batches import (
    Batches,
    map_batches,
    map_blocks,
    binary_to_matrix,
    matrix_to_binary,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from clickweave.llm.corpus import (
    salted_join_groups,
    store,
    store_small,
    document_texts,
    with_group_aggregates,
)
from clickweave.llm.tiles import (
    repartition_by_tile,
    assign_tiles,
    tile_pairs,
    union_components,
)
from clickweave.llm.words import rolling_hashes, mix64, word_hashes
from clickweave.operators.graphs import connected_components

# Approximate maximum number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 2048
TILE_SHINGLES = 1_000_000

_SHINGLES_AT_ONCE = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash sketch settings for near-duplicate detection.

    A pair exactly at ``threshold`` shares no band with probability ``(1 - threshold ** band_rows) ** bands`` (5e-8 by
    default), and is rejected by the similarity estimate with probability below ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    bits: int = 2
    miss_chance: float = 1e-7

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.bits) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` produces one shingle; a text with no words produces none.
        """
        hashes, offsets = word_hashes(pc.ascii_lower(texts))
        shingles = rolling_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(rolling_hashes(hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(doc_shingles[run_bounds(doc_shingles)[:-1]])
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH band keys and signature (``bits`` bit planes, each with one bit per MinHash value)."""
        seeds = mix64(np.arange(1, self.hash_count + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32)[:, None] | 1
        min_hashes = np.full((len(shingle_sets), self.hash_count), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            values = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_AT_ONCE):
                np.minimum(
                    row,
                    (multipliers * values[start : start + _SHINGLES_AT_ONCE]).min(
                        axis=1
                    ),
                    out=row,
                )
        # The low bits of a product are not random until they are mixed with the high bits.
        mixed_hashes = mix64(min_hashes ^ seeds)
        band_keys = (
            mixed_hashes.reshape(len(shingle_sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_planes = np.zeros(
            (len(shingle_sets), self.bits, math.ceil(self.hash_count / 64) * 64),
            np.uint8,
        )
        for bit in range(self.bits):
            bit_planes[:, bit, : self.hash_count] = mixed_hashes >> bit & 1
        return band_keys, np.packbits(bit_planes, axis=2).view(np.uint64).reshape(
            len(shingle_sets), -1
        )

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each signature pair, correcting for random low-bit collisions."""
        mismatches = np.bitwise_or.reduce(np.split(first ^ second, self.bits, axis=1))
        return self._corrected(
            self.hash_count - np.bitwise_count(mismatches).sum(axis=1)
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that a pair at the threshold falls below with probability at most ``miss_chance``."""
        n = self.hash_count
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        binomial_pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))
        )

    def _corrected(self, n_matches):
        p_collision = 1 / 2**self.bits
        return (n_matches / self.hash_count - p_collision) / (1 - p_collision)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Two documents share an edge if the Jaccard similarity of their ASCII-lowercased word shingles is at least the
    threshold. A text that is null or has no words has no shingles and matches nothing.
    """
    corpus = document_texts(docs)
    schema = "doc_id long, n_shingles long, fingerprint binary, band_keys array<long>, signature binary"
    signatures = store(map_blocks(corpus, _sign, schema, minhash=minhash))
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    representatives = store_small(
        by_fingerprint.agg(F.min("doc_id").alias("id"), count("*").alias("n_rows"))
    )

    sketches = (
        signatures.drop("fingerprint")
        .withColumnRenamed("doc_id", "id")
        .join(representatives, "id", "semi")
    )
    roots = _find_components(
        sketches, corpus.withColumnRenamed("doc_id", "id"), minhash
    )
    fingerprint_roots = store_small(
        representatives.join(roots.withColumnRenamed("node", "id"), "id", "left")
    )
    component_id = coalesce("root", "id", "doc_id")
    return salted_join_groups(
        signatures, fingerprint_roots, "fingerprint", "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _find_components(
    sketches: DataFrame, corpus: DataFrame, minhash: MinHash
) -> DataFrame:
    entries = sketches.select(
        "id", "n_shingles", posexplode("band_keys").alias("band", "bucket")
    )
    members = store_small(
        with_group_aggregates(
            entries, "bucket", "id", "n_rows > 1", leader=F.min("id")
        ).drop("n_rows")
    )
    candidates = store(
        sketches.drop("n_shingles").join(members, "id", "semi").join(corpus, "id")
    )
    is_leader = col("id") == col("leader")

    # Deduplicate so that each leader-member pair is compared once, even if it shares several bands.
    by_leader = members.select(
        col("leader").alias("bucket"), "id", "n_shingles", is_leader.alias("left")
    ).distinct()
    first_pass = by_leader.withColumns(
        {"right": ~col("left"), "band": lit(0), "component": col("id")}
    )
    roots = connected_components(
        _find_links(first_pass, candidates, minhash), store_small
    )

    labeled_members = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
    labeled_members = labeled_members.withColumn("component", coalesce("root", "id"))
    mixed_buckets = with_group_aggregates(
        labeled_members,
        "bucket",
        "id",
        "n_rows > 2 AND is_mixed",
        is_mixed=F.min("component") != F.max("component"),
        leader_component=min_by("component", "id"),
    )
    is_unmatched = (col("component") != col("leader_component")).alias("left")
    second_pass = mixed_buckets.filter(~is_leader).select(
        "bucket", "id", "n_shingles", "band", "component", is_unmatched
    )
    extra_edges = store(
        _find_links(second_pass.withColumn("right", lit(True)), candidates, minhash)
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots), store_small)
    )


def _find_links(
    entries: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges to preserve the connectivity of the near-duplicate pairs in ``entries``.

    Text is joined only to rows that pass the signature filter, to reduce shuffle volume.
    """
    tile_weight = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    entries = store_small(entries.withColumn("searching", col("left")))
    tiles = assign_tiles(entries, tile_weight).join(candidates.drop("text"), "id")
    filtered = map_batches(
        repartition_by_tile(tiles), _keep_likely, tiles.schema, minhash=minhash
    )
    with_texts = filtered.join(candidates.select("id", "text"), "id")
    return map_batches(
        repartition_by_tile(with_texts), _confirm, "a long, b long", minhash=minhash
    )


def _sign(block: pa.RecordBatch, minhash: MinHash) -> dict:
    shingle_sets = minhash.shingle_sets(block["text"])
    band_keys, signatures = minhash.sketch(shingle_sets)
    return {
        "doc_id": block["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": pa.array(
            [xxh3_128_digest(s) if len(s) else None for s in shingle_sets], pa.binary()
        ),
        "band_keys": list(band_keys),
        "signature": matrix_to_binary(signatures),
    }


def _candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs to verify, each in one direction and only for its first shared band."""
    ids, components, sizes, bands, is_probe = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("id", "component", "n_shingles", "band", "searching")
    )
    signatures = binary_to_matrix(batch["signature"], np.uint64)
    band_keys = batch["band_keys"].flatten().to_numpy().reshape(len(batch), -1)
    predicates = (
        lambda a, b: (components[a] != components[b])
        & (~is_probe[b] | (ids[a] < ids[b])),
        lambda a, b: np.minimum(sizes[a], sizes[b]) + 1
        > minhash.threshold * np.maximum(sizes[a], sizes[b]),
        lambda a, b: minhash.estimate(signatures.take(a, 0), signatures.take(b, 0))
        >= minhash.least_estimate,
        lambda a, b: (band_keys.take(a, 0) == band_keys.take(b, 0)).argmax(axis=1)
        >= bands[a],
    )
    for left_idx, right_idx in tile_pairs(batch):
        for predicate in predicates:
            mask = predicate(left_idx, right_idx)
            left_idx = left_idx[mask]
            right_idx = right_idx[mask]
        yield left_idx, right_idx


def _keep_likely(batches: Batches, minhash: MinHash) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left_idx, right_idx in _candidate_pairs(batch, minhash):
            is_candidate[left_idx] = is_candidate[right_idx] = True
        yield batch.filter(is_candidate)


def _confirm(batches: Batches, minhash: MinHash) -> Batches:
    threshold = Fraction(minhash.threshold).limit_denominator(10**6)
    for batch in rebatch_by_key(batches, "tile"):
        shingle_sets = minhash.shingle_sets(batch["text"])
        sizes = batch["n_shingles"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        codes = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        in_left_set = np.zeros(len(codes), bool)
        roots = np.arange(len(batch))
        for left_idx, right_idx in _candidate_pairs(batch, minhash):
            unmerged = roots[left_idx] != roots[right_idx]
            left_idx = left_idx[unmerged]
            right_idx = right_idx[unmerged]
            overlap = np.zeros(unmerged.sum(), np.int64)
            for start, end in pairwise(run_bounds(left_idx)):
                left_codes = codes[
                    offsets[left_idx[start]] : offsets[left_idx[start] + 1]
                ]
                right_rows = right_idx[start:end]
                in_left_set[left_codes] = True
                matches = in_left_set[
                    codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
                ]
                overlap[start:end] = np.add.reduceat(
                    matches, lengths_to_offsets(sizes[right_rows])[:-1]
                )
                in_left_set[left_codes] = False
            is_similar = (
                overlap * threshold.denominator
                >= (sizes[left_idx] + sizes[right_idx] - overlap) * threshold.numerator
            )
            union_components(roots, left_idx[is_similar], right_idx[is_similar])
        ids = batch["id"].to_numpy()
        yield pa.record_batch({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])
