"""Co-locate candidate duplicate segments of a corpus, for byte-level or word-level windows.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window an *anchor*: its n-gram with the minimum hash.
Equal windows have equal anchors. Consecutive windows of a document that share an anchor form a *segment*.

The first pass shuffles only hashes. Segments with a unique anchor cannot be duplicates, and identical segments are
deduplicated to their first occurrence, which prevents skew from frequent passages. The remaining *contested* segments
are distinct segments that share an anchor. Their content is fetched and passed to an operator-specific matcher.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
)

from clickweave.llm.batches import (
    Batches,
    to_binary_array,
    byte_view,
    map_batches,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    iter_text_blocks,
    rebatch_by_key,
)
from clickweave.llm.corpus import (
    bucket_count,
    repartition_by_bucket,
    salted_join_groups,
    shuffle_partitions,
    store,
    store_small,
    with_group_aggregates,
)
from clickweave.llm.words import rolling_hashes, mix64

SPANS = "array<struct<start: long, length: long>>"

# Target shard size for a matcher, and the segment count above which a skewed anchor is split into single windows.
SHARD_BYTES = 5 << 20
CROWDED_SEGMENTS = 20_000

# Bytes of text per map-side deduplication block, and bytes of input text per anchor bucket.
_COMBINED_BYTES = 8 << 20
_BUCKET_BYTES = 24 << 20

# Maximum distinct segments per anchor that a block sends to the anchor's bucket. The rest are known to be contested.
_VARIANTS_SENT = 8
_WINDOWS_AT_ONCE = 1 << 16

_OPEN, _COPY, _CONTESTED = range(3)
_SEGMENT = np.dtype(
    {
        "names": ["anchor", "digest", "doc_id", "start", "length", "lead", "state"],
        "formats": ["<i8", "<u8", "<i8", "<i4", "<u2", "u1", "u1"],
    }
)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for sliding windows of ``width`` units with anchors of ``anchor_width`` units.

    ``units`` converts texts to a flat array of ``unit_bytes``-byte values and the offsets of the text boundaries.
    """

    units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    unit_bytes: int
    width: int
    anchor_width: int

    def __post_init__(self):
        if (
            not 0
            < self.anchor_width
            <= self.width
            < min(self.anchor_width + 256, 65_000)
        ):
            raise ValueError(
                "an anchor must fit in a window and be at most 255 units shorter"
            )

    @property
    def slack(self) -> int:
        """Maximum number of units a window can extend beyond its anchor on either side."""
        return self.width - self.anchor_width


def with_repeats(
    corpus: DataFrame, windows: WindowConfig, match: Callable[[pa.RecordBatch], Spans]
) -> DataFrame:
    """Add a ``repeats`` column: possibly overlapping spans covering windows that occurred earlier, or null if none.

    ``match`` receives all contested segments for a set of anchors in corpus order, with ``anchor``, ``content`` and
    ``lead`` (the number of units before the anchor). It returns the row, offset and length of each span that
    duplicates an earlier row. Columns other than ``doc_id`` and ``text`` are only included in the final join.
    """
    texts_df = corpus.select("doc_id", "text")
    segments = store(_shared_segments(texts_df, windows))
    contested = segments.filter(col("anchor").isNotNull())
    spans = segments.filter(col("anchor").isNull()).select("doc_id", "start", "length")

    anchor_counts = contested.groupBy("anchor").agg(count("*").alias("n_rows"))
    skewed_anchors = store_small(anchor_counts.filter(col("n_rows") > CROWDED_SEGMENTS))
    candidates = _with_content(contested, texts_df, windows)
    if not skewed_anchors.isEmpty():
        candidates = store(
            salted_join_groups(candidates, skewed_anchors, "anchor", "doc_id", "left")
        )
        spans = spans.union(
            _match_single_windows(candidates.filter("n_rows IS NOT NULL"), windows)
        )
        candidates = candidates.filter("n_rows IS NULL").drop("n_rows")

    shards = candidates.repartition(shuffle_partitions(corpus), "anchor")
    schema = "doc_id long, start long, length long"
    spans = spans.union(
        store(
            map_batches(
                shards.sortWithinPartitions("anchor"),
                _match_shards,
                schema,
                match=match,
            )
        )
    )
    repeats = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("repeats")
    )
    return corpus.join(repeats, "doc_id", "left")


def compute_removal(
    repeats: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's merged ``repeats`` spans and a mask of the units to keep. ``offsets`` delimits the texts."""
    flat_spans = repeats.flatten()
    parents = _parent_indices(repeats)
    rows, starts, lengths = merge_spans(
        parents,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("length").to_numpy(),
    )
    spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    bounds = (offsets[rows, None] + np.column_stack([starts, starts + lengths])).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=offsets[-1]),
    )
    return (
        pa.ListArray.from_arrays(rows.searchsorted(np.arange(len(offsets))), spans),
        keep_mask,
    )


def merge_spans(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans per key, and return them sorted by key and start."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    packed_starts = key_indices << 32 | starts
    order = packed_starts.argsort()
    packed_starts, packed_ends = packed_starts[order], np.maximum.accumulate(
        (packed_starts + lengths)[order]
    )
    bounds = run_bounds(np.cumsum(packed_starts > np.roll(packed_ends, 1)))
    packed_starts = packed_starts[bounds[:-1]]
    packed_ends = packed_ends[bounds[1:] - 1]
    return (
        unique_keys[packed_starts >> 32],
        packed_starts & 0xFFFFFFFF,
        packed_ends - packed_starts,
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _shared_segments(corpus: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the contested segments, plus the spans of exact duplicates, which have a null ``anchor``."""
    buckets = bucket_count(corpus, _BUCKET_BYTES)
    schema = "bucket int, segments binary"
    # Sort so that a retried task sees the same blocks and emits the same rows for every bucket.
    segments = map_batches(
        corpus.sortWithinPartitions("doc_id"),
        _cut,
        schema,
        windows=windows,
        buckets=buckets,
    )
    compared = map_batches(
        repartition_by_bucket(segments), _compare_buckets, schema, buckets=buckets
    )
    return map_batches(
        repartition_by_bucket(compared),
        _unpack,
        "doc_id long, start long, length long, anchor long, lead long",
    )


def _cut(batches: Batches, windows: WindowConfig, buckets: int) -> Batches:
    for block in iter_text_blocks(batches, _COMBINED_BYTES):
        parts = [
            part
            for texts in iter_text_blocks([block])
            for part in _winnow(texts, windows)
        ]
        if parts:
            singletons, shared, variant_ranks, _ = _deduplicate_segments(
                _concat_segments(parts)
            )
            shared["state"][
                (shared["state"] == _OPEN) & (variant_ranks > _VARIANTS_SENT)
            ] = _CONTESTED
            yield _pack_by_bucket(_concat_segments([singletons, shared]), buckets)


def _compare_buckets(batches: Batches, buckets: int) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        segments = byte_view(batch["segments"])[0].view(_SEGMENT)
        is_open = segments["state"] == _OPEN
        _, shared, _, variant_counts = _deduplicate_segments(segments.compress(is_open))
        shared["state"][(shared["state"] == _OPEN) & (variant_counts > 1)] = _CONTESTED
        yield _pack_by_bucket(
            _concat_segments(
                [segments.compress(~is_open), shared.compress(shared["state"] != _OPEN)]
            ),
            buckets,
        )


def _unpack(batches: Batches) -> Batches:
    columns = ["doc_id", "start", "length", "anchor", "lead"]
    for batch in rebatch_by_key(batches, "bucket"):
        segments = byte_view(batch["segments"])[0].view(_SEGMENT)
        duplicates, contested = (
            segments.compress(segments["state"] == state)
            for state in (_COPY, _CONTESTED)
        )
        spans = merge_spans(
            duplicates["doc_id"], duplicates["start"], duplicates["length"]
        )
        yield pa.record_batch(
            [*spans, *[pa.nulls(len(spans[0]), pa.int64())] * 2], columns
        )
        yield pa.record_batch(
            [contested[name].astype(np.int64) for name in columns], columns
        )


def _winnow(block: pa.RecordBatch, windows: WindowConfig) -> Iterator[np.ndarray]:
    """Yield the segments of a block of documents in chunks."""
    units, offsets = windows.units(block["text"])
    # Split segments at each document start and where windows begin to cross the end of a document.
    split_points = np.sort(np.concatenate([offsets, offsets - windows.width + 1]))
    for chunk_start in range(0, len(units) - windows.width + 1, _WINDOWS_AT_ONCE):
        hashes = rolling_hashes(
            units[chunk_start : chunk_start + _WINDOWS_AT_ONCE + windows.width - 1],
            windows.anchor_width,
        )
        anchor_pos = _leftmost_minima(hashes, windows.slack + 1)
        is_boundary = np.ones(len(anchor_pos) + 1, bool)
        is_boundary[1:-1] = anchor_pos[1:] != anchor_pos[:-1]
        is_boundary[
            split_points[
                slice(
                    *split_points.searchsorted(
                        [chunk_start, chunk_start + len(anchor_pos)]
                    )
                )
            ]
            - chunk_start
        ] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        lengths = np.diff(bounds) + windows.width - 1
        rows = offsets.searchsorted(chunk_start + starts, "right") - 1

        digests = mix64(lengths.astype(np.uint64))
        for step in range(0, windows.width + windows.slack, windows.anchor_width):
            digests = mix64(
                digests
                ^ hashes[starts + np.minimum(step, lengths - windows.anchor_width)]
            )
        segments = np.zeros(len(starts), _SEGMENT)
        segments["anchor"], segments["lead"] = (
            hashes[anchor_pos[starts]].view(np.int64),
            anchor_pos[starts] - starts,
        )
        segments["doc_id"], segments["start"] = (
            block["doc_id"].to_numpy()[rows],
            chunk_start + starts - offsets[rows],
        )
        segments["digest"], segments["length"] = digests, lengths
        yield segments.compress(chunk_start + starts + lengths <= offsets[rows + 1])


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width``, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.int32)


def _deduplicate_segments(
    segments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split segments by whether their anchor is shared, marking duplicates after the first occurrence as ``_COPY``.

    Return the unique-anchor segments, the shared-anchor segments and, for each of the latter, its 1-based rank
    among its anchor's distinct segments and the count of those distinct segments.
    """
    order = segments["anchor"].argsort()
    group_sizes = np.diff(run_bounds(segments["anchor"][order]))
    is_singleton = np.repeat(group_sizes == 1, group_sizes)
    group_sizes = group_sizes[group_sizes > 1]
    shared = segments.take(order[~is_singleton])
    shared = shared.take(
        np.lexsort([shared[name] for name in ("start", "doc_id", "digest", "anchor")])
    )
    bounds = lengths_to_offsets(group_sizes)
    is_new = np.zeros(len(shared) + 1, bool)
    is_new[bounds] = is_new[run_bounds(shared["digest"])] = True
    shared["state"][~is_new[:-1]] = _COPY
    running_counts = lengths_to_offsets(is_new[:-1])
    variant_ranks = running_counts[1:] - np.repeat(
        running_counts[bounds[:-1]], group_sizes
    )
    return (
        segments.take(order[is_singleton]),
        shared,
        variant_ranks,
        np.repeat(np.diff(running_counts[bounds]), group_sizes),
    )


def _concat_segments(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(_SEGMENT)


def _pack_by_bucket(segments: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack segments into one row per bucket, partitioning ``_OPEN`` segments by anchor and the rest by ``doc_id``."""
    keys = np.where(segments["state"] == _OPEN, segments["anchor"], segments["doc_id"])
    bucket_ids = (mix64(keys.view(np.uint64)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    bounds = run_bounds(bucket_ids[order])
    content = to_binary_array(
        segments.take(order).view(np.uint8), bounds * _SEGMENT.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), "segments": content}
    )


def _with_content(
    segments: DataFrame, corpus: DataFrame, windows: WindowConfig
) -> DataFrame:
    segment_list = collect_list(struct("start", "length", "anchor", "lead")).alias(
        "wanted"
    )
    schema = "anchor long, doc_id long, start long, lead long, content binary"
    return map_blocks(
        corpus.join(segments.groupBy("doc_id").agg(segment_list), "doc_id"),
        _fetch,
        schema,
        windows=windows,
    )


def _fetch(block: pa.RecordBatch, windows: WindowConfig) -> dict:
    units, offsets = windows.units(block["text"])
    segments = block["wanted"].flatten()
    rows = _parent_indices(block["wanted"])
    starts = segments.field("start").to_numpy()
    lengths = segments.field("length").to_numpy()
    return {
        "anchor": segments.field("anchor"),
        "doc_id": block["doc_id"].take(rows),
        "start": starts,
        "lead": segments.field("lead"),
        "content": to_binary_array(
            units[concat_ranges(offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }


def _match_shards(
    batches: Batches, match: Callable[[pa.RecordBatch], Spans]
) -> Batches:
    for shard in rebatch_by_key(batches, "anchor", SHARD_BYTES):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        rows, offsets, lengths = match(shard)
        spans = merge_spans(
            shard["doc_id"].to_numpy()[rows],
            shard["start"].to_numpy()[rows] + offsets,
            lengths,
        )
        yield pa.record_batch(list(spans), ["doc_id", "start", "length"])


def _match_single_windows(segments: DataFrame, windows: WindowConfig) -> DataFrame:
    """Find exact duplicates for anchors too skewed for one shard by aggregating each window's first occurrence."""
    max_shift = (octet_length("content") / windows.unit_bytes).cast(
        "int"
    ) - windows.width
    shift = col("shift")
    windows_df = segments.withColumn(
        "shift", explode(sequence(lit(0), max_shift))
    ).select(
        substring(
            "content",
            shift * windows.unit_bytes + 1,
            windows.width * windows.unit_bytes,
        ).alias("window"),
        struct("doc_id", (col("start") + shift).alias("start")).alias("place"),
    )
    duplicates = with_group_aggregates(
        windows_df, "window", "place", "n_rows > 1", earliest=F.min("place")
    )
    return duplicates.filter("place > earliest").select("place.*", lit(windows.width))
