"""Byte-level substring deduplication with a suffix array, as in Lee et al., "Deduplicating Training Data" (2022).

The corpus is sharded by content (see :mod:`clickweave.llm.repeats`), so all occurrences of a substring are co-located
in one shard regardless of their position in the corpus. Each shard's suffixes are ordered by external induced
sorting, and adjacent suffixes with a sufficiently long common prefix identify the duplicates.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, struct, when

from clickweave.llm.batches import (
    to_binary_array,
    byte_view,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from clickweave.llm.corpus import document_texts, tidy, full_document_rows
from clickweave.llm.induced_sort import coalesce_blocks, sorted_suffixes
from clickweave.llm.repeats import (
    SPANS,
    Spans,
    WindowConfig,
    compute_removal,
    with_repeats,
)
from clickweave.llm.spill_queue import SpillConfig
from clickweave.sources.scratch import scratch_path


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    whole_characters: bool = False,
    queue_records: int = SpillConfig.records,
) -> DataFrame:
    """Return each document's UTF-8 size ``n_bytes``, maximal ``removed`` spans and deduplicated ``kept`` bytes.

    A byte is removed if it is covered by a substring of ``min_bytes`` bytes that also starts earlier: in a document
    with a lower id, or earlier in the same document, including overlaps. Substrings never cross documents and are
    matched against the original input, so the first occurrence is kept. Nothing is removed from null text or text
    shorter than ``min_bytes``. With ``whole_characters``, partial characters at span boundaries are also dropped, so
    ``kept`` is valid UTF-8.

    ``anchor_bytes`` and ``queue_records`` (the number of suffixes a queue keeps in memory) only affect performance.
    """
    annotated_df = _with_repeated_strings(
        document_texts(docs), min_bytes, anchor_bytes, queue_records
    )
    schema = f"doc_id long, n_bytes long, removed {SPANS}, kept binary"
    return map_blocks(annotated_df, _cut_out, schema, whole_characters=whole_characters)


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    queue_records: int = SpillConfig.records,
) -> DataFrame:
    """Replace ``text`` with the whole characters that :func:`remove_repeated_bytes` keeps, preserving other columns.

    The other columns are passed through with the text to avoid joining the result back. Null text stays null.
    """
    row_struct = struct("*").withField("text", when(col("text").isNotNull(), ""))
    annotated_df = _with_repeated_strings(
        tidy(full_document_rows(docs), row=row_struct),
        min_bytes,
        anchor_bytes,
        queue_records,
    )
    deduped_df = map_blocks(
        annotated_df, _cut_text, annotated_df.select("row", "text").schema
    )
    return deduped_df.select(
        col("row").withField("text", concat("row.text", "text")).alias("row")
    ).select("row.*")


def _with_repeated_strings(
    corpus: DataFrame, min_bytes: int, anchor_bytes: int, queue_records: int
) -> DataFrame:
    spill = SpillConfig(scratch_path(corpus.sparkSession, "queues"), queue_records)
    match = functools.partial(_find_repeated_strings, width=min_bytes, spill=spill)
    return with_repeats(
        corpus,
        WindowConfig(byte_view, 1, min_bytes, min(anchor_bytes, min_bytes)),
        match,
    )


def _find_repeated_strings(
    shard: pa.RecordBatch, width: int, spill: SpillConfig
) -> Spans:
    """Return duplicate spans. Segments are concatenated in corpus order, so the lowest-offset occurrence is kept."""
    text, offsets = byte_view(shard["content"])
    in_segment, is_duplicate = np.zeros((2, len(text) + 1), bool)
    in_segment[concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)] = True

    last_group_id = 0
    carry_group_id = np.zeros(0, int)
    carry_position = np.zeros(0, int)
    for positions, lcp in coalesce_blocks(sorted_suffixes(text, width, spill)):
        group_ids = last_group_id + np.cumsum(lcp < width)
        last_group_id = group_ids[-1]
        is_valid = in_segment[positions]
        group_ids = np.append(carry_group_id, group_ids[is_valid])
        positions = np.append(carry_position, positions[is_valid])
        first_positions = np.minimum.reduceat(positions, run_bounds(group_ids)[:-1])
        is_duplicate[positions] = True
        is_duplicate[first_positions] = False
        carry_group_id = group_ids[-1:]
        carry_position = first_positions[-1:]

    bounds = np.union1d(run_bounds(is_duplicate[:-1]), offsets)
    starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    counts = np.diff(bounds)[is_duplicate[bounds[:-1]]]
    rows = offsets.searchsorted(starts, "right") - 1
    return rows, starts - offsets[rows], counts + width - 1


def _cut_text(block: pa.RecordBatch) -> dict:
    return {
        "row": block["row"],
        "text": _cut_out(block, whole_characters=True)["kept"].cast(pa.string()),
    }


def _cut_out(block: pa.RecordBatch, whole_characters: bool) -> dict:
    data, offsets = byte_view(block["text"])
    removed_spans, keep_mask = compute_removal(block["repeats"], offsets)
    if whole_characters:
        continuation_pos = np.flatnonzero(data & 0xC0 == 0x80)
        while len(
            split_pos := continuation_pos[
                keep_mask[continuation_pos] != keep_mask[continuation_pos - 1]
            ]
        ):
            keep_mask[split_pos] = keep_mask[split_pos - 1] = False
    retained_bytes = to_binary_array(
        data[keep_mask],
        lengths_to_offsets(
            [
                np.count_nonzero(doc_mask)
                for doc_mask in np.split(keep_mask, offsets[1:-1])
            ]
        ),
    )
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": removed_spans,
        "kept": retained_bytes,
    }
