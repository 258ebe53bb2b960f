"""Word-level substring deduplication using seed-and-extend matching.

Documents are joined on winnowed anchors (see :mod:`clickweave.llm.repeats`), and every occurrence of a shared anchor
is a seed. Matches are extended left and right from the seeds. All seeds of an anchor are extended together, as
equivalence classes that split where their words differ, so the cost is linear in the number of seeds and no pairs
are materialized.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickweave.llm.batches import byte_view, map_blocks, lengths_to_offsets
from clickweave.llm.corpus import document_texts
from clickweave.llm.repeats import (
    SPANS,
    Spans,
    WindowConfig,
    merge_spans,
    compute_removal,
    with_repeats,
)
from clickweave.llm.words import split_words, word_hashes


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return each document's ``n_words``, maximal ``removed`` word spans and deduplicated ``text``.

    A word is removed if it is covered by a sequence of ``min_words`` words that also starts earlier: in a document
    with a lower id, or earlier in the same document, including overlaps. Sequences never cross documents and are
    matched against the original input, so the first occurrence is kept. Words are compared by 64-bit hash, ignoring
    the whitespace between them, and the remaining words are joined with single spaces. Null text has no words.
    ``anchor_words`` only affects performance.
    """
    windows = WindowConfig(word_hashes, 8, min_words, min(anchor_words, min_words))
    annotated_df = with_repeats(
        document_texts(docs), windows, functools.partial(_extend_seeds, windows=windows)
    )
    return map_blocks(
        annotated_df,
        _cut_out,
        f"doc_id long, n_words long, removed {SPANS}, text string",
    )


def _extend_seeds(seeds: pa.RecordBatch, windows: WindowConfig) -> Spans:
    """Return the maximal spans around each seed that match an earlier seed for at least one full window."""
    content, offsets = byte_view(seeds["content"])
    word_ids, offsets = (
        pa.array(content.view(np.uint64)).dictionary_encode().indices.to_numpy(),
        offsets // 8,
    )
    rows = np.arange(len(seeds))
    anchor_offsets = seeds["lead"].to_numpy()

    def refine_classes(classes: np.ndarray, shift: int) -> np.ndarray:
        """Split classes by the word at offset ``shift`` from the anchor start. Out-of-range seeds become singletons."""
        positions = offsets[:-1] + anchor_offsets + shift
        in_bounds = (positions >= offsets[:-1]) & (positions < offsets[1:])
        return _first_occurrence_indices(
            classes << 32
            | np.where(
                in_bounds, word_ids.take(positions, mode="clip"), len(word_ids) + rows
            )
        )

    anchor_classes = _first_occurrence_indices(seeds["anchor"].to_numpy())
    left_classes = [anchor_classes]
    right_classes = [anchor_classes]
    for distance in range(windows.slack):
        left_classes.append(refine_classes(left_classes[-1], -1 - distance))
        right_classes.append(
            refine_classes(right_classes[-1], windows.anchor_width + distance)
        )

    # A match covers a full window once its left and right extensions add up to windows.slack.
    match_masks = [
        _first_occurrence_indices(left << 32 | right) < rows
        for left, right in zip(left_classes, reversed(right_classes))
    ]
    left_extents, matched_rows = np.nonzero(match_masks)
    return merge_spans(
        matched_rows,
        anchor_offsets[matched_rows] - left_extents,
        np.full(len(matched_rows), windows.width),
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    first_indices = np.full(len(values), len(values))
    np.minimum.at(first_indices, codes, np.arange(len(values)))
    return first_indices[codes]


def _cut_out(block: pa.RecordBatch) -> dict:
    words, offsets = split_words(block["text"])
    removed_spans, keep_mask = compute_removal(block["repeats"], offsets)
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        words.filter(keep_mask).cast(pa.string()),
    )
    text = pc.binary_join(retained_words, " ")
    return {
        "doc_id": block["doc_id"],
        "n_words": np.diff(offsets),
        "removed": removed_spans,
        "text": text,
    }
