"""Tests for packing plans and the resulting training sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import packing
from clickweave.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    full_patterns,
    plan_sequences,
    sequences_in,
)
from clickweave.llm.queries import TOKENIZER_FILENAME
from clickweave.llm.tokenizing import tokenizer_file
from clickweave.sources.scratch import materialize
from tests.llm.brute_force import packed, encode_text
from tests.support import assert_same_rows, frame, collect_rows


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(pattern.elements()) <= len(counts)
        planned_counts.update(
            {length: num_chunks * repeats for length, num_chunks in pattern.items()}
        )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_fitted_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([40, 30, 30] * 600 + [45, 35, 20] * 200, minlength=101)
    assert sorted(fit_repeats(full_patterns(histogram), histogram))[
        -2:
    ] == pytest.approx([200, 600], abs=0.01)
    assert (
        sequences_in(plan_sequences(histogram))
        == 800
        < sequences_in(best_fit_decreasing(histogram.tolist()))
    )


def test_typical_length_distribution_needs_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 50_000).astype(int) % 256 + 1
    assert (
        sequences_in(plan_sequences(np.bincount(lengths, minlength=257)))
        <= 1.001 * lengths.sum() / 256
    )


@pytest.mark.parametrize("capacity, slack", [(256, 1.01), (3000, 1.1)])
def test_splits_only_oversized_documents_and_packs_without_gaps(
    odd_docs, odd_corpus, capacity, slack
):
    chunks = packing.chunk_documents(
        odd_docs, tokenizer_file(TOKENIZER_FILENAME), 2, capacity
    )
    packed_chunks = materialize(packing.pack_chunks(chunks, capacity))
    expected = []
    for doc_id, text in odd_corpus.items():
        ids = [*encode_text(text), 2]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, packed(ids[start:end]))
            )
    assert_same_rows(
        collect_rows(packed_chunks, "doc_id", "piece", "start", "length", "ids"),
        expected,
    )

    sequences = {}
    for sequence_id, offset, ids in sorted(
        collect_rows(packed_chunks, "sequence_id", "offset", "ids")
    ):
        assert (
            4 * offset
            == len(sequences.get(sequence_id, b""))
            <= 4 * capacity - len(ids)
        )
        sequences[sequence_id] = sequences.get(sequence_id, b"") + ids
    # Two chunks longer than half the capacity cannot share a sequence.
    min_sequences = max(
        sum(row[3] for row in expected) / capacity,
        sum(2 * row[3] > capacity for row in expected),
    )
    assert len(sequences) <= math.ceil(slack * min_sequences)
    assert (
        dict(
            collect_rows(
                packing.assemble_sequences(packed_chunks), "sequence_id", "ids"
            )
        )
        == sequences
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_chunks(
            frame(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
