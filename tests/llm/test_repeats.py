"""Tests for suffix sorting and for byte and passage deduplication, against brute-force references."""

import heapq
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import induced_sort, repeats
from clickweave.llm.spill_queue import SpillConfig, SpillQueue
from clickweave.llm.substring_dedup import remove_repeated_passages
from clickweave.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_text
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, collect_rows


def assert_suffixes_sorted(text, depth, spill):
    blocks = induced_sort.sorted_suffixes(np.frombuffer(text, np.uint8), depth, spill)
    positions, lcp_lengths = (
        np.concatenate(column).tolist() for column in zip(*blocks)
    )
    assert positions == sorted(
        range(len(text) + 1), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + depth] for start in positions]
    assert lcp_lengths[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(max_examples=80, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"aab", b"ba", b"\xff"]),
        min_size=1,
        max_size=60,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    assert_suffixes_sorted(b"".join(parts) * 2, 12, SpillConfig("unused"))


def test_suffix_sort_spills_to_disk_when_text_exceeds_queue_capacity(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(induced_sort, "_BLOCK", 50)
    chunk = bytes(np.random.default_rng(1).integers(97, 101, 3000, np.uint8))
    assert_suffixes_sorted(
        chunk + b"a" * 120 + chunk,
        40,
        SpillConfig(str(tmp_path / "queues"), records=200),
    )
    assert list((tmp_path / "queues").iterdir()) == []


def test_queue_preserves_priority_order_when_spilled_to_disk(tmp_path):
    heap, peak_file_count = [], 0
    with SpillQueue(SpillConfig(str(tmp_path), records=64)) as queue:
        for keys in np.sort(np.random.default_rng(2).permutation(3000).reshape(-1, 20)):
            queue.push(np.column_stack([keys, -keys]))
            heap = list(heapq.merge(heap, keys.tolist()))
            smallest = queue.peek()[:3]
            assert (
                smallest.tolist()
                == [[key, -key] for key in heap[: len(smallest)]]
                != []
            )
            queue.drop(len(smallest))
            heap, peak_file_count = heap[len(smallest) :], max(
                peak_file_count, len(list(tmp_path.iterdir()))
            )
    assert peak_file_count > 10 and list(tmp_path.iterdir()) == []


@pytest.fixture(params=["roomy", "crowded"])
def shards(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(repeats, "CROWDED_SEGMENTS", 4)
    return request.param


def test_removes_repeated_bytes_and_keeps_first_occurrence(
    odd_docs, odd_corpus, shards
):
    whole_characters = shards == "crowded"
    encoded = {doc_id: text.encode() for doc_id, text in odd_corpus.items()}
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
        encoded, 100
    ).items():
        if whole_characters:
            boundaries = [
                0,
                *(
                    offset
                    for span in spans
                    for offset in (span["start"], sum(span.values()))
                ),
                None,
            ]
            parts = (
                encoded[doc_id][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            kept_bytes = "".join(
                part.decode(errors="ignore") for part in parts
            ).encode()
        expected.append((doc_id, len(encoded[doc_id]), spans, bytes(kept_bytes)))
    assert_same_rows(
        collect_rows(
            remove_repeated_bytes(
                odd_docs, whole_characters=whole_characters, queue_records=2000
            )
        ),
        expected,
    )


def test_removes_repeated_passages_and_keeps_first_occurrence(
    odd_docs, odd_corpus, shards
):
    words_by_doc = {
        doc_id: tuple(brute_force.words(text)) for doc_id, text in odd_corpus.items()
    }
    deduped = brute_force.remove_repeated_spans(words_by_doc, 20)
    expected = [
        (doc_id, len(words_by_doc[doc_id]), spans, " ".join(kept_words))
        for doc_id, (spans, kept_words) in deduped.items()
    ]
    assert_same_rows(collect_rows(remove_repeated_passages(odd_docs)), expected)


def test_text_deduplication_preserves_other_columns_and_null_texts(spark):
    records = [
        (1, "abcdé!", "a"),
        (2, "<abcdè>", None),
        (3, None, "b"),
        (4, "", "b"),
        (5, "abcdé!", "c"),
    ]
    extra_columns = (
        "map('k', array(doc_id)) AS repeats",
        "timestamp '2024-03-10 01:30:00' AS `seen.at`",
    )
    docs_df = make_documents_df(
        spark, [*records, records[0], (None, "abcdé", "a")]
    ).selectExpr("*", *extra_columns)
    deduped_df = remove_repeated_text(docs_df, min_bytes=5)
    expected_texts = {1: "abcdé!", 2: "<>", 3: None, 4: "", 5: ""}
    expected = {
        doc_id: (doc_id, expected_texts[doc_id], *other_values)
        for doc_id, _, *other_values in collect_rows(docs_df)
        if doc_id
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(deduped_df), list(expected.values()))
