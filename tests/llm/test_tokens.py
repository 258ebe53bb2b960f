"""Tests for token encoding, counting and storage, against the tokenizer libraries run on full texts."""

import io
import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from clickweave.llm import bpe, tokenizing
from clickweave.llm.queries import RANKS_FILENAME, TOKENIZER_FILENAME
from clickweave.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from clickweave.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncated_totals,
)
from clickweave.llm.token_files import read_token_files, write_token_files
from clickweave.llm.tokenizing import load_encoder, tokenizer_file
from tests.llm.brute_force import packed, encode_text
from tests.support import assert_same_rows, frame, collect_rows

FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c\x00'.,1é日😀",
    "  ",
    "s",
    "ll",
    "Word",
    "re",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "CACHE_BYTES", 500)
        ids, offsets = load_encoder(tokenizer_file(name)).encode(
            pa.array(texts), end_id=7
        )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*encode_text(text, name), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_matches_tiktoken_and_round_trips(odd_docs, odd_corpus, monkeypatch, name):
    monkeypatch.setattr(bpe, "LAYOUT_BYTES", 1 if name == RANKS_FILENAME else 20_000)
    path = tokenizer_file(name)
    reference = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(path),
        special_tokens={},
    )
    expected = [
        (doc_id, packed(reference.encode_ordinary(text)), text.encode())
        for doc_id, text in odd_corpus.items()
    ]
    assert_same_rows(
        collect_rows(bpe.decode(bpe.encode(odd_docs, path), path)), expected
    )


def test_decode_preserves_nulls_and_rejects_unknown_ids(spark):
    def decode_rows(*ids):
        return bpe.decode(
            frame(spark, [(token_ids,) for token_ids in ids], "ids binary"),
            tokenizer_file(RANKS_FILENAME),
        ).collect()

    assert [row.decoded for row in decode_rows(None, b"", packed([0]))] == [
        None,
        b"",
        b"!",
    ]
    with pytest.raises(PythonException, match="Index"):
        decode_rows(packed([60_000]))


def test_histogram_totals_quantiles_and_truncation_match_brute_force(
    odd_docs, odd_corpus
):
    lengths = sorted(len(encode_text(text)) for text in odd_corpus.values())
    histogram_df = length_histogram(
        token_lengths(odd_docs, tokenizer_file(TOKENIZER_FILENAME))
    )

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    def count_longer_than(limit):
        return sum(length > limit for length in lengths)

    assert_same_rows(
        collect_rows(
            histogram_df,
            "n_tokens",
            "n_docs",
            "total_tokens",
            "share_at_most",
            "truncated_tokens",
        ),
        [
            (
                n,
                lengths.count(n),
                sum(lengths),
                1 - count_longer_than(n) / len(lengths),
                sum_truncated_lengths(n),
            )
            for n in set(lengths)
        ],
    )
    limits = [0, 1, 77, lengths[90], 5000, lengths[-1], 10**9]
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    assert_same_rows(
        collect_rows(truncated_totals(histogram_df, limits)),
        [(n, sum_truncated_lengths(n), count_longer_than(n)) for n in limits],
    )
    quantiles = [
        (float(p), lengths[max(math.ceil(p * len(lengths)), 1) - 1])
        for p in probabilities
    ]
    assert_same_rows(
        collect_rows(length_quantiles(histogram_df, probabilities)), quantiles
    )


def test_token_files_support_full_scan_and_lookup_by_doc_id(
    spark, odd_docs, odd_corpus, tmp_path, many_partitions
):
    write_token_files(
        odd_docs, str(tmp_path), tokenizer_file(TOKENIZER_FILENAME), end_id=0
    )
    ids = [[*encode_text(text), 0] for text in odd_corpus.values()]
    expected = list(
        zip(
            odd_corpus,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(packed, ids),
        )
    )

    shards = sorted((tmp_path / "shards").iterdir())
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shards) > 1 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        ids, []
    )

    (tmp_path / "shards" / "left-by-a-lost-task.zst").write_bytes(compressed[:100])
    assert_same_rows(collect_rows(read_token_files(spark, str(tmp_path))), expected)
    doc_ids_df = frame(
        spark,
        [expected[3][:1], expected[3][:1], expected[-1][:1], (10**9,), (None,)],
        "doc_id long",
    )
    assert_same_rows(
        collect_rows(read_token_files(spark, str(tmp_path), doc_ids_df)),
        [expected[3], expected[-1]],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            odd_docs, str(tmp_path), tokenizer_file(TOKENIZER_FILENAME), end_id=0
        )


def test_detects_corruption_and_still_reads_intact_frames():
    contents = [b"first", b"", b"second frame", b"third"]
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in contents:
        writer.add(content)
    writer.finish(b"about")
    # Deliberately corrupt one frame.
    reader = SeekableReader(io.BytesIO(stream.getvalue().replace(b"second", b"sekond")))
    assert [reader.metadata, *map(reader.frame, (3, 1, 0))] == [
        b"about",
        b"third",
        b"",
        b"first",
    ]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.frame(2)
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))
