"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Each block of documents is split into pre-tokens (*words*). Its *layout* records which word is at each position.
2. The block's distinct words are hash-partitioned, so all occurrences of a word share a bucket and are encoded once.
   Even a word that makes up a third of the corpus is shuffled only once per block.
3. The token ids are shuffled back to their block and joined to the layout to reassemble the documents.

Words and positions are shuffled as compressed columns. As rows they would be several times the size of the corpus.
"""

import base64
import functools
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import BinaryType, StructField, StructType

from clickweave.llm.batches import (
    BLOCK_BYTES,
    Batches,
    to_binary_array,
    byte_view,
    chunk_ranges,
    map_batches,
    lengths_to_offsets,
    run_bounds,
    iter_text_blocks,
    rebatch_by_key,
)
from clickweave.llm.corpus import (
    bucket_count,
    repartition_by_bucket,
    shuffle_partitions,
    document_texts,
)
from clickweave.llm.tokenizing import ID_TYPE
from clickweave.llm.words import hash_values

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target bytes of input text per block and per word bucket, respectively.
LAYOUT_BYTES = 20 << 20
_BUCKET_BYTES = 64 << 20

# Each row holds either a block's layout or its words for one bucket, which are later replaced by their token ids.
_MESSAGES = "bucket int, block long, is_layout boolean, columns array<binary>"


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize with the ranks in a ``.tiktoken`` file, returning ``doc_id`` and ``ids`` as little-endian uint32.

    Each match of ``pattern`` is encoded independently, with no special tokens. Null or empty text yields no ids.
    """
    return map_batches(
        _encode_blocks(docs, ranks_path, pattern),
        _reassemble,
        "doc_id long, ids binary",
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker per task. Chaining them would need two."""

    def reassemble_and_decode(batches: Batches) -> Batches:
        return _decode(_reassemble(batches), ranks_path)

    schema = "doc_id long, ids binary, decoded binary"
    return map_batches(
        _encode_blocks(docs, ranks_path, pattern), reassemble_and_decode, schema
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids yield null, and an unknown id raises an error.

    The token lookup table is only as large as the vocabulary, so each task looks up its ids locally without a shuffle.
    """
    df = encoded_df.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", BinaryType())])
    decoded_df = map_batches(df, _decode, schema, ranks_path=ranks_path)
    return decoded_df.withColumn(
        "decoded", when(F.col("ids").isNotNull(), F.col("decoded"))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def _encode_blocks(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """Return rows grouped by block: the token ids of its words in bucket order, followed by its layout."""
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    corpus = document_texts(docs)
    buckets = bucket_count(corpus, _BUCKET_BYTES)
    # Sort so that a retried task produces the same blocks, and therefore the same words for each bucket.
    sorted_df = corpus.sortWithinPartitions("doc_id")
    words_df = map_batches(
        sorted_df,
        _explode,
        _MESSAGES,
        pattern=pattern,
        buckets=buckets,
        size=LAYOUT_BYTES,
    )
    ids_df = map_batches(
        repartition_by_bucket(words_df), _encode_words, _MESSAGES, ranks_path=ranks_path
    )
    return ids_df.repartition(shuffle_partitions(ids_df), "block").sortWithinPartitions(
        "block", "is_layout", "bucket"
    )


@functools.lru_cache(maxsize=2)
def _load_word_encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "single words",
        pat_str=r"[\s\S]+",
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )


@functools.lru_cache(maxsize=2)
def _load_token_bytes(path: str) -> pa.Array:
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _compress_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress numbers. Grouping by byte plane makes their zero bytes highly compressible."""
    return zstandard.compress(
        numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.copy().tobytes(), 1
    )


def _decompress_numbers(packed: bytes, dtype=np.int32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def _pack(values: pa.Array) -> list[bytes]:
    data, offsets = byte_view(values)
    return [
        _compress_numbers(np.diff(offsets).astype(np.int32)),
        zstandard.compress(data.tobytes(), 6),
    ]


def _unpack(columns: list[bytes]) -> pa.Array:
    return to_binary_array(
        np.frombuffer(zstandard.decompress(columns[1]), np.uint8),
        lengths_to_offsets(_decompress_numbers(columns[0])),
    )


def _build_message_batch(rows: list[tuple]) -> pa.RecordBatch:
    buckets, *other_columns = zip(*rows)
    columns = [pa.array(buckets, pa.int32()), *map(pa.array, other_columns)]
    return pa.record_batch(columns, ["bucket", "block", "is_layout", "columns"])


def _pretokenize(
    documents: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index at each position, and the word count of each document."""
    splitter = regex.compile(pattern)
    words_per_doc = [
        pa.array(splitter.findall(text.as_py()), pa.string()) for text in documents
    ]
    encoded = pa.concat_arrays(words_per_doc).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.array([len(words) for words in words_per_doc], np.int32),
    )


def _explode(batches: Batches, pattern: str, buckets: int, size: int) -> Batches:
    for block in iter_text_blocks(batches, size):
        words, indices, counts = _pretokenize(block["text"], pattern)

        # Frequent words get low indices and each bucket's words form sorted runs; both improve compression.
        bucket_ids = (hash_values(words) % np.uint64(buckets)).astype(np.int32)
        sort_keys = pa.table(
            {"rarity": -np.bincount(indices), "bucket": bucket_ids, "word": words}
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
        words, bucket_ids, indices = (
            words.take(order),
            bucket_ids[order],
            order.argsort().astype(np.int32)[indices],
        )

        doc_ids = block["doc_id"].to_numpy()
        block_id = int(doc_ids[0])
        layout = [
            _compress_numbers(col) for col in (doc_ids, counts, bucket_ids, indices)
        ]
        rows = [(hash((block_id,)) % buckets, block_id, True, layout)]
        bucket_order = bucket_ids.argsort(kind="stable")
        for start, end in pairwise(run_bounds(bucket_ids[bucket_order])):
            rows.append(
                (
                    bucket_ids[bucket_order[start]],
                    block_id,
                    False,
                    _pack(words.take(bucket_order[start:end])),
                )
            )
        yield _build_message_batch(rows)


def _encode_words(batches: Batches, ranks_path: str) -> Batches:
    encoder = _load_word_encoder(ranks_path)
    current_bucket = None

    @functools.cache
    def encode_word(word: bytes) -> bytes:
        return np.array(encoder.encode_ordinary(word.decode()), ID_TYPE).tobytes()

    for batch in filter(len, batches):
        rows = []
        for bucket, block_id, is_layout, columns in zip(*batch.to_pydict().values()):
            if bucket != current_bucket:
                current_bucket = bucket
                encode_word.cache_clear()
            if not is_layout:
                columns = _pack(
                    pa.array(
                        list(
                            map(
                                encode_word,
                                _unpack(columns).to_numpy(zero_copy_only=False),
                            )
                        )
                    )
                )
            rows.append((bucket, block_id, is_layout, columns))
        yield _build_message_batch(rows)


def _reassemble(batches: Batches) -> Batches:
    for block in rebatch_by_key(batches, "block", size=1):
        *packed_ids, layout = block["columns"].to_pylist()
        doc_ids, (counts, bucket_ids, indices) = _decompress_numbers(
            layout[0], np.int64
        ), map(_decompress_numbers, layout[1:])
        ids_by_bucket = pa.concat_arrays(
            [pa.array([], pa.binary()), *map(_unpack, packed_ids)]
        )
        ids_per_word = ids_by_bucket.take(bucket_ids.argsort(kind="stable").argsort())
        offsets = lengths_to_offsets(counts)
        for start, end in chunk_ranges(offsets, BLOCK_BYTES // 8):
            ids, word_offsets = byte_view(
                ids_per_word.take(indices[offsets[start] : offsets[end]])
            )
            ids_per_doc = to_binary_array(
                ids, word_offsets[offsets[start : end + 1] - offsets[start]]
            )
            yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": ids_per_doc})


def _decode(batches: Batches, ranks_path: str) -> Batches:
    for batch in batches:
        data, offsets = byte_view(
            batch["ids"].fill_null(b"") if batch["ids"].null_count else batch["ids"]
        )
        for start, end in chunk_ranges(offsets, BLOCK_BYTES):
            tokens = _load_token_bytes(ranks_path).take(
                data[offsets[start] : offsets[end]].view(ID_TYPE)
            )
            if tokens.null_count:
                raise IndexError("an id is not in the vocabulary")
            text, token_offsets = byte_view(tokens)
            doc_offsets = token_offsets[
                (offsets[start : end + 1] - offsets[start]) // ID_TYPE.itemsize
            ]
            yield batch[start:end].append_column(
                "decoded", to_binary_array(text, doc_offsets)
            )
