"""Store a tokenized corpus as compressed binary files with random access to individual documents.

A dataset is a directory. ``shards/*.zst`` are seekable Zstandard files with one frame per document, sorted by
``doc_id`` within and across files. Token ids are little-endian and take two bytes if the vocabulary fits, otherwise
four. Each file's metadata stores that width in one byte, followed by its doc ids as 64-bit integers. The Parquet table
``index`` maps each document to its shard. Spark commits the index last, and any shard it does not reference, such as
one orphaned by a lost executor, is not part of the dataset.
"""

import uuid
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from clickweave.llm.batches import (
    BLOCK_BYTES,
    Batches,
    to_binary_array,
    chunk_ranges,
    resolve_file_system,
    map_batches,
    lengths_to_offsets,
    iter_text_blocks,
)
from clickweave.llm.corpus import shuffle_partitions, document_texts
from clickweave.llm.seekable import SeekableReader, SeekableWriter
from clickweave.llm.tokenizing import ID_TYPE, load_encoder
from clickweave.sources import files

_INDEX_SCHEMA = "doc_id long, shard string, n_tokens long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, level: int = 3
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new dataset. Fail if the dataset already exists.

    Null or empty text is written as just ``end_id``. There is one shard per shuffle partition, as sized by Spark.
    """
    folder = files.qualify_path(docs.sparkSession, folder)
    sorted_docs = (
        document_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    options = {
        "folder": folder,
        "tokenizer_path": tokenizer_path,
        "end_id": end_id,
        "level": level,
    }
    map_batches(sorted_docs, _write_shard, _INDEX_SCHEMA, **options).write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids`` for all documents, or only those in ``doc_ids_df``.

    ``start`` is the document's token offset within the whole dataset. Only the requested frames are decompressed, and
    a checksum mismatch fails the job. Requested doc ids that are missing from the dataset are ignored.
    """
    folder = files.qualify_path(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_sizes = index.groupBy("shard").agg(
        F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size")
    )
    # This unpartitioned window only processes one row per file.
    shards = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("first")) - col("size")).alias("start"),
    )
    if doc_ids_df is not None:
        filtered_index = index.join(doc_ids_df.select("doc_id"), "doc_id", "semi")
        shards = shards.join(
            filtered_index.groupBy("shard").agg(collect_list("doc_id").alias("wanted")),
            "shard",
        )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        shards.repartition(shuffle_partitions(shards)),
        _read_shards,
        schema,
        folder=folder,
    )


def _write_shard(
    batches: Batches, folder: str, tokenizer_path: str, end_id: int, level: int
) -> Batches:
    blocks = iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = load_encoder(tokenizer_path)
    width = 2 if max(encoder.id_count - 1, end_id) < 2**16 else 4
    shard_name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.zst"
    fs, shard_dir = resolve_file_system(f"{folder}/shards")
    fs.create_dir(shard_dir)
    with fs.open_output_stream(
        f"{shard_dir}/{shard_name}", compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        writer, metadata = SeekableWriter(stream, level), bytearray([width])
        for block in chain([first_block], blocks):
            token_ids, offsets = encoder.encode(block["text"], end_id)
            packed_ids = token_ids.astype(f"<u{width}")
            for start, end in pairwise(offsets.tolist()):
                writer.add(packed_ids[start:end].tobytes())
            metadata += block["doc_id"].to_numpy().astype("<i8").tobytes()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": pa.repeat(shard_name, len(block)),
                    "n_tokens": np.diff(offsets),
                }
            )
        writer.finish(metadata)


def _read_shards(batches: Batches, folder: str) -> Batches:
    fs, shard_dir = resolve_file_system(f"{folder}/shards")
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{shard_dir}/{shard['shard']}") as file:
            reader = SeekableReader(file)
            width, doc_ids = reader.metadata[0], np.frombuffer(
                reader.metadata[1:], "<i8"
            )
            lengths = reader.sizes // width
            starts = shard["start"] + lengths_to_offsets(lengths)
            frames = (
                doc_ids.searchsorted(sorted(shard["wanted"]))
                if "wanted" in shard
                else np.arange(len(doc_ids))
            )
            for low, high in chunk_ranges(
                lengths_to_offsets(reader.sizes[frames]), BLOCK_BYTES
            ):
                chunk = frames[low:high]
                token_ids = np.frombuffer(
                    b"".join(map(reader.frame, chunk)), f"<u{width}"
                ).astype(ID_TYPE)
                columns = [
                    doc_ids[chunk],
                    starts[chunk],
                    lengths[chunk],
                    to_binary_array(token_ids, lengths_to_offsets(lengths[chunk])),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
