"""Pack tokenized documents into training sequences without splitting documents that fit in one sequence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickweave.llm.batches import (
    to_binary_array,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from clickweave.llm.corpus import shuffle_partitions, store, document_texts
from clickweave.llm.packing_plan import Plan, plan_sequences
from clickweave.llm.tokenizing import load_encoder

# Maximum number of length buckets in the plan. This bounds the data collected and broadcast to 1,024 counts and about
# 90,000 patterns. For longer sequences, planning rounds lengths up to a multiple of 1/1,024 of the capacity.
PLANNED_LENGTHS = 1024


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks.

    Each chunk has a zero-based ``piece`` index, ``start``, ``length`` and binary ``ids``. Only documents longer than
    ``capacity`` tokens are split; the first chunk may be partial and the rest are full. A null or empty text produces
    one chunk containing only ``end_id``.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        document_texts(docs),
        _cut,
        schema,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        capacity=capacity,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``doc_id`` and ``piece`` uniquely identify a chunk and break ties, so the result is independent of partitioning.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    n_buckets = min(capacity, PLANNED_LENGTHS)
    bucketed = chunks.select(
        "doc_id",
        "piece",
        "length",
        ceil(col("length") * n_buckets / capacity).alias("size"),
    )

    histogram = np.zeros(n_buckets + 1, np.int64)
    for size, count in (
        bucketed.groupBy(when(col("size").between(1, n_buckets), col("size")))
        .count()
        .collect()
    ):
        if size is None:
            raise ValueError(f"every piece must have between 1 and {capacity} ids")
        histogram[size] = count
    slots = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram))
        )
    )

    slot_rank = col("rank") - col("first_rank")
    with_slots = (
        _rank_within_size(bucketed)
        .join(slots, "size")
        .filter((slot_rank >= 0) & (col("rank") < col("end_rank")))
    )
    assigned = with_slots.withColumn(
        "sequence_id", col("first_sequence") + floor(slot_rank / col("per_sequence"))
    )
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("doc_id", "piece")
    )
    positions = assigned.select(
        "doc_id",
        "piece",
        "sequence_id",
        (running_length - col("length")).alias("offset"),
    )
    return chunks.join(positions, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _rank_within_size(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each size from 0 in hash order, splitting each size into one hash range per task."""
    hashed = chunks.withColumn(
        "order", shiftrightunsigned(xxhash64("doc_id", "piece"), 32)
    )
    partitioned = hashed.withColumn(
        "part", shiftright(col("order") * shuffle_partitions(chunks), 32)
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("part")) - col(
        "count"
    )
    partition_offsets = (
        partitioned.groupBy("size", "part")
        .count()
        .select("size", "part", rank_offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("size", "part").orderBy("order", "doc_id", "piece")
    )
    return partitioned.join(partition_offsets, ["size", "part"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build a lookup table from chunk rank ranges to sequences, with one row per size in each pattern."""
    rows = []
    next_rank = [0] * (PLANNED_LENGTHS + 1)
    next_sequence = 0
    for pattern, count in plan:
        for size, per_sequence in pattern.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * per_sequence,
                    next_sequence,
                    per_sequence,
                )
            )
            next_rank[size] += count * per_sequence
        next_sequence += count
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns),
        ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"],
    )


def _cut(
    block: pa.RecordBatch, tokenizer_path: str, end_id: int, capacity: int
) -> dict:
    ids, offsets = load_encoder(tokenizer_path).encode(block["text"], end_id)
    n_extra_chunks, remainder = np.divmod(np.diff(offsets) - 1, capacity)
    doc_idx = np.repeat(np.arange(len(block)), n_extra_chunks + 1)
    chunk_idx = concat_ranges(np.zeros(len(block), np.int64), n_extra_chunks + 1)
    chunk_offsets = lengths_to_offsets(
        np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
    )
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": chunk_offsets[:-1] - offsets[doc_idx],
        "length": np.diff(chunk_offsets),
        "ids": to_binary_array(ids, chunk_offsets),
    }
