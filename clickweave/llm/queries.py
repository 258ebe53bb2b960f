"""Run the corpus operators with production settings on a directory's ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from clickweave.llm import bpe
from clickweave.llm.embedding_dedup import find_near_duplicate_vectors
from clickweave.llm.minhash import MinHash, find_near_duplicates
from clickweave.llm.packing import chunk_documents, pack_chunks
from clickweave.llm.quality import evaluate_quality
from clickweave.llm.substring_dedup import remove_repeated_passages
from clickweave.llm.suffix_dedup import remove_repeated_bytes
from clickweave.llm.token_counts import length_histogram, token_lengths
from clickweave.llm.token_files import read_token_files, write_token_files
from clickweave.llm.tokenizing import ID_TYPE, tokenizer_file
from clickweave.llm.toxicity import ToxicityModel, score_toxicity
from clickweave.llm.toxicity_training import train_toxicity
from clickweave.sources.scratch import scratch_path, scratch_scope
from clickweave.sources.warehouse import table_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    with scratch_scope(spark):
        return train_toxicity(
            read_documents(spark, data_dir), labels.filter(~held_out())
        )


def training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with its token ids and their checksum."""
    chunks = chunk_documents(
        docs, tokenizer_file(TOKENIZER_FILENAME), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_misspelled",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        training_chunks(read_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's position and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_file(TOKENIZER_FILENAME),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and their decoded bytes."""
    return bpe.round_trip(
        read_documents(spark, data_dir), tokenizer_file(RANKS_FILENAME)
    ).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and near-duplicate cluster, comparing only vectors with the same label."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), within="label"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _removed_units().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with the quantile and truncated total at each length."""
    return length_histogram(
        token_lengths(
            read_documents(spark, data_dir), tokenizer_file(TOKENIZER_FILENAME)
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 20-word passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _removed_units().alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def _removed_units() -> Column:
    return aggregate(
        "removed.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
