"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
their input columns. Edge cases are handled as described in :mod:`clickweave.llm`: rows with a null id are dropped,
rows are deduplicated by id, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from clickweave.llm.corpus import step_settings, without
from clickweave.llm.minhash import find_near_duplicates
from clickweave.llm.packing import pack_chunks
from clickweave.llm.quality import evaluate_quality
from clickweave.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    toxicity_model,
    training_chunks,
)
from clickweave.llm.suffix_dedup import remove_repeated_text
from clickweave.llm.toxicity import score_toxicity
from clickweave.sources.scratch import scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return without(
        docs,
        score_toxicity(docs, toxicity_model(spark, sf_dir)).filter("predicted = 1"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return without(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return without(docs, find_near_duplicates(docs).filter("NOT kept"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long, previously seen substrings from ``text`` and recompute ``n_chars``. No documents are dropped."""
    deduped = remove_repeated_text(docs)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        coalesce(length("text").cast(deduped.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    packed_chunks = pack_chunks(training_chunks(docs), SEQUENCE_TOKENS)
    return packed_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, passing results between stages as Parquet.

    A stage's scratch tables are released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), step_settings(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
