"""Compute exact token statistics for a corpus from a histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths. Totals, quantiles and
context-limit statistics are all derived from cumulative sums over those lengths in descending order.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    when,
    zeroifnull,
)

from clickweave.llm.batches import map_blocks
from clickweave.llm.corpus import store_small, document_texts
from clickweave.llm.tokenizing import load_encoder

# Lengths per band. Aggregating by band means a single task sorts only the bands, never the whole histogram.
BAND_LENGTHS = 128


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per document, excluding special tokens. Null or empty text has 0 tokens."""
    return map_blocks(
        document_texts(docs),
        _count,
        "doc_id long, n_tokens long",
        tokenizer_path=tokenizer_path,
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its ``n_docs`` and the next ``shorter_length``, if any.

    ``docs_at_least`` and ``tokens_at_least`` count the documents of at least this length and their tokens.
    ``share_at_most`` is the fraction of documents of at most this length, and ``truncated_tokens`` is what remains
    of ``total_tokens`` if all ``total_docs`` are truncated to this length.
    """
    counts = store_small(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    length = col("n_tokens")
    banded_df = counts.withColumns(
        {"band": floor(length / BAND_LENGTHS), "tokens": length * col("n_docs")}
    )

    band_aggs = (
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max(length).alias("longest"),
    )
    desc_window = Window.orderBy(desc("band"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = banded_df.groupBy("band").agg(*band_aggs)
    bands = bands.select(
        "band",
        lead("longest").over(desc_window).alias("longest_below"),
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_above")
            for name in ("docs", "tokens")
        ),
        *(
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ),
    )

    band_window = Window.partitionBy("band").orderBy(length.desc())
    cumulative_df = banded_df.join(bands, "band").select(
        "n_tokens",
        "n_docs",
        coalesce(lead(length).over(band_window), "longest_below").alias(
            "shorter_length"
        ),
        (F.sum("n_docs").over(band_window) + col("docs_above")).alias("docs_at_least"),
        (F.sum("tokens").over(band_window) + col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    cumulative_fraction = (_shorter_doc_count() + col("n_docs")) / col("total_docs")
    return cumulative_df.withColumns(
        {
            "share_at_most": cumulative_fraction,
            "truncated_tokens": _tokens_within(length),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` (tokens retained) and ``truncated_docs`` (documents shortened) per ``context_limit``."""

    def covers_limit(limit: Column) -> Column:
        is_longest = col("docs_at_least") == col("n_docs")
        return (limit > coalesce("shorter_length", lit(-1))) & (
            (limit <= col("n_tokens")) | is_longest
        )

    limit = col("context_limit")
    matching_limits = F.filter(
        lit(sorted(set(limits))).cast("array<long>"), covers_limit
    )
    truncated_docs = col("docs_at_least") - when(
        limit >= col("n_tokens"), col("n_docs")
    ).otherwise(0)
    return histogram.withColumn("context_limit", explode(matching_limits)).select(
        limit,
        _tokens_within(least(limit, "n_tokens")).alias("truncated_tokens"),
        truncated_docs.alias("truncated_docs"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each ``quantile``, return the smallest ``n_tokens`` whose cumulative fraction of documents reaches it."""

    def covers_quantile(quantile: Column) -> Column:
        rank = greatest(
            ceil(quantile.cast("decimal(13, 12)") * col("total_docs")), lit(1)
        )
        return (rank - _shorter_doc_count()).between(1, col("n_docs"))

    matching_quantiles = F.filter(
        lit(sorted(set(map(float, quantiles)))), covers_quantile
    )
    return histogram.select(explode(matching_quantiles).alias("quantile"), "n_tokens")


def _shorter_doc_count() -> Column:
    return col("total_docs") - col("docs_at_least")


def _tokens_within(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")


def _count(block: pa.RecordBatch, tokenizer_path: str) -> dict:
    _, offsets = load_encoder(tokenizer_path).encode(block["text"])
    return {"doc_id": block["doc_id"], "n_tokens": np.diff(offsets)}
