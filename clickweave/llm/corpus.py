"""DataFrame helpers shared by all corpus operators: input normalization, materialization and skewed joins."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickweave.sources.scratch import materialize

# Target number of rows per salt value when spreading a large group across tasks.
ROWS_PER_SALT = 500

# Caps the broadcast size. Any group outside the largest 10,000 holds under 0.01% of the rows.
_SALTED_GROUPS = 10_000

_PARTITIONS_PER_SMALL_FILE = 16

# Shuffle files are never reread once a step is materialized. Each Arrow batch has several copies outside the JVM heap.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup and small Arrow batches, without overriding session settings."""
    unset_keys = [name for name in _STEP_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, _STEP_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory with :func:`step_settings` applied."""
    with step_settings(rows.sparkSession):
        return materialize(rows)


def store_small(rows: DataFrame) -> DataFrame:
    """Coalesce and :func:`store` ids or counts. Partitions are sized for text and would otherwise give tiny files."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return store(
        rows.coalesce(
            max(cores, shuffle_partitions(rows) // _PARTITIONS_PER_SMALL_FILE)
        )
    )


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row by ``order_by`` for each non-null ``key``. If keys are unique, only the keys are shuffled."""
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.select(struct("*").alias("row"), rank.alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )


def tidy(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, a non-null ``text`` and ``extra_cols``. Invalid UTF-8 is replaced with U+FFFD."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    columns = {"doc_id": col("doc_id").cast("long"), "text": text, **extra_cols}
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def document_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Normalize documents with :func:`tidy` and deduplicate them by ``doc_id``."""
    return deduplicate_by_key(tidy(docs, **extra_cols), "doc_id", "text", *extra_cols)


def full_document_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns and choosing the same text as :func:`document_texts`."""
    return deduplicate_by_key(docs, "doc_id", "text", to_json(struct("*")))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, with their columns unchanged."""
    rejected_ids = store(rejected.select("doc_id"))
    deduped_df = full_document_rows(docs)
    return deduped_df.join(
        rejected_ids, deduped_df["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(corpus: DataFrame, bucket_bytes: int) -> int:
    """Return a multiple of the shuffle partition count that gives at most ``bucket_bytes`` of ``text`` per bucket."""
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = shuffle_partitions(corpus)
    return n_partitions * math.ceil(total_bytes / (n_partitions * bucket_bytes))


def repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Assign buckets to partitions round-robin and sort each partition by ``bucket``."""
    return rows.repartitionById(
        shuffle_partitions(rows), "bucket"
    ).sortWithinPartitions("bucket")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add each group's ``n_rows`` and ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    This is a skew-tolerant equivalent of a window over ``key``. It scans ``rows`` twice and drops null keys.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = store_small(
        rows.groupBy(key).agg(count("*").alias("n_rows"), *agg_exprs).filter(having)
    )
    return salted_join_groups(rows, groups, key, salt_by)


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to materialized ``groups`` (one row per key, with ``n_rows``), salting hot keys by ``salt_by``."""
    hot_keys = (
        groups.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(_SALTED_GROUPS)
    )
    salt_count = least(
        ceil(col("n_rows") / ROWS_PER_SALT), lit(shuffle_partitions(rows))
    )
    salts_df = broadcast(hot_keys.select(key, salt_count.alias("_salts")))
    n_salts = coalesce("_salts", lit(1))
    salt_hash = xxhash64(salt_by)
    salt = when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, n_salts))
    salted_df = (
        rows.join(salts_df, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = groups.join(salts_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.drop("_salts"), [key, "_salt"], how).drop(
        "_salt"
    )
