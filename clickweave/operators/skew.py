"""Row expansion helpers for skewed data, where a few keys account for most rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

# Rows with a higher replication count are split so that several tasks can expand them.
MAX_COPIES_PER_ROW = 4096


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rebalance_large_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Split counts above ``MAX_COPIES_PER_ROW`` into chunks and repartition them. Other rows are not shuffled."""
    is_large = col(count_col) > MAX_COPIES_PER_ROW
    remaining_counts = df.filter(is_large).withColumn(
        count_col, explode(sequence(count_col, lit(1), lit(-MAX_COPIES_PER_ROW)))
    )
    chunks = remaining_counts.withColumn(
        count_col, least(count_col, lit(MAX_COPIES_PER_ROW))
    )
    return df.filter(~is_large).union(chunks.repartition(_get_shuffle_partitions(df)))


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive."""
    return df.withColumn(
        count_col, explode(array_repeat(lit(True), col(count_col).cast("int")))
    ).drop(count_col)
