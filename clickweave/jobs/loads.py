"""Split a backlog into incremental loads by arrival date."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from clickweave.functions.hashing import checksum
from clickweave.sources.scratch import scratch_path
from clickweave.sources.table import Table


def iter_loads_by_date(
    df: DataFrame, load_date: Column
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each load's date and rows, oldest first.

    The input is scanned once and staged by date, so each load reads only its own partition.
    """
    spark = df.sparkSession
    staging_table = Table(spark, scratch_path(spark, "loads"), "load_date")
    staging_table.replace(df.withColumn("load_date", load_date))
    for partition_date in staging_table.partitions():
        yield partition_date, staging_table.read([partition_date]).drop("load_date")


def compute_load_checksum(df: DataFrame) -> str:
    """Compute a checksum used to distinguish a replayed load from one with different data."""
    return df.agg(checksum(*df.columns)).first()[0]
