"""Profile CSV files with unknown schemas, parsing each by its own header and computing column statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower, when

from clickweave.functions.parsing import parse_strictly
from clickweave.sources.csv_files import (
    parse_columns_by_header,
    parse_file_headers,
    parse_field_map,
    read_lines,
)
from clickweave.sources.table import Table

_TYPE_COUNTS = {"integers": "bigint", "dates": "date", "times": "timestamp_ntz"}


def profile_csv(
    spark: SparkSession, source: str, output: str, name: str = "csv"
) -> DataFrame:
    """Count files, records, nulls, distinct values and values matching each type per lowercased ``column_name``.

    Registers the records as the temporary view ``<name>_records``. Files with invalid headers are excluded from
    all counts and listed with their error in the ``unusable_files`` table under ``output``.
    """
    lines = read_lines(spark, source)
    headers = parse_file_headers(lines)
    Table(spark, f"{output}/unusable_files").replace(
        headers.filter(col("fault").isNotNull())
    )
    parse_columns_by_header(lines, headers).createOrReplaceTempView(f"{name}_records")

    fields = parse_field_map(lines, headers).select(
        explode("fields").alias("column_name", "value")
    )
    value, frequency = col("value"), col("count")
    type_counts = (
        F.sum(when(parse_strictly(value, data_type).isNotNull(), frequency)).alias(
            alias
        )
        for alias, data_type in _TYPE_COUNTS.items()
    )
    value_counts = fields.groupBy("column_name", "value").count()
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("records"),
        F.sum(when(value.isNull(), frequency)).alias("nulls"),
        count(value).alias("distinct_values"),
        *type_counts,
    )
    header_names = headers.filter(col("fault").isNull()).select(
        explode("names").alias("name")
    )
    file_counts = header_names.groupBy(lower("name").alias("column_name")).agg(
        count("*").alias("files")
    )
    return (
        file_counts.join(column_stats, "column_name", "left")
        .fillna(0)
        .select(lit(name).alias("source"), "*")
    )


def profile_sources(
    spark: SparkSession, sources: Mapping[str, str], output: str
) -> DataFrame:
    """Run :func:`profile_csv` on each named source, using a separate ``output`` subdirectory, and union the results."""
    profiles = (
        profile_csv(spark, path, f"{output}/{name}", name)
        for name, path in sources.items()
    )
    return reduce(DataFrame.union, profiles)
