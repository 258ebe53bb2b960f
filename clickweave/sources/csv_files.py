"""CSV readers for click logs and score snapshots.

A *location* is a CSV file, a folder or a glob of them, or a ``.parquet`` archive of their lines with
the columns ``file_id``, ``line_no`` and ``line_text``. Partition folders such as ``side=old`` and extra
archive columns act as labels; ``labels={"side": "old"}`` filters on that column if it exists.

Each file starts with a header and has one record per line. Fields are mapped by position, unless they
are read by header, and are not trimmed. An empty field is null. Inside double quotes, a backslash
escapes a quote.
"""

from collections.abc import Mapping, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    exists,
    explode,
    get,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from clickweave.functions.parsing import parse_strictly, split_raw_fields, unquote
from clickweave.schema import EVENT_FIELDS, SCORE_FIELDS
from clickweave.sources.scratch import materialize

Labels = Mapping[str, str] | None


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _filter_by_labels(df: DataFrame, labels: Labels) -> DataFrame:
    for label, value in (labels or {}).items():
        if label in df.columns:
            df = df.filter(col(label) == value)
    return df


def with_file_splits(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to a batch or streaming text scan, and rename ``value`` to ``line_text``."""
    source_columns = {
        "file_id": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
    }
    return text_df.withColumns(source_columns).withColumnRenamed("value", "line_text")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the unshuffled result of :func:`with_file_splits`.

    Large files are still read in parallel: each task numbers its own split, and cumulative split line
    counts convert those numbers into positions in the file.
    """
    indexed = materialize(lines.withColumn("_stamp", monotonically_increasing_id()))
    splits = indexed.groupBy("file_id", "split").agg(
        count("*").alias("_lines"), F.max("_stamp").alias("_last")
    )
    last_line_no = F.sum("_lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = materialize(
        splits.select("file_id", "split", (last_line_no - col("_last")).alias("_shift"))
    )
    numbered = indexed.join(offsets, ["file_id", "split"]).withColumn(
        "line_no", col("_stamp") + col("_shift")
    )
    return numbered.drop("split", "_stamp", "_shift")


def read_lines(spark: SparkSession, location: str, labels: Labels = None) -> DataFrame:
    """Read the lines at a location with their ``file_id`` and ``line_no``. A plain file's ID is its path."""
    if _is_archive(location):
        return _filter_by_labels(spark.read.parquet(location), labels)
    return number_lines(
        with_file_splits(_filter_by_labels(spark.read.text(location), labels))
    )


def is_data_line() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return (col("line_no") != 1) & (trim("line_text") != "")


def split_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split each line into string columns and add ``complete``, true if the field count matches ``names``."""
    # The generator stops Spark from pushing down later filters on the fields and splitting the line again.
    split_df = lines.withColumn(
        "_fields", explode(array(split_raw_fields(col("line_text"))))
    )
    fields = {name: unquote(get("_fields", index)) for index, name in enumerate(names)}
    return split_df.withColumns(
        {**fields, "complete": size("_fields") == len(names)}
    ).drop("_fields")


def cast_columns(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. Malformed values become null."""
    return records.withColumns(
        {
            name: parse_strictly(col(name), data_type)
            for name, data_type in fields.items()
        }
    )


def read_fields(
    spark: SparkSession, location: str, names: Sequence[str], labels: Labels = None
) -> DataFrame:
    """Read the records at a location as string columns. Missing fields are null and extra ones are dropped."""
    return split_lines(
        read_lines(spark, location, labels).filter(is_data_line()), names
    ).select(*names)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header ``names`` and ``fault`` (null if valid) per ``file_id``. Names are case-insensitive."""
    headers = lines.groupBy("file_id").agg(
        F.max(when(col("line_no") == 1, col("line_text"))).alias("header")
    )
    parsed = headers.withColumn(
        "names", transform(split_raw_fields(col("header")), unquote)
    )
    header_error = (
        when(col("header").isNull(), "missing")
        .when(trim("header") == "", "blank")
        .when(exists("names", lambda name: name.isNull()), "empty_name")
        .when(
            size(array_distinct(_lowercase_header_names())) < size("names"),
            "repeated_name",
        )
    )
    return materialize(parsed.select("file_id", "names", header_error.alias("fault")))


def _lowercase_header_names() -> Column:
    return transform("names", lambda name: lower(name))


def parse_field_map(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse records from files with a valid header into ``fields``, a map of lowercase column names to strings."""
    records = lines.filter(is_data_line()).join(
        headers.filter(col("fault").isNull()), "file_id"
    )
    raw_fields = F.slice(split_raw_fields(col("line_text")), 1, size("names"))
    entries = zip_with(
        _lowercase_header_names(),
        raw_fields,
        lambda name, field: struct(name, unquote(field)),
    )
    return records.select(explode(array(map_from_entries(entries))).alias("fields"))


def parse_columns_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Expand :func:`parse_field_map` into one string column per header name, null for files without that column."""
    names = headers.filter(col("fault").isNull()).select(
        posexplode("names").alias("place", "name")
    )
    columns = sorted(
        names.groupBy(lower("name")).agg(F.min("place"), F.min("name")).collect(),
        key=itemgetter(1, 0),
    )
    return parse_field_map(lines, headers).select(
        *(col("fields")[key].alias(name) for key, _, name in columns)
    )


def resolve_header_names(lines: DataFrame, expected: Sequence[str]) -> list[str]:
    """Return the first header's names for the ``expected`` columns, or ``expected`` if any is missing or duplicated."""
    header = lines.filter(col("line_no") == 1).orderBy("file_id").limit(1)
    names = list(split_lines(header, expected).select(*expected).first() or ())
    return (
        names
        if len({name.lower() for name in names if name}) == len(expected)
        else list(expected)
    )


def read_untyped(spark: SparkSession, location: str) -> DataFrame:
    """Read records as string columns named by each file's header. Raise ``ValueError`` on an invalid header."""
    lines = read_lines(spark, location)
    headers = parse_file_headers(lines)
    if invalid_header := headers.filter(col("fault").isNotNull()).first():
        raise ValueError(
            f"the header of file {invalid_header.file_id} cannot name its columns: {invalid_header.fault}"
        )
    return parse_columns_by_header(lines, headers)


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read click files with the event schema, ignoring their headers."""
    return cast_columns(read_fields(spark, location, list(EVENT_FIELDS)), EVENT_FIELDS)


def read_scores(spark: SparkSession, location: str, labels: Labels = None) -> DataFrame:
    """Read score files with the score schema, ignoring their headers."""
    return cast_columns(
        read_fields(spark, location, list(SCORE_FIELDS), labels), SCORE_FIELDS
    )
