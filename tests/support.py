"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.sources.warehouse import TABLES
from tests.odd_tables import SCHEMAS

BASE_TIME = datetime(2023, 10, 9)

# Make Spark plan small inputs like large ones, with multiple partitions and shuffle joins.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def work_done(spark, folder):
    """Yield the block's task read, shuffle and write metrics, populated on exit from an event log in a new ``folder``."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    settings = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), log_uri, settings
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "work").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read_rows"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written_rows"] += task_metrics["Output Metrics"]["Records Written"]
            shuffle_read_rows = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["most_rows_in_a_task"] = max(
                metrics["most_rows_in_a_task"], shuffle_read_rows
            )


def time_at(second):
    """Return the timestamp ``second`` seconds after ``BASE_TIME`` (a Monday at midnight)."""
    return None if second is None else BASE_TIME + timedelta(seconds=second)


def day(day_number):
    return (
        None if day_number is None else date(2023, 10, 8) + timedelta(days=day_number)
    )


def click(second, product="A", user="u", category="c", kind="view", received=None):
    """Build a click event record. The arrival time defaults to the event time."""
    return (
        category,
        product,
        user,
        time_at(second),
        kind,
        time_at(received if received is not None else second or 0),
    )


def frame(spark, records, ddl):
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_clicks_df(spark, records):
    return frame(spark, records, TABLES["click_events"])


def scores(spark, records):
    """Build a snapshot DataFrame from (user, day number, score) records given in file order."""
    rows = [
        (row_no, user, day(day_number), score)
        for row_no, (user, day_number, score) in enumerate(records)
    ]
    return frame(spark, rows, TABLES["scores_old"])


def _sort_key(row):
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in row]
    )


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def collect_session_bounds(df):
    """Return the sorted, distinct session (start, end) pairs in seconds since ``BASE_TIME``."""
    pairs = {
        pair
        for pair in collect_rows(df, "session_start", "session_end")
        if pair[0] is not None
    }
    return sorted(
        tuple((time - BASE_TIME).total_seconds() for time in pair) for pair in pairs
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def write_csv_files(data_dir, table, folder, predicate="true", line_end="\n"):
    """Export a table of raw lines to files named ``<file_id>.csv`` and return the output directory's path."""
    folder.mkdir(parents=True, exist_ok=True)
    query = f"SELECT file_id, list(line_text ORDER BY line_no) FROM {table} WHERE {predicate} GROUP BY 1"
    for file_id, lines in fetch_sql_rows(data_dir, query):
        (folder / f"{file_id}.csv").write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(folder)


def with_file_numbers(df):
    """Convert the ``file_id`` paths of files written by :func:`write_csv_files` back to numeric IDs."""
    return df.withColumn(
        "file_id", regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("long")
    )
