"""Parquet source tables for the named queries, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.schema import EVENT_FIELDS, SCORE_FIELDS, to_ddl

TABLES = {
    "click_events": to_ddl({**EVENT_FIELDS, "received_at": "timestamp_ntz"}),
    "scores_old": to_ddl({"row_no": "bigint", **SCORE_FIELDS}),
    "scores_new": to_ddl({"row_no": "bigint", **SCORE_FIELDS}),
    "score_exports": to_ddl(
        {"row_no": "bigint", "export_date": "date", **SCORE_FIELDS}
    ),
    "score_changes": to_ddl(
        {
            "change_no": "bigint",
            **SCORE_FIELDS,
            "status": "string",
            "received_at": "timestamp_ntz",
        }
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
