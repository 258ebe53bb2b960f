"""Normalize inconsistent spellings of the same user, product or category."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, pandas_udf, struct, when

from clickweave.sources.scratch import materialize
from clickweave.sources.table import Table

TEXT_COLUMNS = ("category", "product", "user_id", "event_type")


def spelling_replacements(events: DataFrame) -> DataFrame:
    """Map each non-canonical ``text`` per ``column_name`` to its ``replacement``, with its count in ``rows``.

    Values are normalized to Unicode NFC and trimmed of spaces; empty values become null. Among normalized values
    that match when lowercased, the most frequent is canonical. Ties go to the lexicographically smallest.
    """

    # Spark has no built-in Unicode normalization. The UDF runs only on each column's distinct values.
    @pandas_udf("tidy string, folded string")
    def normalize_text(texts: pd.Series) -> pd.DataFrame:
        normalized = [unicodedata.normalize("NFC", text).strip(" ") for text in texts]
        return pd.DataFrame(
            {"tidy": normalized, "folded": [text.lower() for text in normalized]}
        )

    values = events.unpivot([], list(TEXT_COLUMNS), "column_name", "text").where(
        col("text").isNotNull()
    )
    counts = values.groupBy("column_name", "text").agg(count("*").alias("rows"))
    spellings = materialize(
        counts.withColumn("forms", normalize_text("text")).select(
            *counts.columns, "forms.*"
        )
    )
    candidates = spellings.groupBy("column_name", "folded", "tidy").agg(
        (-F.sum("rows")).alias("rarity")
    )
    canonical = nullif(F.min(struct("rarity", "tidy"))["tidy"], lit("")).alias(
        "replacement"
    )
    mappings = spellings.join(
        candidates.groupBy("column_name", "folded").agg(canonical),
        ["column_name", "folded"],
    )
    return mappings.where("text IS DISTINCT FROM replacement").select(
        "column_name", "text", "replacement", "rows"
    )


def clean_clicks(events: DataFrame, output: str) -> DataFrame:
    """Normalize spellings and write the ``events`` and ``replacements`` tables.

    A rerun overwrites both tables under ``output``. Returns the cleaned events, each with a ``changed`` flag.
    """
    mapping_table, events_table = (
        Table(events.sparkSession, f"{output}/{name}")
        for name in ("replacements", "events")
    )
    mapping_table.replace(spelling_replacements(events))
    events = events.withColumn("changed", lit(False))
    for name in TEXT_COLUMNS:
        # Materialize each column's lookup separately so Spark can broadcast it if small, or split the join if not.
        lookup_df = materialize(
            mapping_table.read()
            .where(col("column_name") == name)
            .select(struct("*").alias("_fix"))
        )
        has_match = col("_fix").isNotNull()
        updates = {name: when(has_match, col("_fix.replacement")).otherwise(col(name))}
        joined_df = events.join(lookup_df, col(name) == col("_fix.text"), "left")
        events = joined_df.withColumns(
            {**updates, "changed": col("changed") | has_match}
        ).drop("_fix")
    events_table.replace(events)
    return events_table.read()
