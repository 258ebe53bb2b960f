"""Null filtering and null-safe joins."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``on`` with null-safe equality and an optional extra condition. Supports inner, left, semi and anti."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    ).drop(*right_aliases.values())
