"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans import (
    estimates,
    job_runs,
    learning,
    product_reports,
    score_reports,
    session_reports,
    sessionizing,
    stream_runs,
)

MODULES = (
    sessionizing,
    session_reports,
    product_reports,
    score_reports,
    estimates,
    learning,
    job_runs,
    stream_runs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

QUERY_SQL: dict[str, str] = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
