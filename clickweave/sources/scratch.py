"""Scratch storage in the cluster's shared checkpoint folder, so intermediate results survive executor loss."""

import functools
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.files import TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It then takes the folder in the environment variable
    ``CLICKWEAVE_LOCAL_SCRATCH``, or else its warehouse folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get("CLICKWEAVE_LOCAL_SCRATCH") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@functools.lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so that a long-running stream does not accumulate them."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def application_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark, get_shared_folder(spark)).path}/{name}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope` or the application exits."""
    scope = _scoped_folder.get()
    return (
        f"{scope.path}/{name}-{uuid.uuid4().hex}"
        if scope
        else application_path(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage, lets several consumers reuse the result, and gives the planner accurate
    size statistics for deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
