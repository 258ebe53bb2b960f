"""Running numpy code on the Arrow batches of a task, a bounded piece at a time."""

import ctypes
import functools
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweave.sources import files
from clickweave.sources.scratch import application_path

# Working arrays are some twenty times as large as the text that they describe.
BLOCK_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


@functools.lru_cache(maxsize=8)
def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this package. One that runs from an archive was shipped by its launcher."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = application_path(spark, package.name) + ".zip"
    files.write_bytes_atomically(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def _release_freed_memory() -> None:
    """Hand back what the allocators hold in reserve. A worker outlives its task, and would idle at its peak size."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame,
    function: Callable[..., Batches],
    schema: StructType | str,
    **arguments,
) -> DataFrame:
    """``function(batches, **arguments)`` on each partition."""
    _ship_package(rows.sparkSession)

    def on_partition(batches):
        yield from function(batches, **arguments)
        _release_freed_memory()

    on_partition.__name__ = function.__name__
    return rows.mapInArrow(on_partition, schema)


def map_cogrouped_batches(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[..., pa.Table],
    schema: StructType | str,
    **arguments,
) -> DataFrame:
    """``function(left rows, right rows, **arguments)`` for each value of ``keys``, whose rows must fit in memory."""
    _ship_package(left.sparkSession)

    def on_group(left_rows, right_rows):
        return function(left_rows, right_rows, **arguments)

    on_group.__name__ = function.__name__
    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(on_group, schema)
    )


def map_blocks(
    rows: DataFrame,
    function: Callable[..., dict],
    schema: StructType | str,
    **arguments,
) -> DataFrame:
    """``function(block, **arguments)``, which returns columns by name, on blocks of about equal ``text`` size."""

    def each_block(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(function(block, **arguments))

    each_block.__name__ = function.__name__
    return map_batches(rows, each_block, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Batches:
    """Slices of the batches with about ``size`` bytes of ``text``, or more to finish a row."""
    for batch in batches:
        for start, end in chunk_ranges(byte_view(batch["text"])[1], size):
            yield batch[start:end]


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of the items between ``offsets`` that begin within the same stretch of ``size`` units."""
    return pairwise(run_bounds(offsets[:-1] // size).tolist())


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    bounds = np.ones(len(values) + 1, bool)
    bounds[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(bounds)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int = BLOCK_BYTES
) -> Batches:
    """Recut batches that are sorted by ``key`` to about ``size`` bytes, or more to finish a key."""
    held, held_bytes, open_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        row_bytes = batch.nbytes / len(batch)
        group_starts = run_bounds(keys)[int(keys[0] == open_key) : -1]
        start = 0
        while (
            cut := group_starts.searchsorted(start + (size - held_bytes) / row_bytes)
        ) < len(group_starts):
            yield pa.concat_batches([*held, batch[start : group_starts[cut]]])
            held, held_bytes, start = [], 0, group_starts[cut]
        held.append(batch[start:])
        held_bytes = held_bytes + len(held[-1]) * row_bytes
        open_key = keys[-1]
    if held:
        yield pa.concat_batches(held)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or binaries end to end, and the offsets between them, without copying."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary for each stretch of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_to_matrix(values: pa.Array, dtype) -> np.ndarray:
    """Binaries of equal length as the rows of a matrix."""
    return byte_view(values)[0].view(dtype).reshape(len(values), -1)


def matrix_to_binary(values: np.ndarray) -> pa.Array:
    """The reverse of :func:`matrix`."""
    return to_binary_array(values.ravel(), np.arange(len(values) + 1) * values.shape[1])


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets between items of the given lengths, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system that lets a task reach a path or URI, and the path within it."""
    scheme, colon, rest = path.partition(":/")
    if colon and scheme != "file":
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")
    return fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else path
