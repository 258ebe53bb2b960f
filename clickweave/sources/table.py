"""Job output tables with atomic commits and idempotent loads.

Spark's ``overwrite`` deletes the old files before the new ones exist, and ``append`` duplicates the rows
of a retried load. Here every write goes to a new folder under ``data/`` and becomes visible only once a
small manifest in ``commits/`` references it. The latest manifest holds the full table state: the current
folders and the committed loads. A table supports one writer at a time, which deletes only its own files.
"""

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweave.sources import files

# A table version stays readable for this many subsequent commits.
RETAINED_VERSIONS = 5

# Load ID prefix for streaming micro-batches. Only the last batch can be replayed, so only its ID is retained.
BATCH_PREFIX = "batch-"


class LoadConflictError(ValueError):
    """Raised when a load ID has already been committed with different content."""


class Table:
    """A folder of Parquet files with atomic commits, optionally partitioned by one column.

    The schema comes from the written data; declaring ``schema`` allows reads before the first write. Once a
    partition exceeds ``MAX_FOLDERS``, its recent folders are compacted, along with any older ones that are no larger.
    """

    MAX_FOLDERS = 12

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = schema
        self._version = -1
        self._note = {"folders": [], "loads": {}, "facts": {}}
        self._written: set[str] = set()
        self._retiring: deque[list[str]] = deque()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return "schema" in self._latest()

    def loads(self) -> list[str]:
        """Return the committed load IDs, oldest first."""
        return list(self._latest()["loads"])

    def has_taken(self, load_id: str | None, checksum: str | None = None) -> bool:
        """Return whether this load is committed. Raise :class:`LoadConflictError` on a ``checksum`` mismatch."""
        committed_loads = self._latest()["loads"]
        if committed_loads.get(load_id, checksum) != checksum:
            raise LoadConflictError(
                f"{self.path} has taken other rows as load {load_id}; give new rows a new load"
            )
        return load_id in committed_loads

    def facts(self) -> dict:
        """Return the metadata that writers recorded to avoid rescanning the data."""
        return self._latest()["facts"]

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """List current ``data/`` folders, oldest first, optionally by date, numeric or string partition values."""
        selected = None if partitions is None else {str(value) for value in partitions}
        return [
            name
            for name in self._latest()["folders"]
            if selected is None or name.rpartition("=")[2] in selected
        ]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted({folder.rpartition("=")[2] for folder in self.folders()})

    def superseded_folders(self) -> list[str]:
        """List unreferenced ``data/`` folders, which a retention policy may delete when they are not in use."""
        existing = files.list_names(self.spark, f"{self.path}/data")
        if self.partition_by:
            listings = (
                (folder, files.list_names(self.spark, f"{self.path}/data/{folder}"))
                for folder in existing
            )
            existing = [
                f"{folder}/{name}" for folder, names in listings for name in names
            ]
        return sorted(set(existing) - set(self.folders()))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the committed rows, valid for the next ``RETAINED_VERSIONS`` commits."""
        if self.exists():
            return self._read(self.folders(partitions))
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self.spark.createDataFrame([], self.schema)

    def along_with(
        self, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of the stored rows, if any."""
        return (
            self.read(partitions).select(*df.columns).union(df) if self.exists() else df
        )

    def append(self, df: DataFrame, load_id: str, checksum: str | None = None) -> None:
        """Append rows, unless this load is already committed."""
        self.replace(df, load_id, (), checksum)

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        partitions: Iterable | None = None,
        checksum: str | None = None,
        metadata: Mapping | None = None,
    ) -> None:
        """Add rows and ``metadata`` and drop ``partitions`` (default: all), unless this load is already committed."""
        if self.has_taken(load_id, checksum):
            return
        loads = self._note["loads"]
        if load_id is not None:
            loads = {
                k: v for k, v in loads.items() if not k.startswith(BATCH_PREFIX)
            } | {load_id: checksum}
        updates = {
            "loads": loads,
            "facts": {**self.facts(), **(metadata or {})},
            "schema": df.schema.jsonValue(),
        }
        self._commit(self.folders(partitions), self._write(df), **updates)
        self._compact()

    def drop(self, partitions: Iterable) -> None:
        """Drop the given partitions from the table."""
        if superseded := self.folders(partitions):
            self._commit(superseded, [])

    def merge(
        self,
        df: DataFrame,
        load_id: str | None,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the partitions present in ``df`` with ``combine(existing_rows, df)``."""
        if not self.has_taken(load_id):
            affected = [
                row[0] for row in df.select(self.partition_by).distinct().collect()
            ]
            self.replace(
                combine(self.read(affected) if self.exists() else df.limit(0), df),
                load_id,
                affected,
            )

    def _compact(self) -> None:
        by_partition = defaultdict(list)
        for folder in self._note["folders"]:
            by_partition[folder.partition("/")[2]].append(folder)
        fragmented = (
            folders
            for folders in by_partition.values()
            if len(folders) > self.MAX_FOLDERS
        )
        if to_compact := [
            folder
            for folders in fragmented
            for folder in self._recent_and_small(folders)
        ]:
            self._commit(
                to_compact, self._write(self._compacted(self._read(to_compact)))
            )

    def _recent_and_small(self, folders: list[str]) -> list[str]:
        sizes = [
            files.size(self.spark, f"{self.path}/data/{folder}") for folder in folders
        ]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df if self.partition_by else df.hint("rebalance")

    def _latest(self) -> dict:
        version = max(
            (
                int(name[:10])
                for name in files.list_names(self.spark, f"{self.path}/commits")
            ),
            default=-1,
        )
        if version != self._version:
            self._version, self._note = version, json.loads(
                files.read_text(self.spark, self._note_path(version))
            )
        return self._note

    def _note_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._note["schema"])
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", f"{self.path}/data")
        )
        return reader.load([f"{self.path}/data/{folder}" for folder in folders]).select(
            *schema.names
        )

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write_id=w{uuid.uuid4().hex}"
        target = f"{self.path}/data/{folder}"
        if self.partition_by:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(target, partitionBy=self.partition_by)
        return (
            [f"{folder}/{name}" for name in files.list_names(self.spark, target)]
            if self.partition_by
            else [folder]
        )

    def _commit(self, superseded: list[str], added: list[str], **updates) -> None:
        removed = set(superseded)
        path = self._note_path(self._version + 1)
        manifest = {
            **self._note,
            **updates,
            "folders": [f for f in self._note["folders"] if f not in removed] + added,
        }
        files.publish_text(self.spark, path, json.dumps(manifest))
        self._written.update(
            [path, *(f"{self.path}/data/{folder}" for folder in added)]
        )
        self._retiring.append(
            [
                self._note_path(self._version),
                *(f"{self.path}/data/{folder}" for folder in removed),
            ]
        )
        self._version, self._note = self._version + 1, manifest
        if len(self._retiring) > RETAINED_VERSIONS:
            self._remove_own(self._retiring.popleft())

    def _remove_own(self, paths: list[str]) -> None:
        for path in self._written.intersection(paths):
            self._written.remove(path)
            files.remove(self.spark, path)
            parent = path.rpartition("/")[0]
            if parent.startswith(
                f"{self.path}/data/write_id="
            ) and not files.list_names(self.spark, parent):
                files.remove(self.spark, parent)


class MergedTable(Table):
    """A merge-on-read table with one row per key, where a load writes only its own rows.

    Loads are appended, and ``resolve`` reduces each key to one row at read time. It must be commutative
    and associative, because it is also applied to subsets of the data during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema=schema)
        self._resolve = resolve

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, resolved to one row per key."""
        return self._resolve(super().read(partitions))

    def upsert(self, df: DataFrame, load_id: str, checksum: str | None = None) -> None:
        """Upsert rows, unless this load is already committed."""
        self.append(self._resolve(df), load_id, checksum)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self._resolve(df)
