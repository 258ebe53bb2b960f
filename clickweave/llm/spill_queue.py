"""A priority queue that spills sorted runs to disk when it exceeds its memory limit."""

import uuid
from dataclasses import dataclass

import numpy as np

from clickweave.llm.batches import resolve_file_system

_NO_RECORDS = np.empty((0, 2), np.int64)
_RECORD_BYTES = 16
_PAGE_RECORDS = 8192
_INT64_MIN = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: each queue keeps about ``records`` in memory and spills the rest to its own files in ``folder``."""

    folder: str
    records: int = 1_000_000


def _merge_sorted(parts: list[np.ndarray]) -> np.ndarray:
    records = np.concatenate(parts)
    return records.take(records[:, 0].argsort(kind="stable"), axis=0)


class _SortedRun:
    """A sorted run of records. ``head`` holds the whole run, or the read-ahead buffer once it is spilled to disk."""

    def __init__(self, records: np.ndarray):
        self.head = records
        self._file = None

    @property
    def on_disk(self) -> bool:
        return self._file is not None

    def move_to(self, folder: str) -> None:
        self._system, spill_dir = resolve_file_system(folder)
        self._system.create_dir(spill_dir)
        self._path = f"{spill_dir}/{uuid.uuid4().hex}.run"
        with self._system.open_output_stream(self._path) as file:
            file.write(self.head.data)
        self.head, self._file = _NO_RECORDS, self._system.open_input_file(self._path)

    def read_ahead(self, count: int) -> None:
        if self.on_disk and len(self.head) < count:
            page = np.frombuffer(
                self._file.read(count * _RECORD_BYTES), np.int64
            ).reshape(-1, 2)
            self.head = np.concatenate([self.head, page])
            if len(page) < count:
                self.close()

    def take_below(self, key: int) -> np.ndarray:
        split_index = self.head[:, 0].searchsorted(key)
        records, self.head = self.head[:split_index], self.head[split_index:]
        return records

    def close(self) -> None:
        if self.on_disk:
            self._file.close()
            self._system.delete_file(self._path)
            self._file = None


class SpillQueue:
    """A min-priority queue of records with a unique 64-bit key and a 64-bit value, pushed and popped in batches.

    ``_front`` buffers every record with a key below ``_horizon``, about one page. Other records accumulate in sorted
    runs of doubling length, which are merged and spilled to disk when they exceed the memory limit. Use the queue as
    a context manager to clean up its spill files.
    """

    def __init__(self, spill: SpillConfig):
        self._spill = spill
        self._page = max(1, min(_PAGE_RECORDS, spill.records // 16))
        self._front = _NO_RECORDS
        self._horizon = _INT64_MIN
        self._recent: list[np.ndarray] = []
        self._recent_count = 0
        self._runs: list[_SortedRun] = []

    def __enter__(self) -> "SpillQueue":
        return self

    def __exit__(self, *_) -> None:
        for run in self._runs:
            run.close()

    def push(self, records: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        split_index = records[:, 0].searchsorted(self._horizon)
        if split_index:
            self._front = _merge_sorted([self._front, records[:split_index]])
        if split_index < len(records):
            self._recent.append(records[split_index:])
            self._recent_count += len(records) - split_index
            if self._recent_count > self._spill.records // 2:
                self._close_run()

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the records with the smallest keys. It is empty only if the queue is empty."""
        if not len(self._front):
            self._advance()
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first ``count`` records returned by the last :meth:`peek`."""
        self._front = self._front[count:]

    def _close_run(self) -> None:
        parts, count = self._recent, self._recent_count
        should_spill = (
            count + sum(len(run.head) for run in self._runs if not run.on_disk)
            > self._spill.records
        )
        while (
            self._runs
            and not self._runs[-1].on_disk
            and (should_spill or len(self._runs[-1].head) <= count)
        ):
            parts.append(self._runs.pop().head)
            count += len(parts[-1])
        self._runs.append(_SortedRun(_merge_sorted(parts)))
        if should_spill:
            self._runs[-1].move_to(self._spill.folder)
        self._recent, self._recent_count = [], 0

    def _advance(self) -> None:
        if self._recent:
            self._close_run()
        for run in self._runs:
            run.read_ahead(self._page)
        self._runs = [run for run in self._runs if len(run.head)]
        if self._runs:
            keys = np.concatenate([run.head[: self._page, 0] for run in self._runs])
            last_index = min(self._page, len(keys)) - 1
            self._horizon = np.partition(keys, last_index)[last_index] + 1
            self._front = _merge_sorted(
                [run.take_below(self._horizon) for run in self._runs]
            )
