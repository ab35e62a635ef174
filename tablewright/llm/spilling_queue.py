"""A priority queue that spills to disk, so it can grow beyond a task's memory."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem

Entry = tuple[int, ...]
READ_BATCH_SIZE = 1024


class SpillingQueue:
    """A min-priority queue of equal-length tuples of 64-bit integers, used as a context manager.

    At most `capacity` entries are buffered in memory. On overflow they are spilled to `folder` as a sorted run, of which
    only the head stays in memory. Spill files are private to this queue, so a retried task starts from a clean state,
    and they are deleted on exit.
    """

    def __init__(self, folder: str, capacity: int):
        self._folder, self._capacity = folder, capacity
        self._waiting: list[Entry] = []
        self._heads: list[tuple[Entry, int]] = []
        self._runs: list[Iterator[Entry]] = []
        self._files: list[str] = []

    @property
    def n_spills(self) -> int:
        """The number of sorted runs spilled so far."""
        return len(self._runs)

    def push(self, entry: Entry) -> None:
        """Add an entry."""
        if len(self._waiting) >= self._capacity:
            self._spill()
        heapq.heappush(self._waiting, entry)

    def pop_below(self, limit: tuple) -> Iterator[Entry]:
        """Pop and yield the entries smaller than `limit`, in ascending order."""
        while True:
            if self._heads and self._heads[0][0] < min([limit, *self._waiting[:1]]):
                entry, run_index = heapq.heappop(self._heads)
                self._read_head(run_index)
                yield entry
            elif self._waiting and self._waiting[0] < limit:
                yield heapq.heappop(self._waiting)
            else:
                return

    def _spill(self) -> None:
        file_system, folder = FileSystem.from_uri(self._folder)
        path = f"{folder}/queue-{uuid.uuid4().hex}"
        run = np.array(sorted(self._waiting), np.int64)
        with file_system.open_output_stream(path) as stream:
            self._files.append(path)
            stream.write(run.tobytes())
        self._waiting.clear()
        self._runs.append(_read_run(file_system, path, *run.shape))
        self._read_head(len(self._runs) - 1)

    def _read_head(self, run_index: int) -> None:
        if head := next(self._runs[run_index], None):
            heapq.heappush(self._heads, (head, run_index))

    def __enter__(self) -> SpillingQueue:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._files:
            FileSystem.from_uri(self._folder)[0].delete_file(path)


def _read_run(
    file_system: FileSystem, path: str, n_entries: int, width: int
) -> Iterator[Entry]:
    for start in range(0, n_entries, READ_BATCH_SIZE):
        with file_system.open_input_file(path) as file:
            content = file.read_at(8 * width * READ_BATCH_SIZE, 8 * width * start)
        yield from map(
            tuple, np.frombuffer(content, np.int64).reshape(-1, width).tolist()
        )
