"""Priority queues and arrays that spill to disk when they exceed a memory budget in a task."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
from pyarrow import fs

from touchledger.storage import resolve_arrow_filesystem

# Spilled runs are read in pages whose size is the memory budget divided by this value.
_PAGES_PER_BUDGET = 256
# Size threshold for merging short in-memory runs, which limits the number of runs to search.
_SHORT_RUN_ROWS = 1 << 12


class SpillWorkspace:
    """Files of one task attempt, in a folder of its own under ``parent`` that goes with the block.

    ``memory_bytes`` is what each queue or array may hold in memory. The store is not touched
    until one of them needs more.
    """

    def __init__(self, parent: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.spilled_bytes = 0
        self._parent = parent
        self._files = 0

    @cached_property
    def _folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, parent = resolve_arrow_filesystem(self._parent)
        path = f"{parent}/task-{uuid.uuid4().hex}"
        filesystem.create_dir(path)
        return filesystem, path

    def _new_file(self, size_bytes: int) -> str:
        self._files += 1
        self.spilled_bytes += size_bytes
        return f"{self._folder[1]}/{self._files}"

    def zeros(self, count: int, kind: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if over budget and the filesystem is local."""
        size_bytes = count * np.dtype(kind).itemsize
        if size_bytes <= self.memory_bytes or not isinstance(
            self._folder[0], fs.LocalFileSystem
        ):
            return np.zeros(count, kind)
        return np.asarray(
            np.memmap(self._new_file(size_bytes), kind, "w+", shape=(count,))
        )

    def spill(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Write rows eagerly and return a page iterator that deletes the file once exhausted."""
        filesystem = self._folder[0]
        path = self._new_file(rows.nbytes)
        with filesystem.open_output_stream(path) as sink:
            sink.write(rows.data.cast("B"))
        dtype = rows.dtype
        num_columns = rows.shape[1]
        row_bytes = rows[0].nbytes
        page_bytes = (
            max(1, self.memory_bytes // _PAGES_PER_BUDGET // row_bytes) * row_bytes
        )

        def read_pages() -> Iterator[np.ndarray]:
            with filesystem.open_input_stream(path) as source:
                while page := source.read(page_bytes):
                    yield np.frombuffer(page, dtype).reshape(-1, num_columns)
            filesystem.delete_file(path)

        return read_pages()

    def __enter__(self) -> SpillWorkspace:
        return self

    def __exit__(self, *_) -> None:
        if "_folder" in vars(self):
            filesystem, path = self._folder
            filesystem.delete_dir(path)


class SpillingArray:
    """An append-only array builder that spills chunks beyond the memory budget to disk."""

    def __init__(self, workspace: SpillWorkspace, kind: type):
        self.size = 0
        self._workspace, self._kind = workspace, kind
        self._parts: list[Iterable[np.ndarray]] = []

    def append(self, values: np.ndarray) -> None:
        if not len(values):
            return
        chunk = np.array(values, self._kind)[:, None]
        self.size += len(chunk)
        fits_in_memory = self.size * chunk.itemsize <= self._workspace.memory_bytes
        self._parts.append([chunk] if fits_in_memory else self._workspace.spill(chunk))

    def finish(self) -> np.ndarray:
        """Concatenate all chunks into one workspace-allocated array and reset the builder."""
        result = self._workspace.zeros(self.size, self._kind)
        offset = 0
        for page in chain.from_iterable(self._parts):
            result[offset : offset + len(page)] = page[:, 0]
            offset += len(page)
        self.size, self._parts = 0, []
        return result


class _SortedRun:
    """A sorted run with its ``head`` in memory and any remaining ``pages`` on disk."""

    def __init__(self, head: np.ndarray, pages: Iterator[np.ndarray] | None = None):
        self.head = head
        self.pages = pages
        self.least = int(head[0, 0])

    def take_below(self, bound: int) -> np.ndarray:
        split_index = self.head[:, 0].searchsorted(bound)
        rows, self.head = self.head[:split_index], self.head[split_index:]
        if not len(self.head) and self.pages is not None:
            self.head = next(self.pages, self.head)
        self.least = int(self.head[0, 0]) if len(self.head) else None
        return rows


def _merge_sorted(runs: list[np.ndarray]) -> np.ndarray:
    if len(runs) == 1:
        return runs[0]
    rows = np.concatenate(runs)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)


class SpillingQueue:
    """A priority queue of integer tuples, whose first field is a unique key.

    Tuples are pushed and popped in sorted batches. When the in-memory runs exceed the budget,
    they are merged into a single run and spilled to disk.
    """

    def __init__(self, workspace: SpillWorkspace):
        self._workspace = workspace
        self._held: list[_SortedRun] = []
        self._spilled: list[_SortedRun] = []
        self._held_bytes = 0

    def least_key(self) -> int | None:
        """Return the smallest key, or ``None`` if the queue is empty."""
        return min([run.least for run in self._spilled + self._held], default=None)

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by key."""
        if not len(rows):
            return
        self._held_bytes += rows.nbytes
        while (
            self._held and len(self._held[-1].head) <= 2 * len(rows) <= _SHORT_RUN_ROWS
        ):
            rows = _merge_sorted([self._held.pop().head, rows])
        self._held.append(_SortedRun(rows))
        if self._held_bytes > self._workspace.memory_bytes:
            pages = self._workspace.spill(
                _merge_sorted([run.head for run in self._held])
            )
            self._spilled.append(_SortedRun(next(pages), pages))
            self._held, self._held_bytes = [], 0

    def pop_below(self, bound: int) -> np.ndarray:
        """Pop a sorted batch of the smallest rows with keys below ``bound``.

        To preserve key order, the batch ends as soon as a spilled run's loaded page is exhausted,
        so rows below ``bound`` may remain in the queue.
        """
        bound = min([bound, *(int(run.head[-1, 0]) + 1 for run in self._spilled)])
        from_disk = [
            run.take_below(bound) for run in self._spilled if run.least < bound
        ]
        from_memory = [run.take_below(bound) for run in self._held if run.least < bound]
        self._held_bytes -= sum(rows.nbytes for rows in from_memory)
        self._spilled = [run for run in self._spilled if run.least is not None]
        self._held = [run for run in self._held if run.least is not None]
        return _merge_sorted(from_disk + from_memory)
