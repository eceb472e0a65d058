"""Task-local arrays and a priority queue that spill to disk when they exceed the memory budget.

Spill files are anonymous and are deleted when the task ends. Nothing else reads them, so a task
retried after executor loss simply recreates them.
"""

from __future__ import annotations

import io
import os
import tempfile
import weakref
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from examlake.llm.batches import run_starts

# Elements per block, chosen so that a block and its intermediate arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 14
_MAX_OPEN_FILES = 256


class SpillAllocator:
    """Allocates arrays in memory up to `memory_bytes`, then as memory-mapped files in `folder`.

    If `folder` is None, everything stays in memory.
    """

    def __init__(self, folder: str | None, memory_bytes: int) -> None:
        self._folder, self._free = folder, memory_bytes
        self.window = max(memory_bytes // 128, 1)
        self.block = min(self.window, _BLOCK_SIZE)

    def file(self) -> BinaryIO:
        """Create an empty temporary file, or an in-memory buffer if no folder is set."""
        if self._folder is None:
            return io.BytesIO()
        os.makedirs(self._folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self._folder)

    def zeros(self, count: int) -> np.ndarray:
        """Allocate a zeroed int32 array. Its memory returns to the budget on garbage collection."""
        size = 4 * count
        if size > self._free and self._folder is not None:
            with self.file() as file:
                return np.asarray(np.memmap(file, np.int32, "w+", shape=count))
        array = np.zeros(count, np.int32)
        self._release(-size)
        weakref.finalize(array, self._release, size)
        return array

    def _release(self, size: int) -> None:
        self._free += size

    def blocks(self, count: int) -> Iterator[slice]:
        """Split `count` elements into slices of at most one block each."""
        return (
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        )


class RankQueue:
    """A priority queue of int64 tuples whose priorities are 0 to `size - 1`, each used once.

    Only the current window of priorities is held in memory. Tuples for a later window are appended
    to that window's spill file, which is read once when the queue advances to it.
    """

    def __init__(self, size: int, allocator: SpillAllocator) -> None:
        self._span = min(size, max(allocator.window, size // _MAX_OPEN_FILES))
        self._block = allocator.block
        self._tuples = np.empty(self._span, np.int64)
        self._present = np.zeros(self._span + 1, bool)
        self._files: dict[int, BinaryIO] = defaultdict(allocator.file)
        self._start = self.popped = 0

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Add tuples, which must be sorted by ascending priority."""
        spill_start = priorities.searchsorted(self._start + self._span)
        self._place(priorities[:spill_start], tuples[:spill_start])
        if spill_start < len(priorities):
            spill_rows = np.column_stack(
                [priorities[spill_start:], tuples[spill_start:]]
            )
            windows = priorities[spill_start:] // self._span
            starts = run_starts(windows).tolist()
            for start, end in zip(starts, [*starts[1:], None]):
                self._files[int(windows[start])].write(spill_rows[start:end])

    def pop(self) -> np.ndarray:
        """Pop up to one block of tuples, stopping at the first priority not yet pushed."""
        if self.popped == self._start + self._span:
            self._advance()
        offset = self.popped - self._start
        if not self._present[offset]:
            raise LookupError(f"No tuple of priority {self.popped} was pushed.")
        count = (
            int(self._present[offset : offset + self._block].argmin()) or self._block
        )
        self.popped += count
        return self._tuples[offset : offset + count]

    def _place(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        slots = priorities - self._start
        self._tuples[slots] = tuples
        self._present[slots] = True

    def _advance(self) -> None:
        self._start += self._span
        self._present[:] = False
        with self._files.pop(self._start // self._span) as file:
            file.seek(0)
            while chunk := file.read(16 * self._block):
                self._place(*np.frombuffer(chunk, np.int64).reshape(-1, 2).T)
