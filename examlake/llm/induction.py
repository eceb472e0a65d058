"""Build the suffix array and LCP array of one shard by external-memory induced sorting.

A suffix is *L-type* if it is greater than the next one and *S-type* if it is smaller; an *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass over a priority queue induces the L-type suffixes, and a descending pass
induces the S-type ones. The LMS suffixes are sorted by recursing on the ranks of the LMS
substrings, which form a reduced string at most half as long as the input.

Each queue entry holds a suffix's position and the length of its longest common prefix (LCP) with
the preceding suffix. As in eSAIS (Bingmann, Fischer and Osipov, 2013), suffixes are grouped into
classes by their first symbol and its run length, so a run is induced in one step. Unlike eSAIS, the
text is read from a memory-mapped file rather than stored in the queue entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from examlake.llm.batches import concat_ranges
from examlake.llm.external import RankQueue, SpillAllocator

MAX_SYMBOLS = 2**31 - 1

# Blocks of sorted suffix positions, paired with each suffix's LCP with its predecessor.
Blocks = Iterable[tuple[np.ndarray, np.ndarray]]

_LOW_32_MASK = 2**32 - 1


class _RecursionLevel:
    """Suffix classes and LMS positions for one level of the recursion.

    Indexed by position, `classes` holds each suffix's class and `before` the length of the run that
    ends just before it. Indexed by class, `symbol` and `run` hold the leading symbol and its run
    length. Classes are numbered in suffix order, and S-type run lengths are negative. `valleys`
    holds the LMS positions.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, allocator: SpillAllocator
    ) -> None:
        self.size, self.space = len(symbols), allocator
        self.classes, self.before = allocator.zeros(self.size), allocator.zeros(
            self.size + 1
        )
        bounds = allocator.zeros(2 * alphabet_size + 1)
        for block, runs in self._runs(symbols):
            self.classes[block] = runs
            np.maximum.at(
                bounds, 2 * symbols[block].astype(np.int64) + 1 + (runs < 0), abs(runs)
            )
        np.cumsum(bounds, dtype=np.int32, out=bounds)

        self.symbol = allocator.zeros(int(bounds[-1]))
        self.run = allocator.zeros(int(bounds[-1]))
        # Number of suffixes per class processed by the ascending and descending passes.
        self.counts = {step: allocator.zeros(len(self.run)) for step in (1, -1)}
        lms_positions = allocator.zeros(self.size // 2 + 1)
        lms_count = 0
        for block in allocator.blocks(self.size):
            runs = self.classes[block].copy()
            is_s_type = runs < 0
            classes = (
                bounds.take(2 * (symbols[block].astype(np.int64) + is_s_type))
                + runs
                - ~is_s_type
            )
            self.classes[block] = classes
            self.symbol[classes], self.run[classes] = symbols[block], runs
            is_lms = is_s_type & (self.before[block] > 0)
            np.add.at(self.counts[1], classes, (is_lms | ~is_s_type).astype(np.int32))
            np.add.at(self.counts[-1], classes, np.int32(1))
            positions = np.flatnonzero(is_lms) + block.start
            lms_positions[lms_count : lms_count + len(positions)] = positions
            lms_count += len(positions)
        self.valleys = lms_positions[:lms_count]

    def _runs(self, symbols: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each position's signed remaining run length, last block first. Fills `before`."""
        open_run_end = self.size
        for forward_block in self.space.blocks(self.size):
            block = slice(
                self.size - forward_block.stop, self.size - forward_block.start
            )
            block_symbols = symbols[block]
            run_starts = np.flatnonzero(
                block_symbols != _shift_right(block_symbols, symbols[block.start - 1])
            )
            run_ends = np.append(run_starts + block.start, open_run_end)
            ends = run_ends.repeat(
                np.diff(run_starts, prepend=0, append=len(block_symbols))
            )
            is_s_type = symbols.take(ends, mode="clip") >= block_symbols
            runs = (
                (ends - np.arange(block.start, block.stop)) * (1 - 2 * is_s_type)
            ).astype(np.int32)
            self.before[ends[run_starts]] = runs[run_starts]
            open_run_end = run_ends[0]
            yield block, runs

    def overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP for each pair of distinct suffix classes."""
        min_run = np.minimum(abs(self.run.take(left)), abs(self.run.take(right)))
        return min_run * (self.symbol.take(left) == self.symbol.take(right))

    def parting(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the offset of each suffix pair's first differing run, stopping past `limit`."""
        offsets = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(left != right)
        while len(pairs):
            cursors = offsets.take(pairs)
            classes = self.classes.take(left.take(pairs) + cursors)
            is_match = classes == self.classes.take(right.take(pairs) + cursors)
            offsets[pairs] = cursors = cursors + abs(self.run.take(classes)) * is_match
            pairs = pairs.compress(is_match & (cursors <= limit.take(pairs)))
        return offsets


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift `values` right by one, filling the first position with `fill_value`."""
    shifted = np.empty_like(values)
    shifted[:1], shifted[1:] = fill_value, values[:-1]
    return shifted


class _LcpRangeMinima:
    """Range minimum queries over LCP values, for rank ranges that end in the latest block.

    Earlier blocks are reduced to a monotonic stack of strictly increasing values, so the number of
    retained entries is bounded by the maximum LCP.
    """

    def __init__(self) -> None:
        self._ranks = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.int32)
        self._first = 0

    def add(self, first_rank: int, values: np.ndarray) -> None:
        ranks = np.concatenate([self._ranks, np.arange(self._first, first_rank)])
        running_min = np.minimum.accumulate(self._values[::-1])
        keep_mask = (running_min != _shift_right(running_min, -1))[::-1]
        self._ranks, self._first = ranks[keep_mask], first_rank
        self._values = np.concatenate([self._values[keep_mask], values], dtype=np.int32)

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum LCP in each inclusive rank range from `low` to `high`."""
        shift = len(self._ranks) - self._first
        size = len(self._values)
        left, right = low + shift, high + (shift + 1)
        cross_block = (low < self._first).nonzero()[0]
        left[cross_block] = self._ranks.searchsorted(low.take(cross_block))
        levels = np.frexp((right - left).astype(np.float32))[1] - 1
        table = np.empty((levels.max() + 1, size), np.int32)
        table[0] = self._values
        for level, (row, next_row) in enumerate(zip(table, table[1:])):
            np.minimum(
                row[: -1 << level], row[1 << level :], out=next_row[: -1 << level]
            )
        rows = levels * size
        return np.minimum(
            table.take(rows + left), table.take(rows + right - (1 << levels))
        )


class _InductionPass:
    """One induction pass over the queue: ascending if `step` is 1, descending if it is -1."""

    def __init__(self, text: _RecursionLevel, step: int, measured: bool) -> None:
        self._text, self._step = text, step
        counts = text.counts[step][::step]
        self._free = text.space.zeros(len(counts) + 1)
        np.cumsum(counts, dtype=np.int32, out=self._free[1:])
        self.size = int(self._free[-1])
        self._queue = RankQueue(self.size, text.space)
        # Per class, one past the rank of the last suffix that induced one of its members.
        self._since = text.space.zeros(len(counts) * measured)
        self._minima = _LcpRangeMinima() if measured else None

    def _push(self, positions: np.ndarray, values: np.ndarray, induced: bool) -> None:
        """Enqueue suffixes after the others in their class, with their LCPs given in `values`.

        If `induced` is set, `values` instead holds the ranks of the inducing suffixes, which start
        after the leading runs. The LCP of two suffixes in the same class is their run length plus
        the LCP of their inducing suffixes.
        """
        classes = self._text.classes.take(positions)
        indices = np.arange(len(positions))
        keys = classes if self._step == 1 else len(self._text.run) - 1 - classes
        packed = keys.astype(np.int64) << 32 | indices
        packed.sort()
        keys, order = packed >> 32, packed & _LOW_32_MASK
        is_class_start = keys != _shift_right(keys, -1)
        priorities = (
            self._free.take(keys)
            + indices
            - np.maximum.accumulate(indices * is_class_start)
        )
        np.add.at(self._free, keys, np.int32(1))
        entries = positions.take(order)
        if self._minima:
            values = values.take(order)
            if induced:
                start_ranks = np.where(
                    is_class_start, self._since.take(keys), _shift_right(values, 0) + 1
                )
                np.maximum.at(self._since, keys, (values + 1).astype(np.int32))
                runs = abs(self._text.run.take(classes.take(order)))
                values = runs + self._minima.between(start_ranks, values)
            entries = values.astype(np.int64) << 32 | entries
        self._queue.push(priorities, entries)

    def _induce(self, ends: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> None:
        """Enqueue the suffixes of the runs that end before `ends`, batching long runs."""
        capacity = 2 * self._text.space.block
        while len(pending := (lengths > 0).nonzero()[0]):
            ends = ends.take(pending)
            lengths = lengths.take(pending)
            ranks = ranks.take(pending)
            if (total := lengths.sum()) == len(lengths):
                return self._push(ends - 1, ranks, induced=True)
            chunk_sizes = (
                lengths
                if total <= capacity
                else np.minimum(lengths, capacity // len(lengths))
            )
            ends = ends - chunk_sizes
            lengths = lengths - chunk_sizes
            self._push(
                concat_ranges(ends, chunk_sizes),
                ranks.repeat(chunk_sizes),
                induced=True,
            )

    def sweep(self, seeds: Blocks) -> Blocks:
        """Induce suffixes from `seeds` and yield, in order, those that the next stage needs.

        The descending pass needs the L-type suffixes and the sentinel, which is never induced.
        Ranking the LMS substrings needs only the LMS suffixes.
        """
        text, last_class = self._text, None
        for positions, lcp in seeds:
            self._push(positions, lcp, induced=False)
        while (first_rank := self._queue.popped) < self.size:
            entries = self._queue.pop()
            positions = entries & _LOW_32_MASK
            lcp = entries >> 32
            classes = text.classes.take(positions)
            prev_runs = text.before.take(positions)
            if self._minima:
                prev_classes = _shift_right(
                    classes, classes[0] if last_class is None else last_class
                )
                class_starts = (classes != prev_classes).nonzero()[0]
                lcp[class_starts] = text.overlap(
                    classes.take(class_starts), prev_classes.take(class_starts)
                )
                self._minima.add(first_rank, lcp)
                last_class = classes[-1]
            self._induce(
                positions,
                prev_runs * self._step,
                np.arange(first_rank, self._queue.popped),
            )
            if self._step == 1:
                selected = ((text.run.take(classes) > 0) | (classes == 0)).nonzero()
            elif self._minima:
                selected = slice(None)
            else:
                selected = ((text.run.take(classes) < 0) & (prev_runs > 0)).nonzero()
            yield positions[selected], lcp[selected]


def _run_induction_pass(
    text: _RecursionLevel, step: int, seeds: Blocks, measured: bool
) -> Blocks:
    """Run one induction pass and return its output in reverse order."""
    induction_pass, offset = _InductionPass(text, step, measured), 0
    positions, lcp = text.space.zeros(induction_pass.size), text.space.zeros(
        induction_pass.size + 1
    )
    for block, block_lcp in induction_pass.sweep(seeds):
        positions[offset : offset + len(block)], lcp[offset : offset + len(block)] = (
            block,
            block_lcp,
        )
        offset += len(block)
    positions, lcp = positions[:offset][::-1], lcp[: offset + 1][::-1]
    return ((positions[block], lcp[block]) for block in text.space.blocks(offset))


def _induced_sort(text: _RecursionLevel, lms_blocks: Blocks, measured: bool) -> Blocks:
    """Sort all suffixes with LCPs if `measured`, otherwise only LMS suffixes by LMS substring."""
    return _run_induction_pass(
        text, -1, _run_induction_pass(text, 1, lms_blocks, measured), measured
    )


def _rank_lms_substrings(text: _RecursionLevel) -> tuple[np.ndarray, int]:
    """Return the rank of each LMS substring, in text order, and the number of distinct ranks."""
    allocator = text.space
    lms_positions = text.valleys
    # LMS positions are never adjacent. Each one's slot holds its substring's length, then its rank.
    slots = allocator.zeros(text.size // 2 + 1)
    for block in allocator.blocks(len(lms_positions) - 1):
        slots[lms_positions[block] // 2] = (
            lms_positions[1:][block] - lms_positions[block]
        )
    seeds = (
        (lms_positions[block], 0 * lms_positions[block])
        for block in allocator.blocks(len(lms_positions))
    )
    num_ranks, last_position = 0, text.size - 1
    for positions, _ in _induced_sort(text, seeds, measured=False):
        lengths = slots.take(positions // 2)
        is_new = (
            text.parting(positions, _shift_right(positions, last_position), lengths)
            <= lengths
        )
        slots[positions // 2] = num_ranks - 1 + is_new.cumsum()
        num_ranks = num_ranks + int(is_new.sum())
        last_position = positions[-1]
    reduced = allocator.zeros(len(lms_positions))
    for block in allocator.blocks(len(lms_positions)):
        reduced[block] = slots.take(lms_positions[block] // 2)
    return reduced, num_ranks


def _expand_lms_order(text: _RecursionLevel, reduced_order: Blocks) -> Blocks:
    """Map the reduced string's sorted suffixes back to LMS positions and their LCPs.

    Each LCP spans the fully matching LMS substrings plus a prefix of the next one.
    """
    last_position = text.size - 1
    for lms_indices, reduced_lcp in reduced_order:
        positions = text.valleys.take(lms_indices)
        prev_positions = _shift_right(positions, last_position)
        lcp = text.valleys.take(lms_indices + reduced_lcp) - positions
        lcp = lcp + text.parting(
            positions + lcp, prev_positions + lcp, text.size - positions
        )
        mismatch_classes = (
            text.classes.take(start + lcp) for start in (positions, prev_positions)
        )
        yield positions, lcp + text.overlap(*mismatch_classes)
        last_position = positions[-1]


def sorted_suffixes(
    symbols: np.ndarray, alphabet_size: int, allocator: SpillAllocator
) -> Blocks:
    """Return the suffix array and LCP array of `symbols`, in blocks.

    The input must hold 2 to `MAX_SYMBOLS` symbols, all less than `alphabet_size`, and end with a
    unique sentinel of 0.
    """
    if not 2 <= len(symbols) <= MAX_SYMBOLS:
        raise ValueError(
            f"A shard needs 2 to {MAX_SYMBOLS} symbols, not {len(symbols)}."
        )
    text = _RecursionLevel(symbols, alphabet_size, allocator)
    reduced, num_ranks = _rank_lms_substrings(text)
    if num_ranks < len(reduced):
        return _induced_sort(
            text,
            _expand_lms_order(text, sorted_suffixes(reduced, num_ranks, allocator)),
            measured=True,
        )
    order = allocator.zeros(num_ranks)
    for block in allocator.blocks(num_ranks):
        order[reduced[block]] = np.arange(block.start, block.stop)
    reduced_order = (
        (order[block], 0 * order[block]) for block in allocator.blocks(num_ranks)
    )
    return _induced_sort(text, _expand_lms_order(text, reduced_order), measured=True)
