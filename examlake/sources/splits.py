"""Assemble the lines of an input split into records, within the task that reads it.

A task can't know whether its split starts inside a quoted field, so it speculatively parses both
cases. The two parses nearly always converge at the first quoted field, and their common output is
emitted once. The correct parse is selected later, from one row of statistics per split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row holds a complete `record`, or a `fragment` of one that spans a boundary or is too long.
# `_count_0` and `_count_1` number its record within the split, assuming the split starts outside or
# inside quotes. They are 0 if it continues an earlier split's record, and null if that parse lacks it.
FRAGMENTS_DDL = (
    "_file string, _split long, _place long, _lines long, _open boolean, _whole boolean, "
    "record string, fragment string, _count_0 long, _count_1 long"
)


def _compute_quote_states(ends_in_quotes: list[np.ndarray], inside: bool) -> np.ndarray:
    """Return whether a quote is open before each line and after the last one.

    Each line resets the state to a known value, preserves it or toggles it, so the state depends
    only on the last reset and the number of toggles since then.
    """
    from_outside, from_inside = (
        np.append(inside, end_states) for end_states in ends_in_quotes
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * (from_outside == from_inside)
    )
    return (from_outside ^ toggle_parity)[last_reset] ^ toggle_parity


class _SplitParseState:
    """The state of one speculative parse of a split, carried across batches."""

    def __init__(self, inside: bool) -> None:
        self._inside = inside
        self._records = 0
        self._open_lines = 0

    def cut(
        self, ends_in_quotes: list[np.ndarray], non_blank: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's start, end, open-quote flag, prior line count and record number."""
        states = _compute_quote_states(ends_in_quotes, self._inside)
        open_before, open_after = states[:-1], states[1:]
        is_start = non_blank & ~open_before
        is_end = (non_blank | open_before) & ~open_after
        record_numbers = self._records + is_start.cumsum()
        is_start[0] |= open_before[0]
        is_end[-1] |= open_after[-1]
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end) + 1
        # A record that started in an earlier split has at least one line there.
        prior_lines = open_before[starts] * max(self._open_lines, 1)
        self._inside, self._records = open_after[-1], record_numbers[-1]
        self._open_lines = (
            prior_lines[-1] + ends[-1] - starts[-1] if self._inside else 0
        )
        return np.array(
            [starts, ends, open_after[ends - 1], prior_lines, record_numbers[starts]]
        )


def _build_fragment_batch(
    lines: pa.RecordBatch, parsers: list[_SplitParseState], max_lines: int
) -> pa.RecordBatch:
    *ends_in_quotes, non_blank = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("_after_0", "_after_1", "_filled")
    )
    parses = [parser.cut(ends_in_quotes, non_blank) for parser in parsers]
    starts, ends, is_open, prior_lines, record_numbers = np.hstack(parses)
    within_limit = prior_lines + ends - starts <= max_lines
    is_complete = within_limit & (prior_lines == 0) & (is_open == 0)
    dedupe_keys = (
        (starts * (len(lines) + 1) + ends) * 8
        + is_open * 4
        + is_complete * 2
        + within_limit
    )
    _, unique_idx, inverse_idx = np.unique(
        dedupe_keys, return_index=True, return_inverse=True
    )
    numbers_by_parse = np.full((2, len(unique_idx)), -1)
    numbers_by_parse[
        np.repeat([0, 1], [parse.shape[1] for parse in parses]), inverse_idx
    ] = record_numbers

    starts, line_counts, is_complete = (
        starts[unique_idx],
        (ends - starts)[unique_idx],
        is_complete[unique_idx],
    )
    # An overlong record fails the read if its parse is the correct one, so its text is never needed.
    take_counts = line_counts * within_limit[unique_idx]
    offsets = np.append(0, take_counts.cumsum())
    line_values = lines["line"].take(
        np.repeat(starts - offsets[:-1], take_counts) + np.arange(offsets[-1])
    )
    text = pc.binary_join(
        pa.ListArray.from_arrays(offsets, line_values),
        pa.scalar("\n", line_values.type),
    )
    return pa.record_batch(
        {
            **{
                name: lines[name].take(starts) for name in ("_file", "_split", "_place")
            },
            "_lines": line_counts,
            "_open": is_open[unique_idx] == 1,
            "_whole": is_complete,
            "record": pc.if_else(is_complete, text, None),
            "fragment": pc.if_else(is_complete, None, text),
            **{
                f"_count_{i}": pa.array(numbers, mask=numbers < 0)
                for i, numbers in enumerate(numbers_by_parse)
            },
        }
    )


def cut_splits(
    batches: Iterable[pa.RecordBatch], max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield `FRAGMENTS_DDL` batches from a task's lines, which arrive in order, grouped by split."""
    current_split, parsers = None, []
    for batch in batches:
        files, splits = batch["_file"], batch["_split"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        starts = [0, *np.flatnonzero(is_boundary) + 1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            split = (files[start].as_py(), splits[start].as_py())
            if split != current_split:
                current_split = split
                parsers = [
                    _SplitParseState(False),
                    _SplitParseState(inside=split[1] > 0),
                ]
            yield _build_fragment_batch(batch[start:end], parsers, max_lines)
