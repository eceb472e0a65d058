"""Helpers for processing text with NumPy in bounded chunks and summing arrays across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Sized so that a chunk's per-character arrays roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_SLICE_VALUES = 1 << 11


def chunk_bounds(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = run_starts(chunk_ids).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def map_texts(
    func: Callable[[list[str]], Sequence],
    return_type: pa.DataType,
    target_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` to chunks of whole texts, for one value per text."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = (as_strings(texts[rows]) for rows in chunk_bounds(texts, target_bytes))
        return pa.array(
            [value for chunk in chunks for value in func(chunk)], return_type
        )

    return apply_in_chunks


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer Arrow batches into tables, flushing whenever the buffer reaches `target_bytes`."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by the numeric column `key` into one iterator of slices per value."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
            yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))

    return (group for _, group in groupby(split_by_key(), lambda batch: batch[key][0]))


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `func` to every character, calling it once per distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes[-1] + 1 if len(distinct_codes) else 0, dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup.take(codes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` uint64 hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    index_mask, covered = np.uint64(2**32 - 1), 1
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    while step := min(covered, width - covered):
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return (packed & index_mask).view(np.int64)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of numeric lists, each of length `width`, to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum every batch of `df` into a zero-initialized array of `shape` using `accumulate`.

    Each task computes a partial sum and shuffles its non-zero slices, compressed, to the reducers.
    The driver collects one copy of the array, regardless of the number of partitions.
    """

    def serialize_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if slices:
            compressed = [
                zstandard.compress(values.tobytes(), 1) for values in slices.values()
            ]
            yield pa.record_batch({"start": list(slices), "values": compressed})

    def deserialize_slice(values: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(values))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(np.prod(shape))
        for batch in batches:
            accumulate(acc.reshape(shape), batch)
        slices = {
            start: acc[start : start + _SLICE_VALUES]
            for start in range(0, len(acc), _SLICE_VALUES)
        }
        return serialize_slices(
            {start: values for start, values in slices.items() if values.any()}
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                slices[start] = slices.get(start, 0) + deserialize_slice(values)
        return serialize_slices(slices)

    schema = "start long, values binary"
    partial_sums = df.mapInArrow(sum_partition, schema).repartition("start")
    total = np.zeros(shape)
    for start, values in partial_sums.mapInArrow(merge_slices, schema).collect():
        total.ravel()[start : start + _SLICE_VALUES] = deserialize_slice(values)
    return total
