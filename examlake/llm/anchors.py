"""Determine which byte ranges of a corpus must be co-located in the same suffix array.

A *window* is `length` consecutive bytes. Its *anchor* (minimizer) is the substring starting at the
smallest hash among the first `slack + 1` positions, so equal windows have equal anchors, and
adjacent windows usually share one. A window whose anchor is unique in the corpus can't be a
duplicate. All others are routed by their anchor's shard key, `home`. Hashes only determine where a
window is compared: a collision sends a few extra bytes there, but causes no false negatives or
false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import run_starts, sliding_argmin
from examlake.llm.documents import merge_spans
from examlake.operators.joins import join_dimension
from examlake.session import materialize

# Texts are processed in sections of this many windows, which is also the maximum region length.
_SECTION_BYTES = 1 << 16
# Anchors with more occurrences than this get a dedicated shard key for their windows.
_FREQUENT_ANCHOR_THRESHOLD = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Section = tuple[int, int, bytes]


def _split_sections(texts: pa.Array, length: int) -> Iterator[list[Section]]:
    """Yield chunks of `(row, offset, bytes)` sections, with each window in exactly one section."""
    chunk, size = [], 0
    for row, value in enumerate(texts):
        text = value.as_py()
        for offset in range(0, len(text) - length + 1, _SECTION_BYTES):
            chunk.append(
                (row, offset, text[offset : offset + _SECTION_BYTES + length - 1])
            )
            size += len(chunk[-1][2])
            if size >= _SECTION_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _find_anchor_runs(
    chunk: list[Section], length: int, slack: int
) -> dict[str, np.ndarray]:
    """Find runs of windows that share an anchor, and count the anchor's occurrences in each run."""
    rows, offsets, texts = zip(*chunk)
    sizes = np.array([len(text) for text in texts])
    anchor_width = length - slack
    section_starts = np.cumsum(sizes) - sizes
    stops = section_starts + sizes - length + 1
    words = np.ndarray(sizes.sum(), "<u8", b"".join([*texts, bytes(8)]), strides=1)
    words = words & np.uint64(256 ** min(anchor_width, 8) - 1)
    min_positions = sliding_argmin(words * _MULTIPLIER, slack + 1)

    starts = np.union1d(run_starts(min_positions), section_starts)
    section = section_starts.searchsorted(starts, "right") - 1
    in_bounds = starts < stops[section]
    starts = starts[in_bounds]
    section = section[in_bounds]
    anchor_positions = min_positions[starts]
    anchors = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, anchor_width - 8, 8), max(anchor_width - 8, 0)):
        anchors = (anchors ^ words.take(anchor_positions + offset)) * _MULTIPLIER
        anchors ^= anchors >> 29

    runs = run_starts(section, anchors)
    counts = np.diff(runs, append=len(starts))
    starts = starts[runs]
    section = section[runs]
    shift = (np.array(offsets) - section_starts)[section]
    return {
        "row": np.array(rows)[section],
        "start": starts + shift,
        "end": np.minimum(np.append(starts[1:], len(words)), stops[section]) + shift,
        "anchor": anchors[runs].view(np.int64),
        "uses": counts,
    }


def _scan_anchor_runs(df: DataFrame, length: int, slack: int) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_sections(batch["data"], length):
                anchor_runs = _find_anchor_runs(chunk, length, slack)
                rows = anchor_runs.pop("row")
                anchor_runs["uses"] *= batch["copies"].to_numpy()[rows]
                yield pa.record_batch({"key": batch["key"].take(rows), **anchor_runs})

    return df.mapInArrow(
        scan_partition, "key binary, start long, end long, anchor long, uses long"
    )


def candidate_regions(df: DataFrame, length: int, slack: int) -> DataFrame:
    """Materialize the `regions` of candidate duplicate windows per `key`, as `start, end, home`.

    `df` has binary `data`, a `key` that identifies it, and its number of `copies`. No text is
    shuffled. An anchor's shard key (`home`) identifies one of the sections containing it, so a long
    shared passage stays on one shard. Frequent anchors are instead sharded individually, unless
    they span the whole window: those regions are all substrings of their `home` section and
    deduplicate to a few distinct values.
    """
    is_frequent = f"stretches > {_FREQUENT_ANCHOR_THRESHOLD} AND {slack} > 0"
    anchor_runs = materialize(_scan_anchor_runs(df, length, slack), "stretches")
    shard_keys = (
        anchor_runs.groupBy("anchor")
        .agg(
            F.expr("sum(uses) AS uses"),
            F.expr("count(*) AS stretches"),
            F.expr(f"min(xxhash64(key, start div {_SECTION_BYTES})) AS section"),
        )
        .where("uses > 1")
        .selectExpr(
            "anchor", "stretches", f"IF({is_frequent}, anchor, section) AS home"
        )
    )
    routed = join_dimension(
        anchor_runs.withColumn("task", F.spark_partition_id()),
        materialize(shard_keys, "homes"),
        "anchor",
        spread_by="task",
        counted_in="stretches",
    )
    regions = merge_spans(
        F.sort_array(F.collect_set(F.struct("start", "end", "home"))),
        lambda previous, current: (previous.end == current.start)
        & (previous.home == current.home)
        & (current.start % _SECTION_BYTES != 0),
    )
    return materialize(routed.groupBy("key").agg(regions.alias("regions")), "regions")
