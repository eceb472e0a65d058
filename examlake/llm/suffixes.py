"""Remove every long byte string that occurs more than once in a corpus, by suffix arrays.

One suffix array of the whole corpus would be one task. So `examlake.llm.anchors` first finds which
regions of which texts could match each other, and those meet in a shard. There their suffixes are
sorted by `examlake.llm.induction`, and neighbours with a long enough common prefix are the repeats.
The result is the same as that of one suffix array of everything.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.anchors import candidate_regions
from examlake.llm.batches import group_sorted_batches
from examlake.llm.documents import (
    bind_once,
    content_key,
    join_lookup,
    merge_spans,
    with_fields,
)
from examlake.llm.external import SpillAllocator
from examlake.llm.induction import sorted_suffixes
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import shuffle_partitions
from examlake.session import materialize, get_shared_dir, shuffles_released
from examlake.sources.files import Location

MIN_BYTES = 200

# Maximum fraction of a shard for one bucket (the segments sharing a `home` key). Larger buckets are
# split by the full content of their windows.
_HOME_SHARE = 1 / 16
# Sorting is expensive, so use more tasks than shuffle partitions, but not one per shard.
_TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and spill settings. None of them affect the result.

    Each shard holds about `shard_bytes` of text, and sorting needs roughly 50 times that space.
    Data beyond `memory_bytes` spills to `spill_dir`, by default under the shared directory. If that
    is not a mounted path and `spill_dir` is unset, shards are sorted in memory.
    """

    shard_bytes: int = 4 << 20
    memory_bytes: int = 192 << 20
    spill_dir: str | None = None

    def spill_folder(self, spark: SparkSession) -> str | None:
        """Return the directory for spill files, or None if there is none."""
        shared = urlsplit(Location(spark, get_shared_dir(spark)).path)
        return self.spill_dir or (
            f"{shared.path}/examlake" if shared.scheme == "file" else None
        )


def _shard_text(
    batches: Iterable[pa.RecordBatch], allocator: SpillAllocator
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the segments' metadata, end offsets and concatenated bytes as a symbol array.

    Each segment is followed by a unique sentinel, so matches cannot cross segment boundaries.
    """
    segments, sizes = [], []
    with allocator.file() as spool:
        for batch in batches:
            spool.writelines(data.as_py() + b"\0" for data in batch["data"])
            sizes.append(pc.binary_length(batch["data"]).to_numpy())
            # Copy the columns, since referencing the originals would keep the batch data in memory.
            segments.append(batch.drop_columns("data").take(np.arange(len(batch))))
        ends = np.cumsum(np.concatenate(sizes) + 1, dtype=np.int64) - 1
        symbols = allocator.zeros(int(ends[-1]) + 1)
        spool.seek(0)
        for block in allocator.blocks(len(symbols)):
            symbols[block] = np.frombuffer(
                spool.read(block.stop - block.start), np.uint8
            )
            symbols[block] += len(ends)
    symbols[ends] = np.arange(len(ends))[::-1]
    return pa.Table.from_batches(segments), ends, symbols


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], min_bytes: int, allocator: SpillAllocator
) -> Iterator[pa.RecordBatch]:
    segments, ends, symbols = _shard_text(batches, allocator)
    starts = np.append(0, ends[:-1] + 1)
    suffix_blocks = sorted_suffixes(symbols, len(ends) + 256, allocator)
    # Offset the flags by one so that a run starting at position 0 also has a leading transition.
    is_repeated = allocator.zeros(len(symbols) + 1)
    prev_position = 0
    for positions, lcp in suffix_blocks:
        matches = np.flatnonzero(lcp >= min_bytes)
        is_repeated[positions[matches] + 1] = 1
        is_repeated[np.append(prev_position, positions)[matches] + 1] = 1
        prev_position = positions[-1]
    # Every window of a segment with multiple copies is a repeat.
    for idx in np.flatnonzero(segments["copies"].to_numpy() > 1):
        is_repeated[starts[idx] + 1 : ends[idx] - min_bytes + 2] = 1

    boundaries = (
        np.flatnonzero(is_repeated[block] != is_repeated[1:][block]) + block.start
        for block in allocator.blocks(len(symbols))
    )
    runs = np.concatenate(list(boundaries)).reshape(-1, 2).T
    segment_indices = ends.searchsorted(runs[0])
    start, end = runs - starts[segment_indices]
    keys = segments["key"].take(segment_indices)
    yield from pa.table({"segment": keys, "start": start, "end": end}).to_batches()


def _find_repeats_by_suffix_sort(
    segments: DataFrame, size: int, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return `segment, start, end` for repeated windows in `size` bytes of distinct segments."""
    spark = segments.sparkSession
    n_shards = max(
        size // sharding.shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    spill_dir = sharding.spill_folder(spark)
    memory_bytes = sharding.memory_bytes

    def process_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_sorted_batches(batches, "shard"):
            yield from _find_repeats_in_shard(
                shard, min_bytes, SpillAllocator(spill_dir, memory_bytes)
            )

    return (
        segments.withColumn("shard", F.pmod(F.hash("home"), n_shards))
        .repartitionById(
            min(n_shards, _TASKS_PER_PARTITION * shuffle_partitions(segments)), "shard"
        )
        .sortWithinPartitions("shard")
        .mapInArrow(process_shards, "segment binary, start long, end long")
    )


def _deduplicate_by_key(strings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per key. Partial aggregation combines duplicates before the shuffle."""
    value_aggs = (F.any_value(name).alias(name) for name in ("data", *extra_cols))
    return strings.groupBy("key").agg(F.expr("sum(copies) AS copies"), *value_aggs)


def _extract_segments(
    strings: DataFrame, regions: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract each region's bytes with their content `key`, source key (`owner`) and `offset`."""

    def slice_regions(data: Column) -> Column:
        def build_segment(region: Column) -> Column:
            size = region.end - region.start + min_bytes - 1
            segment_data = F.substring(
                data, (region.start + 1).cast("int"), size.cast("int")
            )
            return F.struct(
                region.start.alias("offset"), region.home, segment_data.alias("data")
            )

        return F.transform("regions", build_segment)

    return (
        join_dimension(
            _deduplicate_by_key(strings),
            regions,
            "key",
            spread_by=None,
            may_broadcast=False,
        )
        .select(
            F.col("key").alias("owner"),
            "copies",
            F.inline(bind_once(F.col("data"), slice_regions)),
        )
        .withColumn("key", content_key("data"))
    )


def _find_repeated_windows(
    strings: DataFrame, min_bytes: int, slack: int, sharding: ShardingConfig
) -> DataFrame:
    """Return `key, start, end` for each run of offsets at which a repeated window starts."""
    regions = candidate_regions(strings, min_bytes, slack)
    all_segments = materialize(
        _extract_segments(strings, regions, min_bytes), "segments"
    )
    segments = materialize(
        _deduplicate_by_key(all_segments, "home"), "distinct-segments"
    )
    size_aggs = (F.expr("sum(length(data)) AS bytes"), F.expr("count(*) AS members"))
    bucket_sizes = materialize(segments.groupBy("home").agg(*size_aggs), "home-sizes")
    # With zero slack, all of a bucket's windows belong to one section, so it can't be split.
    fits = (F.col("bytes") <= sharding.shard_bytes * _HOME_SHARE) | (slack == 0)
    size, all_fit = bucket_sizes.agg(
        F.sum(F.when(fits, F.col("bytes"))), F.every(fits)
    ).first()

    if all_fit is False:
        large_buckets = materialize(bucket_sizes.where(~fits), "large-homes")
        flagged = join_dimension(
            segments,
            large_buckets,
            "home",
            "left",
            spread_by="key",
            counted_in="members",
        )
        skewed = flagged.where("bytes IS NOT NULL").select("key", "data", "copies")
        skewed_runs = _find_repeated_windows(
            materialize(skewed, "crowded"), min_bytes, 0, sharding
        )
        remaining = flagged.where("bytes IS NULL").select(segments.columns)
        runs = _find_repeats_by_suffix_sort(
            remaining, size or 0, min_bytes, sharding
        ).union(skewed_runs)
    else:
        runs = _find_repeats_by_suffix_sort(segments, size or 0, min_bytes, sharding)

    segment_runs = runs.groupBy("segment").agg(
        F.collect_list(F.struct("start", "end")).alias("runs")
    )
    sources = all_segments.selectExpr("key AS segment", "owner", "offset")
    return (
        join_dimension(
            sources, materialize(segment_runs, "repeats"), "segment", spread_by="owner"
        )
        .selectExpr("owner", "offset", "inline(runs)")
        .selectExpr("owner AS key", "offset + start AS start", "offset + end AS end")
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return all rows of `docs`, removing repeated substrings of at least `min_bytes` bytes.

    Texts are compared as UTF-8. Occurrences may be in any row, including the same one, and may
    overlap. Matches are found on the original input, and all occurrences are removed. Adds
    `n_bytes`, `n_removed`, `removed_spans` (`start, end` as zero-based byte offsets, end exclusive)
    and `kept`, the remaining bytes. `text` is replaced by those bytes, with U+FFFD for any
    partially removed character.

    Null texts count as zero bytes and stay null, and texts shorter than `min_bytes` are unchanged.
    IDs are ignored, so they may be null or duplicated. Duplicate rows count as ordinary repeats.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless
    an output column has the same name.
    """
    if min(min_bytes, sharding.shard_bytes) < 1:
        raise ValueError("min_bytes and shard_bytes must each be at least 1.")
    data = F.coalesce("text", F.lit("")).cast("binary")
    strings = (
        docs.select(data.alias("data"))
        .where(F.length("data") >= min_bytes)
        .select(
            content_key("data").alias("key"),
            "data",
            F.lit(1).cast("long").alias("copies"),
        )
    )
    with shuffles_released(docs.sparkSession):
        runs = _find_repeated_windows(strings, min_bytes, min_bytes // 2, sharding)
        byte_span = F.struct("start", (F.col("end") + min_bytes - 1).alias("end"))
        spans = merge_spans(
            F.sort_array(F.collect_list(byte_span)),
            lambda prev, curr: curr.start <= prev.end,
        ).cast("array<struct<start: int, end: int>>")
        removals = materialize(
            runs.groupBy("key").agg(spans.alias("spans")), "removed-bytes"
        )

    # Only duplicate texts share a join key, and only their partition ID can tell them apart.
    joined, lookup = join_lookup(
        docs, content_key(data), removals, spread_by=F.spark_partition_id()
    )
    spans = F.coalesce(lookup.spans, F.array().cast(removals.schema["spans"].dataType))

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return F.array_join(gaps.cast("array<string>"), "")

    def build_result(remaining: Column) -> Column:
        size = F.length(data).cast("long")
        return F.struct(
            F.when(F.isnotnull("text"), F.make_valid_utf8(remaining)).alias("text"),
            size.alias("n_bytes"),
            (size - F.octet_length(remaining)).alias("n_removed"),
            spans.alias("removed_spans"),
            remaining.cast("binary").alias("kept"),
        )

    return with_fields(
        joined, bind_once(bind_once(data, remove_spans), build_result)
    ).drop(lookup)
