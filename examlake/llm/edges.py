"""Find candidate spans where documents share edges of the corpus's De Bruijn graph.

Each `k`-gram of words is an edge. Most occur only once and can be excluded from the graph. To filter
them, each edge is represented by a *sample*: its minimizer, the half-length n-gram with the smallest
hash, which adjacent edges usually share. An edge is excluded if no other document has its sample.
Hash collisions only add a few false positives.

Samples are shuffled in packets, using eight bytes per hash and about two per location. Every task
deduplicates the shared samples it sees and forwards each once, so even a sample found in a third of
all documents reaches its bucket only a few times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from examlake.llm.batches import (
    as_bytes,
    chunk_bounds,
    coalesce_batches,
    concat_ranges,
    run_starts,
    sliding_argmin,
)
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import shuffle_partitions
from examlake.session import materialize

BUCKET_TEXT_BYTES = 16 << 20
FAN_OUT = 1024

_TEXT_BYTES, _PACKET_BYTES = 8 << 20, 4 << 20
_OWN_USES = 4096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# `places` holds the doc ids and positions of `samples`, or of known duplicates if `samples` is null.
_PACKETS = pa.schema(
    {"bucket": pa.int32(), "samples": pa.binary(), "places": pa.binary()}
)
_PACKET_SCHEMA = "bucket int, samples binary, places binary"
_WALK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "position": pa.int32(),
        "words": pa.binary(),
    }
)


def _pack(rows: np.ndarray) -> bytes:
    """Compress rows of slowly changing integers with zigzag deltas, byte shuffling and zstd."""
    deltas = np.ascontiguousarray(np.diff(rows, prepend=0))
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return zstandard.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes, num_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    zigzag = byte_planes.T.copy().view(np.uint64)
    return (
        ((zigzag >> 1) ^ -(zigzag & 1))
        .view(np.int64)
        .reshape(num_rows, -1)
        .cumsum(axis=1)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    tokenized = (text.split() for text in as_bytes(texts))
    doc_hashes = [
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64) for tokens in tokenized
    ]
    return np.concatenate(doc_hashes), np.array([len(hashes) for hashes in doc_hashes])


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the zero-padded `width`-gram at each position, including one past the last word."""
    padded = np.append(words, np.zeros(width, np.uint64))
    grams = np.zeros(len(words) + 1, np.uint64)
    for offset in range(width):
        grams += padded[offset : offset + len(grams)]
        grams *= _MULTIPLIER
    return grams


def _hash_samples(docs: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample hashes and a two-row array of their document ids and positions."""
    words, lengths = word_hashes(docs["text"])
    grams = gram_hashes(words, k - k // 2)
    doc_offsets = np.cumsum(lengths) - lengths
    positions = sliding_argmin(grams, k // 2 + 1)[
        concat_ranges(doc_offsets, np.maximum(lengths - k + 1, 0))
    ]
    positions = positions[run_starts(positions)]
    doc_indices = doc_offsets.searchsorted(positions, "right") - 1
    return grams[positions], np.array(
        [docs["doc_id"].to_numpy()[doc_indices], positions - doc_offsets[doc_indices]]
    )


def _deduplicate_samples(
    samples: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the occurrences to forward and a boolean mask of duplicates.

    A sample found in multiple documents is marked as a duplicate and forwarded once. Otherwise all
    its occurrences are forwarded, since repetition within one document needn't enter the graph.
    Above `_OWN_USES` occurrences, it is treated as a duplicate anyway to limit the shuffle size.
    """
    order = np.argsort(samples, kind="stable")
    starts = run_starts(samples[order])
    counts = np.diff(starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    in_multiple_docs = np.logical_or.reduceat(
        ids[order] != ids[order[starts]].repeat(counts), starts
    )
    is_duplicate[order] = np.repeat(in_multiple_docs | (counts > _OWN_USES), counts)
    should_forward = ~is_duplicate
    should_forward[order[starts]] = True
    return np.flatnonzero(should_forward), is_duplicate


def _partition_samples(
    samples: np.ndarray, places: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a packet of duplicates, if any, and one of forwarded samples per equal hash range."""
    forwarded, is_duplicate = _deduplicate_samples(samples, places[0])
    if is_duplicate.any():
        packed = _pack(places[:, is_duplicate])
        arbitrary_bucket = xxh3_64_intdigest(packed) >> 33
        yield pa.record_batch([[arbitrary_bucket], [None], [packed]], schema=_PACKETS)
    bucket_ids = ((samples[forwarded] >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    indices_by_bucket = np.split(forwarded[order], starts)[1:]
    columns = [
        bucket_ids[order[starts]].tolist(),
        [samples[indices].tobytes() for indices in indices_by_bucket],
        [_pack(places[:, indices]) for indices in indices_by_bucket],
    ]
    yield pa.record_batch(columns, schema=_PACKETS)


def _decode_packets(packets: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    samples = np.frombuffer(
        b"".join(packet["samples"] for packet in packets), np.uint64
    )
    return samples, np.hstack([_unpack(packet["places"], 2) for packet in packets])


def _emit_packets(
    batches: Iterable[pa.RecordBatch], k: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_bounds(batch["text"], _TEXT_BYTES):
            yield from _partition_samples(*_hash_samples(batch[chunk], k), buckets)


def _forward_packets(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for packets in coalesce_batches(batches, _PACKET_BYTES):
        yield from packets.filter(packets["samples"].is_null()).to_batches()
        if pending := packets.drop_null().to_pylist():
            yield from _partition_samples(*_decode_packets(pending), buckets)


def _reduce_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packets = (packet for batch in batches for packet in batch.to_pylist())
    for _, bucket in groupby(packets, lambda packet: packet["bucket"]):
        pending = []
        for packet in bucket:
            if packet["samples"] is None:
                yield pa.record_batch(
                    list(_unpack(packet["places"], 2)), ["doc_id", "position"]
                )
            else:
                pending.append(packet)
        if pending:
            samples, locations = _decode_packets(pending)
            _, is_duplicate = _deduplicate_samples(samples, locations[0])
            yield pa.record_batch(
                list(locations[:, is_duplicate]), ["doc_id", "position"]
            )


def _shuffle_packets(texts: DataFrame, k: int, buckets: int, fan_out: int) -> DataFrame:
    """Build packets for `buckets` buckets, in multiple stages above `fan_out` to keep packets full.

    Which duplicates a chunk detects depends on the task's input order, so the input is sorted into
    a total order. Otherwise a task retried after executor loss could produce output inconsistent
    with the shuffle blocks that other tasks already fetched.
    """
    if buckets <= fan_out:
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        return sorted_texts.mapInArrow(
            lambda batches: _emit_packets(batches, k, buckets), _PACKET_SCHEMA
        )
    coarse_buckets = -(-buckets // fan_out)
    salt = F.pmod(F.xxhash64("places"), -(-shuffle_partitions(texts) // coarse_buckets))
    return (
        _shuffle_packets(texts, k, coarse_buckets, fan_out)
        .repartition("bucket", salt)
        .sortWithinPartitions("bucket", "places", "samples")
        .mapInArrow(lambda batches: _forward_packets(batches, buckets), _PACKET_SCHEMA)
    )


def _extract_walks(
    text: bytes, bitmap: np.ndarray, k: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the position and words of each run of edges containing a sample set in `bitmap`."""
    words, (blocks, masks) = text.split(), bitmap.reshape(-1, 2).T
    bits = np.flatnonzero(
        np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
    )
    positions = blocks[bits // 64] * 64 + bits % 64
    for run in np.split(positions, np.flatnonzero(np.diff(positions) > k // 2 + 1) + 1):
        start = max(run[0] - k // 2, 0)
        end = min(run[-1] + k, len(words))
        if end - start >= k:
            yield start, b" ".join(words[start:end])


def find_shared_walks(
    texts: DataFrame,
    k: int,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id, digest, position, words` for spans covering all edges shared between ids.

    `texts` must have non-null `doc_id`, `text` and `digest` (the text's hash). The bucket count
    scales with the corpus, so that each bucket gets the samples from about `bucket_text_bytes` of
    text. A task holds one bucket in memory at a time.
    """
    if k < 1 or fan_out < 2:
        raise ValueError(
            "An edge needs at least one word, and the fan-out must be at least two."
        )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // bucket_text_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bitmaps = (
        _shuffle_packets(texts.select("doc_id", "text"), k, buckets, fan_out)
        .repartitionById(min(buckets, shuffle_partitions(texts)), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_reduce_packets, "doc_id long, position long")
        .groupBy("doc_id", F.expr("position div 64 AS block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(position % 64))) AS mask"))
        .groupBy("doc_id")
        .agg(F.expr("flatten(sort_array(collect_list(array(block, mask)))) AS marks"))
    )

    def extract_walk_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_bounds(batch["text"]):
                walks = [
                    (doc_id.as_py(), digest.as_py(), *walk)
                    for doc_id, digest, text, bitmap in zip(*batch[chunk].columns)
                    for walk in _extract_walks(
                        text.as_py(), bitmap.values.to_numpy(), k
                    )
                ]
                if walks:
                    yield pa.record_batch(list(zip(*walks)), schema=_WALK_SCHEMA)

    # Don't broadcast: bitmaps of duplicate texts compress well, so file size understates memory use.
    materialized = materialize(bitmaps, "marks")
    with_partition_id = texts.withColumn("task", F.spark_partition_id())
    return (
        join_dimension(
            with_partition_id,
            materialized,
            "doc_id",
            spread_by="task",
            may_broadcast=False,
        )
        .selectExpr("doc_id", "digest", "binary(text) AS text", "marks")
        .mapInArrow(extract_walk_batches, from_arrow_schema(_WALK_SCHEMA))
    )
