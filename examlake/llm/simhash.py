"""Group near-duplicate documents using bit-sliced comparison of SimHash fingerprints.

By the pigeonhole principle, fingerprints within Hamming distance `radius` match exactly in at least
one of any `radius + 1` disjoint bands. Each distinct fingerprint is therefore assigned to one bucket
per band, and only fingerprints in the same bucket are compared. Oversized buckets are split the same
way on the bits not yet in their bucket key. No match is missed, and every bucket fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from examlake.llm.batches import as_bytes, chunk_bounds, coalesce_batches, run_starts
from examlake.llm.bitslice import unpack_bits, find_pairs_within_radius
from examlake.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from examlake.llm.documents import document_key, join_lookup
from examlake.operators.joins import join_dimension, join_one_to_one
from examlake.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_ROWS = 4096

_SEED = 42
_COMPARISON_BLOCK_BYTES = 1 << 22
# A 64-bit word packs eight one-byte counters, each of which can count this many hashes.
_BYTE_COUNT = 255


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer
    than `shingle_words` words forms a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    chunk_starts = np.arange(0, len(hashes), _BYTE_COUNT)
    bit_counts = (
        np.add.reduceat(unpack_bits(hashes).view(np.uint64), chunk_starts)
        .view(np.uint8)
        .sum(axis=0)
    )
    majority = np.packbits(bit_counts > len(hashes) // 2, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the `simhash` of a text column, treating nulls as empty strings."""
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded_texts = (
            text for chunk in chunk_bounds(texts) for text in as_bytes(texts[chunk])
        )
        return pa.array(
            [simhash(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return simhash_udf(text)


def _free_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of `mask` into `radius + 1` bands and return `mask` extended by each."""
    free_bits = _free_bits(mask)
    bands = (
        sum(1 << bit for bit in free_bits[band :: radius + 1])
        for band in range(radius + 1)
    )
    return [((mask | band) + 2**63) % 2**64 - 2**63 for band in bands]


def _build_buckets(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets, as `mask, shared, fingerprint` rows.

    Any two fingerprints within `radius` share at least one bucket.
    """
    # A bucket can be split for as long as it has more free bits than the radius.
    max_rows = max(bucket_rows, 2**radius)
    bucket_key = ["mask", "shared"]
    members, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(np.array(list(refined_masks), np.int64)),
            F.array(
                *(
                    F.lit(np.array(children, np.int64))
                    for children in refined_masks.values()
                )
            ),
        )
        members = members.select(
            F.explode(mask_lookup[F.col("mask")]).alias("mask"), "fingerprint"
        ).withColumn("shared", F.expr("fingerprint & mask"))
        sizes = members.groupBy(*bucket_key).count()
        oversized = materialize(
            sizes.where(F.col("count") > max_rows), "crowded-buckets"
        )
        # Safe to collect: the masks depend only on the radius and depth, not the document count.
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        if not masks:
            return reduce(DataFrame.unionByName, completed, members)
        flagged = materialize(
            join_dimension(
                members, oversized, bucket_key, "left", spread_by="fingerprint"
            ),
            "buckets",
        )
        completed.append(flagged.where(F.col("count").isNull()).drop("count"))
        members = (
            flagged.where(F.col("count").isNotNull())
            .select("mask", "fingerprint")
            .distinct()
        )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted bucket members as `(3, n)` arrays, splitting only at bucket boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for table in coalesce_batches(batches, _COMPARISON_BLOCK_BYTES):
        columns = [table[name].to_numpy() for name in ("mask", "shared", "fingerprint")]
        buffer = np.hstack([buffer, columns])
        last_bucket_start = run_starts(buffer[0], buffer[1])[-1]
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def link_similar_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return `node, root` edges that connect distinct `fingerprint` values within `radius`.

    Each task contracts its matching pairs to star graphs. This preserves the connected components
    without emitting every pair in a dense group.
    """
    if not 0 <= radius < 16:
        raise ValueError(f"The radius must be from 0 to 15 bits, not {radius}.")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _iter_complete_buckets(batches):
            for mask in np.unique(members[0]).tolist():
                _, shared_bits, values = members[:, members[0] == mask].copy()
                ends = np.searchsorted(shared_bits, shared_bits, side="right")
                for left, right in find_pairs_within_radius(
                    values, ends, _free_bits(mask), radius
                ):
                    node, root = contract_to_stars(values[left], values[right])
                    yield pa.record_batch({"node": node, "root": root})

    return (
        _build_buckets(fingerprints.select("fingerprint"), radius, bucket_rows)
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return `key, fingerprint` per row and `fingerprint, root, first` per distinct fingerprint.

    `first` holds the fingerprint's smallest document key, with null ids sorted last.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        link_similar_fingerprints(distinct, radius, bucket_rows)
    )
    grouped = join_one_to_one(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints, grouped.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `doc_id`, a bigint `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are connected if they differ in at most `radius` bits, and `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0, which is
    matched like any other. Rows with duplicate ids are each grouped by their own text. Rows with
    null ids are included, and a component containing only such rows has a null id. `bucket_rows`
    affects only the query plan, not the result.

    Texts are never truncated, and empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    fingerprints, grouped = _fingerprints_and_groups(
        docs, shingle_words, radius, bucket_rows
    )
    grouped = materialize(
        grouped.selectExpr("fingerprint", "root", "first.key.id"), "groups"
    )
    component_ids = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    components = join_dimension(grouped, component_ids, "root", spread_by="fingerprint")
    return join_dimension(
        fingerprints, components, "fingerprint", spread_by="key"
    ).selectExpr("key.id AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last, and ties between rows with the same id are broken deterministically.
    """
    _, grouped = _fingerprints_and_groups(docs, shingle_words, radius, bucket_rows)
    canonical_keys = grouped.groupBy("root").agg(
        F.min("first").getField("key").alias("key")
    )
    deduplicated, lookup_col = join_lookup(
        docs, document_key(), canonical_keys, "inner", once=True
    )
    return deduplicated.drop(lookup_col)
