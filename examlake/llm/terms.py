"""Find terms with a minimum document frequency per language, using iceberg prefix refinement.

A prefix occurs in at least as many documents as any term that starts with it. Byte prefixes are
therefore counted level by level, doubling the width each time, and only those that reach the
threshold are extended. A frequent prefix shorter than its level's width is a complete term.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import as_bytes, chunk_bounds, run_starts
from examlake.operators.joins import join_dimension
from examlake.operators.summaries import union_all
from examlake.session import materialize

FIRST_PREFIX_BYTES = 4

_COUNT_CHUNK_BYTES = 32 << 20
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
).lower()
_TERM_COUNTS_SCHEMA = (
    "lang string, term binary, documents long, occurrences long, preceded array<long>, "
    "groups array<int>, counts array<long>"
)


def _occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms, plus the term index and text index of each occurrence."""
    token_chunks, lengths = [], []
    for rows in chunk_bounds(texts):
        normalized = pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts[rows])],
            pa.binary(),
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
        token_chunks.append(tokens.flatten().view(pa.binary()))
        lengths.append(tokens.value_lengths().to_numpy())
    encoded = pa.chunked_array(token_chunks).dictionary_encode()
    terms = encoded.chunks[-1].dictionary
    order = pc.sort_indices(terms).to_numpy()
    term_idx = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    doc_idx = np.arange(len(texts)).repeat(np.concatenate(lengths))
    return terms.take(order), np.argsort(order).take(term_idx), doc_idx


def _count_prefix_overlaps(
    terms: pa.Array, prev_idx: np.ndarray, curr_idx: np.ndarray
) -> pa.Array:
    """Count, per term and level, the documents where an earlier-sorting term has the same prefix.

    `prev_idx` and `curr_idx` are adjacent pairs in each document's sorted terms. Subtracting these
    overlaps from the terms' document frequencies counts each document once per prefix, so a plain
    sum gives the exact distinct count.
    """
    levels = [np.zeros((len(terms), 0), np.int64)]
    while len(curr_idx):
        prefixes = pc.binary_slice(terms, 0, FIRST_PREFIX_BYTES << (len(levels) - 1))
        is_new_prefix = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        prefix_ids = np.append(0, is_new_prefix.cumsum())
        same_prefix = prefix_ids.take(prev_idx) == prefix_ids.take(curr_idx)
        prev_idx = prev_idx[same_prefix]
        curr_idx = curr_idx[same_prefix]
        levels.append(np.bincount(curr_idx, minlength=len(terms)))
    counts = np.column_stack(levels)
    return pa.ListArray.from_arrays(
        np.append(0, (counts > 0).sum(1).cumsum()), counts[counts > 0]
    )


def _count_distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and their counts. Values must fit a non-negative int32."""
    pairs, counts = np.unique(major << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def _count_chunk_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_idx, doc_idx = _occurrences(docs["text"])
    pair_terms, groups, counts = _count_distinct_pairs(
        term_idx, docs["group"].to_numpy().take(doc_idx)
    )
    offsets = np.append(run_starts(pair_terms), len(pair_terms))
    doc_idx, term_idx, _ = _count_distinct_pairs(doc_idx, term_idx)
    same_doc = doc_idx[1:] == doc_idx[:-1]
    columns = {
        "lang": pa.repeat(docs["lang"][0], len(terms)),
        "term": terms,
        "documents": np.bincount(term_idx),
        "occurrences": np.add.reduceat(counts, offsets[:-1]),
        "preceded": _count_prefix_overlaps(
            terms, term_idx[:-1][same_doc], term_idx[1:][same_doc]
        ),
        "groups": pa.ListArray.from_arrays(offsets, groups.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
    # Drop the empty token produced when a text does not start or end with a term. It sorts first.
    return pa.record_batch(columns).slice(int(terms[0].as_py() == b""))


def count_terms(docs: DataFrame) -> DataFrame:
    """Compute and materialize per-chunk term counts from `lang, group, text`, without a shuffle.

    `lang` must be a non-null string and `group` a non-null, zero-based integer. Each output row
    covers one `term` of one `lang` in one chunk, with its document frequency (`documents`), total
    `occurrences`, and occurrence `counts` for each of its `groups`.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_bounds(batch["text"], _COUNT_CHUNK_BYTES):
                lang_ids = batch["lang"][rows].dictionary_encode().indices.to_numpy()
                order = np.argsort(lang_ids, kind="stable")
                for lang_rows in np.split(order, run_starts(lang_ids[order])[1:]):
                    yield _count_chunk_terms(batch[rows].take(lang_rows))

    return materialize(
        docs.select("lang", "group", "text").mapInArrow(
            count_partition, _TERM_COUNTS_SCHEMA
        ),
        "tallies",
    )


def find_frequent_prefixes(
    term_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield, per level, each `lang, prefix` found in at least `min_documents` distinct documents.

    Each level is materialized with the prefixes' `documents` and `occurrences` counts and a
    `complete` flag. Only terms whose prefix was frequent at the previous level are counted.
    """
    candidates, parent_cols = term_counts, []
    for level in count():
        width = FIRST_PREFIX_BYTES << level
        prefix = F.substring("term", 1, width)
        prefix_counts = candidates.groupBy(
            "lang", *parent_cols, prefix.alias("prefix")
        ).agg(
            F.expr(
                f"sum(documents - coalesce(get(preceded, {level}), 0)) AS documents"
            ),
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS tallies"),
        )
        frequent = prefix_counts.where(F.col("documents") >= min_documents).drop(
            *parent_cols
        )
        is_complete = F.length("prefix") < width
        prefixes = materialize(frequent.withColumn("complete", is_complete), "prefixes")
        yield prefixes
        incomplete = prefixes.where("NOT complete").selectExpr(
            "lang", "prefix AS parent", "tallies"
        )
        if incomplete.isEmpty():
            return
        long_terms = term_counts.where(F.length("term") >= width).withColumns(
            {"parent": prefix, "spread": F.xxhash64("term", F.spark_partition_id())}
        )
        parent_cols = ["parent"]
        candidates = join_dimension(
            long_terms,
            incomplete,
            ["lang", "parent"],
            spread_by="spread",
            counted_in="tallies",
        )


def count_frequent_terms(
    term_counts: DataFrame, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return frequent terms as `lang, term, occurrences`, and the same with `count` per `group`."""
    prefixes = union_all(find_frequent_prefixes(term_counts, min_documents))
    frequent = prefixes.where("complete").selectExpr(
        "lang", "prefix AS term", "occurrences", "tallies"
    )
    partials = term_counts.select(
        "lang", "term", "groups", "counts", F.spark_partition_id().alias("task")
    )
    group_counts = (
        join_dimension(
            partials, frequent, ["lang", "term"], spread_by="task", counted_in="tallies"
        )
        .selectExpr(
            "lang", "term", "occurrences", "counts", "posexplode(groups) AS (at, group)"
        )
        .groupBy("lang", "term", "occurrences", "group")
        .agg(F.expr("sum(counts[at]) AS count"))
    )
    return frequent.drop("tallies"), materialize(group_counts, "term-counts")
