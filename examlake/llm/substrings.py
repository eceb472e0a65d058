"""Remove long passages that occur in an earlier document, using De Bruijn graph compaction.

Each word k-gram is an edge from the node of its first `k - 1` words to the node of its last
`k - 1`, so a passage is a walk through the graph. A node is a *branch node* unless all walks enter
it by the same edge and leave it by the same edge. Joining the walks with the branch nodes splits
them into nonbranching paths, which any walk traverses entirely or not at all. Each path is keyed by
its actual words, recovered from its offsets, so a node hash collision can only add a split and
never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from examlake.llm.batches import chunk_bounds, concat_ranges
from examlake.llm.documents import (
    bind_once,
    content_key,
    document_key,
    join_lookup,
    merge_spans,
    with_fields,
)
from examlake.llm.edges import (
    BUCKET_TEXT_BYTES,
    FAN_OUT,
    gram_hashes,
    find_shared_walks,
    word_hashes,
)
from examlake.operators.joins import join_dimension
from examlake.session import materialize, shuffles_released

WINDOW_WORDS = 13

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def _node_visits(walks: DataFrame, k: int) -> DataFrame:
    """Return `walk, step, node, turn` per node visit. `turn` hashes the in-edge and out-edge."""

    def emit_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_bounds(batch["words"]):
                hashes, lengths = word_hashes(batch["words"][rows])
                node_counts = lengths - k + 2
                steps = concat_ranges(0 * node_counts, node_counts)
                positions = concat_ranges(np.cumsum(lengths) - lengths, node_counts)
                incoming = hashes.take(positions - 1) * (steps > 0)
                outgoing = hashes.take(positions + k - 1, mode="clip") * np.roll(
                    steps > 0, -1
                )
                visits = {
                    "walk": batch["walk"][rows].to_numpy().repeat(node_counts),
                    "step": steps.astype(np.int32),
                    "node": gram_hashes(hashes, k - 1)[positions].view(np.int64),
                    "turn": (incoming ^ (outgoing << 1 | outgoing >> 63)).view(
                        np.int64
                    ),
                }
                yield pa.record_batch(visits)

    schema = "walk long, step int, node long, turn long"
    return walks.select("walk", "words").mapInArrow(emit_visits, schema)


def compact_paths(walks: DataFrame, k: int) -> DataFrame:
    """Split each `walk` at the nodes where the combined graph branches or another walk ends.

    `words` is a binary column of at least `k` words separated by single spaces. Returns one row per
    path of each walk, where `path` is the content key of the words on edges `[start, end)`. Other
    columns are preserved.
    """
    visits = materialize(_node_visits(walks, k), "node-visits")
    branches = (
        visits.groupBy("node")
        .agg(F.expr("min(turn) <> max(turn) AS branches"), F.expr("count(*) AS visits"))
        .where("branches")
    )
    branch_visits = join_dimension(
        visits,
        materialize(branches, "branches"),
        "node",
        spread_by="walk",
        counted_in="visits",
    )
    split_points = branch_visits.groupBy("walk").agg(
        F.collect_list("step").alias("cuts")
    )

    def split_into_paths(words: Column) -> Column:
        def build_path(start: Column, end: Column) -> Column:
            key = content_key(
                F.array_join(F.slice(words, start + 1, end - start + k - 1), " ")
            )
            return F.struct(start.alias("start"), end.alias("end"), key.alias("path"))

        last_step = F.size(words) - k + 1
        interior = F.filter(
            F.expr("coalesce(cuts, array())"), lambda x: (x > 0) & (x < last_step)
        )
        steps = F.sort_array(interior)
        return F.zip_with(
            F.array_prepend(steps, 0), F.array_append(steps, last_step), build_path
        )

    paths = F.inline(
        bind_once(F.split(F.col("words").cast("string"), " "), split_into_paths)
    )
    joined = join_dimension(
        walks, split_points, "walk", "left", spread_by=None, may_broadcast=False
    )
    return joined.select(*walks.drop("words").columns, paths)


def _merge_overlapping_spans(spans: Column) -> Column:
    return merge_spans(F.sort_array(spans), lambda prev, curr: curr.start <= prev.end)


def _find_spans_to_remove(passages: DataFrame, k: int) -> DataFrame:
    """For each document `key`, return the word `spans` on paths shared with a lower `doc_id`."""
    keyed = materialize(passages.withColumn("passage", content_key("words")), "walks")
    # Deduplicate identical passages into a single walk, keeping the lowest document ID.
    distinct = keyed.groupBy("passage").agg(
        F.expr("min(doc_id) AS first_id"),
        F.expr("any_value(words) AS words"),
        F.expr("count(*) AS copies"),
    )
    walks = materialize(
        distinct.withColumn("walk", F.monotonically_increasing_id()), "passages"
    )
    paths = materialize(
        compact_paths(walks.select("walk", "words", "first_id"), k), "paths"
    )
    path_sources = paths.groupBy("path").agg(
        F.expr("min(first_id) AS source_id"), F.expr("count(*) AS walks")
    )
    shared_paths = materialize(path_sources.where("walks > 1"), "sources")
    duplicate_spans = (
        join_dimension(
            paths, shared_paths, "path", spread_by="walk", counted_in="walks"
        )
        .where("source_id < first_id")
        .groupBy("walk")
        .agg(
            _merge_overlapping_spans(F.collect_list(F.struct("start", "end"))).alias(
                "inherited"
            )
        )
    )
    full_span = f"array(struct(0 AS start, size(split(string(words), ' ')) - {k - 1} AS end)) AS whole"
    walk_spans = walks.selectExpr("* EXCEPT (words)", full_span).join(
        duplicate_spans, "walk", "left"
    )
    word_span = F.expr(
        f"struct(position + start AS start, position + end + {k - 1} AS end)"
    )
    return (
        join_dimension(
            keyed, materialize(walk_spans, "judged"), "passage", spread_by="doc_id"
        )
        .selectExpr("*", "inline(IF(doc_id > first_id, whole, inherited))")
        .groupBy(F.expr("struct(doc_id AS id, digest) AS key"))
        .agg(_merge_overlapping_spans(F.collect_set(word_span)).alias("spans"))
    )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    if text is None:
        return None, 0, 0, []
    n_words, spans = len(text.split()), spans or []
    if spans:
        is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
        bounds = [
            0,
            *(offsets[idx] for span in spans for idx in span.values()),
            len(text),
        ]
        text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    n_removed = sum(span["end"] - span["start"] for span in spans)
    return text.decode(errors="replace"), n_words, n_removed, spans


def remove_repeated_spans(
    docs: DataFrame,
    k: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return all rows of `docs`, removing `k`-word windows that also occur under a lower `doc_id`.

    Windows are matched against the original input, so the first document containing a passage keeps
    all its occurrences of it. Each word is removed with its trailing whitespace. Adds `n_words`,
    `n_removed` and `removed_spans` (`start, end` as zero-based word offsets, end exclusive).

    Null texts stay null, and texts of fewer than `k` words are unchanged. Rows with the same ID are
    not deduplicated against each other. Rows with a null ID are excluded from matching.
    `bucket_text_bytes` and `fan_out` are passed to `find_shared_walks` and affect only the plan.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless
    an output column has the same name.
    """
    texts = docs.select(document_key().alias("key"), "text").selectExpr(
        "key.id AS doc_id", "key.digest", "text"
    )
    with shuffles_released(docs.sparkSession):
        passages = find_shared_walks(texts.dropna(), k, bucket_text_bytes, fan_out)
        removals = materialize(_find_spans_to_remove(passages, k), "removed-words")

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [pa.array([], _RESULT_TYPE)]
        for rows in chunk_bounds(texts):
            results = map(
                _remove_spans, texts[rows].to_pylist(), spans[rows].to_pylist()
            )
            chunks.append(pa.array(list(results), _RESULT_TYPE))
        return pa.concat_arrays(chunks)

    # Only duplicate rows share a join key, and only their partition ID can tell them apart.
    joined, lookup = join_lookup(
        docs, document_key(), removals, spread_by=F.spark_partition_id()
    )
    return with_fields(
        joined, remove_spans(F.col("text").cast("binary"), lookup.spans)
    ).drop(lookup)
