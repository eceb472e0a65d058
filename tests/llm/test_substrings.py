"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from examlake.llm import edges, substrings
from examlake.operators.summaries import create_inline_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
    generate_text,
)


def brute_force_substring_dedup(rows, k):
    tokenized = [(row[0], (row[1] or "").encode().split()) for row in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(pair for pair in tokenized if pair[0] is not None):
        for pos in range(len(words) - k + 1):
            first_doc_by_ngram.setdefault(tuple(words[pos : pos + k]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - k + 1) if doc_id is not None else ()
        duplicate_starts = (
            pos
            for pos in starts
            if first_doc_by_ngram[tuple(words[pos : pos + k])] < doc_id
        )
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(k)
        }
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_words


def collect_results(result):
    rows = result.select("doc_id", "n_words", "n_removed", "text").collect()
    return bag((*row[:3], tuple((row.text or "").encode().split())) for row in rows)


@pytest.mark.parametrize(
    "k, options", [(6, {}), (4, {"bucket_text_bytes": 20_000, "fan_out": 3})]
)
def test_branching_graph_with_edge_case_rows_matches_brute_force(
    spark, as_if_large, k, options
):
    rng = random.Random(k)
    texts = (" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60))
    rows = [(rng.randrange(-20, 30), text) for text in texts]
    rows += [
        *EDGE_CASE_ROWS,
        (2**63 - 1, EDGE_CASE_ROWS[4][1]),
        (None, rows[0][1]),
        (50, "a " * 500),
    ]
    result = substrings.remove_repeated_spans(make_documents(spark, rows), k, **options)
    assert collect_results(result) == bag(brute_force_substring_dedup(rows, k))


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = generate_text("passage", 60)
    rows = [(n, f" Head{n}\n{passage}  tail{n}\n{passage}") for n in range(40)] + [
        (99, None)
    ]
    result = substrings.remove_repeated_spans(make_documents(spark, rows))
    actual = {row.doc_id: (row.text, row.removed_spans) for row in result.collect()}
    assert actual.pop(0) == (rows[0][1], []) and actual.pop(99) == (None, [])
    assert actual == {
        n: (f" Head{n}\ntail{n}\n", [(1, 61), (62, 122)]) for n in range(1, 40)
    }
    assert_extra_columns_preserved(result, "n_words", "n_removed", "removed_spans")


def test_compact_paths_splits_at_branches_and_walk_ends(spark):
    walks = [
        (1, b"a b c d e f g h"),
        (2, b"x b c d e f y"),
        (3, b"d e f g h"),
        (4, b"p q r s"),
    ]
    paths = substrings.compact_paths(
        create_inline_table(spark, walks, "walk bigint, words binary"), 3
    )
    by_path = paths.groupBy("path").agg(
        F.expr("sort_array(collect_list(array(walk, start, end)))")
    )
    assert collect_sorted_rows(by_path.drop("path")) == [
        ([[1, 0, 1]],),
        ([[1, 1, 3], [2, 1, 3]],),
        ([[1, 3, 4], [2, 3, 4], [3, 0, 1]],),
        ([[1, 4, 6], [3, 1, 3]],),
        ([[2, 0, 1]],),
        ([[2, 4, 5]],),
        ([[4, 0, 2]],),
    ]


def test_hash_collisions_cause_no_false_positives_or_negatives(spark, monkeypatch):
    monkeypatch.setattr(edges, "_MULTIPLIER", np.uint64(0))
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(f'shared {n % 3}', 20)} {n}")
        for n in range(5)
    ]
    result = collect_results(
        substrings.remove_repeated_spans(make_documents(spark, rows))
    )
    assert (
        result == bag(brute_force_substring_dedup(rows, 13))
        and sum(row[2] for row in result) == 40
    )


def test_sample_shared_by_all_batches_is_forwarded_once():
    batches = [
        pa.record_batch({"doc_id": [n], "text": [generate_text("hot", 13)]})
        for n in range(500)
    ]
    emitted = pa.Table.from_batches(edges._emit_packets(batches, 13, 1))
    forwarded = pa.Table.from_batches(edges._forward_packets(emitted.to_batches(), 8))
    assert (
        len(emitted),
        len(b"".join(forwarded["samples"].drop_null().to_pylist())),
    ) == (500, 8)
    assert sum(map(len, edges._reduce_packets(forwarded.to_batches()))) == 500


def test_coordinate_packing_round_trips():
    coordinates = np.array([[-(2**63), 2**63 - 1, 0, 5], [7, 0, 2**31, 3]])
    assert np.array_equal(edges._unpack(edges._pack(coordinates), 2), coordinates)


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(make_documents(spark, [])).collect() == []
