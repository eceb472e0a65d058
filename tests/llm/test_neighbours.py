"""Tests for vantage-point tree search against brute-force nearest neighbours."""

import numpy as np
import pytest

from examlake.llm.neighbours import (
    RELAX_FACTOR,
    build_index,
    nearest_neighbours,
    recall,
    search_index,
    search_shards,
)
from examlake.llm.vptree import VantageTree, init_top_k
from examlake.operators.summaries import create_inline_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_colliding_columns


def brute_force_neighbours(ids, vectors, query_ids, k=5):
    """Yield (query ID, rank, neighbour ID, cosine similarity) for each query's exact top `k`."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        order = [i for i in np.lexsort((ids, -scores)) if i != query]
        yield from (
            (ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(order[:k], 1)
        )


def table(spark, rows):
    return with_colliding_columns(
        create_inline_table(spark, rows, "vec_id bigint, embedding array<double>")
    )


@pytest.mark.parametrize("width", [3, 8, 64])
def test_unrelaxed_search_is_exact_and_relaxed_search_keeps_high_recall(width):
    vectors = np.random.default_rng(width).normal(size=(4000, width))
    ids = np.arange(4000)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(ids, vectors, ids[::50])
    }
    recalls, comparisons = [], []
    for relax in (1, RELAX_FACTOR, 20):
        tree = VantageTree.grow(ids, vectors, leaf_points=16)
        query_ids, neighbour_ids, _ = tree.search(ids[::50], vectors[::50], 5, relax)
        recalls.append(
            len(expected & set(zip(query_ids, neighbour_ids))) / len(expected)
        )
        comparisons.append(tree.comparisons / (80 * 4000))
    assert recalls[0] == 1 and recalls[1] >= 0.95
    assert comparisons[0] >= comparisons[1] > comparisons[2]
    assert width > 3 or comparisons[0] < 0.05


def test_skewed_search_across_shards_and_blocks_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 6))
    ids = np.arange(600) - 100
    vectors[::3] = vectors[0]
    df = table(spark, zip(ids.tolist(), vectors.tolist()))
    index = build_index(df, shard_values=300, leaf_points=4)
    actual = search_index(index, df.where("vec_id % 10 = 0"), relax=1, block_values=300)
    assert collect_sorted_rows(actual) == sorted(
        brute_force_neighbours(ids, vectors, ids[::10])
    )


def test_search_prunes_using_top_k_from_previous_tree():
    vectors = np.random.default_rng(1).normal(size=(4000, 4))
    ids = np.arange(4000)
    search_args = (ids[::50], vectors[::50], 5, 1)
    top_k = init_top_k(80, 5)
    baseline_tree, second_tree = (
        VantageTree.grow(ids[3500:], vectors[3500:], 8) for _ in range(2)
    )
    first_hits = VantageTree.grow(ids[:3500], vectors[:3500], 8).search(
        *search_args, top_k
    )
    second_hits = second_tree.search(*search_args, top_k)
    baseline_hits = baseline_tree.search(*search_args)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(ids, vectors, ids[::50])
    }
    assert expected <= {*zip(*first_hits[:2]), *zip(*second_hits[:2])}
    assert (
        second_tree.comparisons < baseline_tree.comparisons / 2
        and len(second_hits[0]) < len(baseline_hits[0]) / 2
    )


def test_searches_saved_index_without_collecting_queries(spark, tmp_path, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(50, 7)).astype(np.float32)
    ids = np.arange(50)
    schema = "vec_id bigint, embedding array<float>"
    df = create_inline_table(spark, zip(ids.tolist(), vectors.tolist()), schema)
    build_index(df).write.parquet(path := str(tmp_path / "index"))
    collected = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected.append(original_to_arrow(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    actual = search_index(spark.read.parquet(path), df, k=3, relax=1, block_values=200)
    assert collect_sorted_rows(actual) == sorted(
        brute_force_neighbours(ids, vectors.astype(float), ids, k=3)
    )
    assert [arrow_table["region"].to_pylist() for arrow_table in collected] == [[0]]


def test_prunes_most_shards_and_pairs_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    ids = np.arange(8000)
    vectors = rng.normal(size=(40, 32))[ids % 40] + rng.normal(0, 0.08, (8000, 32))
    df = table(spark, zip(ids.tolist(), vectors.tolist()))
    index = build_index(df, shard_values=8192, leaf_points=32)
    probes = search_shards(index, df.where("vec_id % 81 = 0")).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(ids, vectors, ids[::81])
    }
    actual = {(probe.query_id, hit.vec_id) for probe in probes for hit in probe.hits}
    assert len(expected & actual) >= 0.95 * len(expected)
    assert sum(probe.compared for probe in probes) < 99 * 8000 / 4
    assert len(probes) < 99 * index.count() / 2


def test_skips_invalid_rows_and_counts_duplicates_once(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [-1e-200, 0.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    df = table(spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 5)])
    assert collect_sorted_rows(nearest_neighbours(df, df)) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 3, pytest.approx(-1.0)),
        (2, 1, 1, pytest.approx(0.6)),
        (2, 2, 3, pytest.approx(-0.6)),
        (3, 1, 2, pytest.approx(-0.6)),
        (3, 2, 1, pytest.approx(-1.0)),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(table(spark, []), table(spark, [(1, [1.0])])).collect() == []
    )
    assert (
        nearest_neighbours(table(spark, [(1, [1.0])]), table(spark, [])).collect() == []
    )


def test_recall_is_fraction_of_exact_neighbours_found(spark):
    exact = create_inline_table(
        spark, [(1, 2), (1, 3), (2, 1), (2, 3)], "query_id bigint, vec_id bigint"
    )
    assert recall(exact.where("vec_id > 1"), exact) == 0.75
