"""Tests for multi-index hard negative mining against brute-force scoring."""

import math
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from examlake.llm import queries
from examlake.llm.multiindex import multi_sequence
from examlake.llm.negatives import (
    build_multi_index,
    mine_hard_negatives,
    search_windows,
)
from examlake.operators.summaries import create_inline_table
from tests.comparison import run_duckdb
from tests.llm.corpus import bag, with_colliding_columns


def brute_force_negatives(rows, anchor_interval=50):
    """Yield the expected hard negatives, assuming all `vec_id, embedding, label` rows are valid."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = np.floor(256 * vectors.astype(float)).astype(np.int64)
    for anchor in np.flatnonzero(ids % anchor_interval == 0):
        scores = (vectors @ vectors[anchor]).tolist()
        order = sorted(
            set(range(len(ids))) - {anchor}, key=lambda i: (-scores[i], ids[i])
        )
        negatives = [i for i in order if labels[i] != labels[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            pos_score = scores[positive]
            in_window = [
                i
                for i in negatives
                if 50 * pos_score <= 100 * scores[i] <= 95 * pos_score
            ]
            for rank, i in enumerate(in_window[:3], 1):
                yield ids[anchor], ids[positive], rank, ids[i], pos_score, scores[i]


def build_test_index(spark, rows, anchor_interval=50, **options):
    df = create_inline_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    extra_columns = {
        name: F.lit(name)
        for name in ("vector", "shard", "windows", "scaled", "is_anchor")
    }
    is_anchor = F.col("vec_id") % anchor_interval == 0
    return build_multi_index(
        with_colliding_columns(df).withColumns(extra_columns), is_anchor, **options
    )


def test_multi_sequence_yields_all_cells_by_descending_sum():
    first = [9.0, 4.0, 4.0, -1.0]
    second = [5.0, 3.0, -8.0]
    cells = list(multi_sequence(first, second))
    assert [total for total, _, _ in cells] == sorted(map(sum, product(first, second)))[
        ::-1
    ]
    assert sorted(cell[1:] for cell in cells) == list(product(range(4), range(3)))


def test_sharded_mining_with_ties_and_skew_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (900, 5)) / 256
    vectors[::3] = vectors[1]
    labels = np.where(rng.random(900) < 0.5, 0, rng.integers(1, 200, 900))
    rows = list(zip(range(-100, 800), vectors.tolist(), labels.tolist()))
    index = build_test_index(spark, rows, 10, sample_values=200, shard_values=400)
    assert bag(mine_hard_negatives(index), "*") == bag(brute_force_negatives(rows, 10))
    assert max(bag(index.rows, "shard").values()) < 120


def test_window_search_is_exact_and_prunes_most_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = centres[rng.integers(0, 10, 8000)] + rng.normal(0, 0.02, (8000, 32))
    index = build_test_index(
        spark, [(i, row, i % 7) for i, row in enumerate(vectors.tolist())], 200
    )
    windows = (
        "struct(array(0L) AS floors, array(99999L) AS ceilings, 3 AS wanted) AS windows"
    )
    requests = index.rows.where("is_anchor").selectExpr(
        "vec_id", "label", "vector", windows
    )
    probes = search_windows(index, requests, same_label=False).collect()
    assert sum(probe.scored for probe in probes) < 0.15 * 40 * 8000
    assert len(probes) <= 40 * max(index.directory.shards / 2, 2)

    quantized = np.floor(256 * vectors).astype(np.int64)
    for anchor in range(0, 8000, 200):
        scores = (quantized @ quantized[anchor])[np.arange(8000) % 7 != anchor % 7]
        hit_scores = [
            hit.score
            for probe in probes
            if probe.vec_id == anchor
            for hit in probe.hits
        ]
        assert sorted(hit_scores)[-3:] == sorted(scores)[-3:]


def test_invalid_rows_are_skipped_and_window_bounds_are_inclusive(spark):
    def dequantize(*components):
        return [component / 256 for component in components]

    positives = [
        (0, dequantize(1, 0), 1),
        (1, dequantize(100), 1),
        (2, [], 1),
        (3, dequantize(-9, 5), 1),
    ]
    negatives = [
        (10 + i, dequantize(x, 7), 2) for i, x in enumerate([96, 95, 50, 49, 0, -6])
    ]
    invalid_vectors = [
        None,
        [0.3, None],
        [0.3, math.nan],
        [0.3, -math.inf],
        [0.3, 1e300],
    ]
    edge_cases = [(20 + i, vector, 2) for i, vector in enumerate(invalid_vectors)]
    edge_cases += [
        (30, [0.3], None),
        (None, [0.3], 2),
        negatives[1],
        (12, dequantize(60, 7), 2),
        (50, [0.0], 3),
    ]
    assert bag(
        mine_hard_negatives(
            build_test_index(spark, positives + negatives + edge_cases)
        ),
        "*",
    ) == bag(
        [
            (0, 1, 1, 11, 100, 95),
            (0, 1, 2, 12, 100, 50),
            (0, 2, 1, 14, 0, 0),
            (0, 2, 2, 50, 0, 0),
        ]
    )


def test_scores_beyond_double_precision_are_exact(spark):
    labelled_values = [
        (2**30 + 1, 1),
        (2**30 + 3, 1),
        (2**29 + 1, 2),
        (2**29 + 2, 2),
        (2**29 + 3, 2),
    ]
    rows = [
        (i, [value / 256], label) for i, (value, label) in enumerate(labelled_values)
    ]
    actual = bag(mine_hard_negatives(build_test_index(spark, rows)), "*")
    assert actual == bag(brute_force_negatives(rows)) and len(actual) == 2


def test_empty_input_returns_no_negatives(spark):
    assert mine_hard_negatives(build_test_index(spark, [])).collect() == []


def test_hard_negatives_query_matches_brute_force(spark, medium_dir):
    rows = run_duckdb("SELECT vec_id, embedding, label FROM embeddings", medium_dir)
    expected = bag(brute_force_negatives(rows.to_pandas().values))
    assert expected and bag(queries.hard_negatives(spark, medium_dir), "*") == expected
