"""Tests for source mixing against hand-computed targets and pivotal rounding guarantees."""

import random

import numpy as np
import pytest

from examlake.llm.mixing import apply_mix, pivotal_sample, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
)


def test_pivotal_sampling_is_unbiased_and_preserves_total_word_count():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.0, 0.7])
    sizes = np.array([5, 40, 7, 1, 9, 20])
    outcomes = []
    for seed in range(4000):
        rows = [
            {"chance": p, "size": s, "ticket": seed}
            for p, s in zip(probabilities, sizes)
        ]
        assert len(list(pivotal_sample(rows, 0))) == len(rows)
        outcomes.append([row["chance"] for row in rows])
    outcomes = np.array(outcomes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes @ sizes == pytest.approx(probabilities @ sizes)
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.025)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 60, "é": 730, None: 200}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(make_documents(spark, rows), (5, 2, 1))
    # Weights are 5, 2, 1, 5. Capping "B" at 30, then "a" at 180, raises null to its cap of 600.
    assert dict(plan.select("source", "target").collect()) == pytest.approx(
        {"B": 30, "a": 180, "é": 190, None: 600}
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 20), None, rng.choice("aaabc")) for n in range(600)
    ]
    first, second = (
        plan_mix(
            make_documents(spark, rows, partitions), {"a": 1, "b": 1}, fan_in=12
        ).toPandas()
        for partitions in (1, 4)
    )
    assert dict(zip(first.doc_id, first.copies)) == dict(
        zip(second.doc_id, second.copies)
    )
    assert (
        len(first) == 600
        and (first.copies - first.target / first.source_size).abs().max() < 1
    )
    sources = first.groupby("source").agg({"taken": "sum", "target": "max"})
    assert list(sources.target) == [first["size"].sum() / 2] * 2 + [0]
    assert (sources.taken - sources.target).abs().max() <= 10


def test_edge_case_rows_are_planned_once_and_replicated_as_planned(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(docs, (1,), budget=10)
    blank_doc_ids = (9001, 9002, 9003)
    copies = [
        0 if row[0] in blank_doc_ids or row[1] is None else 3 for row in EDGE_CASE_ROWS
    ]
    assert bag(plan, "doc_id", "copies") == bag(
        (row[0], n) for row, n in zip(EDGE_CASE_ROWS, copies)
    )
    mixed = apply_mix(docs, plan)
    expected = [row for row, n in zip(EDGE_CASE_ROWS, copies) for _ in range(n)]
    assert bag(mixed, "doc_id", "text", "lang", "source") == bag(expected)
    assert_extra_columns_preserved(mixed, "copy")


def test_duplicate_rows_across_leaves_are_each_planned_once(spark):
    docs = make_documents(spark, [(None, "w w")] * 103)
    plan = plan_mix(docs, (1,), budget=0.3, fan_in=12)
    assert bag(plan, "copies", "source_size") == {(0, 206): 72, (1, 206): 31}


def test_handles_empty_input_and_rejects_empty_weights(spark):
    assert plan_mix(make_documents(spark, []), (5, 2, 1)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(make_documents(spark, []), ())
