"""Tests for quality model components against reference solutions, and for held-out accuracy."""

import numpy as np
import pytest

from examlake.llm import quality
from examlake.llm.batches import sum_over_partitions
from examlake.llm.statistics import STATISTICS, describe_texts
from examlake.operators.summaries import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)

LABELS_DDL = "doc_id bigint, quality int"


def test_statistics_are_computed_over_full_text():
    values, blank = describe_texts(["Go go go, 42!\nGo go go, 42!\n#", " \n"])
    stats = dict(zip(STATISTICS, values))
    assert blank is None
    assert (stats["upper_share"], stats["digit_share"]) == (2 / 29, 4 / 29)
    assert (stats["distinct_word_share"], stats["distinct_line_share"]) == (
        5 / 9,
        2 / 3,
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = quality.FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0, 0)(
        points
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))

    def rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(rate(i, j) for j in range(k, 25)) for i in range(k + 1))
        for k in range(25)
    ]
    assert quality.fit_isotonic(counts, positives) == pytest.approx(expected)


def test_sums_do_not_depend_on_partitions(spark):
    def accumulate(acc, batch):
        acc += np.outer(np.arange(100), np.arange(50)) * batch["id"].to_numpy().sum()

    total = sum_over_partitions(spark.range(0, 10, 1, 4), accumulate, (100, 50))
    assert np.array_equal(total, 45 * np.outer(np.arange(100), np.arange(50)))


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark, as_if_large):
    # Corrupt every third text in one of three ways.
    corruptions = (
        lambda w: w.upper() + "!!",
        lambda w: w + " |",
        lambda w: f"{w} " * 9,
    )
    texts = [generate_text(n, 20 + n % 90) for n in range(450)]
    texts[::3] = [
        " ".join(map(corruptions[n % 3], t.split())) for n, t in enumerate(texts[::3])
    ]
    with_stats = quality.add_text_statistics(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    edge_case_labels = [
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (9001, 1),
        (9006, 1),
        (123_456, 0),
    ]
    labels = create_inline_table(
        spark, [(n, int(n % 3 > 0)) for n in range(300)] + edge_case_labels, LABELS_DDL
    )
    scored = quality.score_quality(
        with_stats, quality.fit_quality_model(with_stats, labels)
    )
    rows = scored.select("doc_id", "text", "score", "predicted").collect()
    held_out = (row for row in rows if row.doc_id in range(300, 450))
    is_correct = [row.predicted == (row.doc_id % 3 > 0) for row in held_out]
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) and np.mean(is_correct) >= 0.98
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0.0}
    assert_extra_columns_preserved(scored, "statistics", "score", "predicted")


def test_aggregated_normal_equations_match_direct_ridge_fit(spark):
    texts = [generate_text(n, 5 + n) + "!?" * (n % 7) for n in range(90)]
    targets = np.arange(90) % 7 < 3
    labels = create_inline_table(spark, enumerate(map(int, targets)), LABELS_DDL)
    model = quality.fit_quality_model(
        quality.add_text_statistics(make_documents(spark, enumerate(texts))), labels
    )
    design = model.features(np.array(describe_texts(texts)))
    penalty = np.sqrt(0.01 + quality.RIDGE_PENALTY * 90) * np.eye(design.shape[1])[:-1]
    augmented_targets = np.append(targets, np.zeros(len(penalty)))
    expected = np.linalg.lstsq(np.vstack([design, penalty]), augmented_targets)[0]
    assert model.weights == pytest.approx(expected, abs=1e-4)


def test_score_defaults_to_one_half_without_training_data(spark):
    empty_docs = quality.add_text_statistics(make_documents(spark, []))
    model = quality.fit_quality_model(
        empty_docs, create_inline_table(spark, [], LABELS_DDL)
    )
    assert quality.score_quality(empty_docs, model).collect() == []
    assert model(np.array(describe_texts(["any text"]))) == [0.5]
