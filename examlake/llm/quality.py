"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel, which reduces the fit to a fixed-size linear
system. Tasks accumulate its normal equations over all labelled rows. The equations are accumulated
per fold, so the same pass also yields models for out-of-fold scoring. Isotonic regression on the
out-of-fold scores calibrates ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import to_matrix, sum_over_partitions
from examlake.llm.statistics import STATISTICS, text_statistics
from examlake.operators.joins import join_dimension
from examlake.session import materialize

NUM_FEATURES = 256
RIDGE_PENALTY = 1e-4
THRESHOLD = 0.3

_NUM_FOLDS = 4
# Clip z-scores to this limit, or an outlier would have near-zero kernel similarity to every example.
_MAX_DEVIATIONS = 5.0
# Floor the standard deviation so a stray character can't make a low-variance ratio an outlier.
_MIN_DEVIATION = 0.02
# Ridge scores are binned on this grid for calibration.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 1001)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        deviation: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        shape = (len(mean), n_features // 2)
        return cls(
            mean, deviation, np.random.default_rng(seed).normal(0, 1 / bandwidth, shape)
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by an intercept column."""
        z_scores = (statistics - self.mean) / self.deviation
        angles = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def fit_isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `positives / counts` by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, np.ones(len(counts))]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_counts, pool_positives, lengths = np.transpose(pools)
    return np.repeat(pool_positives / pool_counts, lengths.astype(int))


def _split_by_fold(
    batch: pa.RecordBatch, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a batch into one `(features, labels)` pair per fold."""
    design_matrix = features(to_matrix(batch["statistics"], len(STATISTICS)))
    labels = batch["label"].to_numpy()
    folds = batch["fold"].to_numpy()
    return (
        (design_matrix[folds == fold], labels[folds == fold])
        for fold in range(_NUM_FOLDS)
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve the normal equations `[X'X, X'y]` for the ridge weights.

    The penalty scales with the row count and excludes the intercept.
    """
    gram = equations[:, :-1]
    moments = equations[:, -1]
    penalties = np.append(np.full(len(gram) - 1, 0.01 + ridge * gram[-1, -1]), 1e-9)
    return np.linalg.solve(gram + np.diag(penalties), moments)


def _build_training_examples(
    docs_with_stats: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return `statistics, label, fold` for the labelled rows. Duplicate texts share a fold."""
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_docs = docs_with_stats.select("doc_id", "statistics").where(
        "statistics IS NOT NULL"
    )
    labelled = join_dimension(valid_docs, doc_labels, "doc_id", spread_by="statistics")
    fold = F.pmod(F.xxhash64("statistics"), _NUM_FOLDS).alias("fold")
    return materialize(labelled.select("statistics", "label", fold), "quality-examples")


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` column computed from `text`, required for both fitting and scoring."""
    return docs.withColumn("statistics", text_statistics("text"))


def fit_quality_model(
    docs_with_stats: DataFrame,
    labels: DataFrame,
    n_features: int = NUM_FEATURES,
    bandwidth: float = len(STATISTICS) ** 0.5,
    ridge: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit on the rows from `add_text_statistics` whose `doc_id` has a `quality` label of 0 or 1.

    Other labels, null ids and texts without words are ignored. Multiple labels for one id are
    averaged, and documents are not deduplicated. With no training examples, the model predicts 0.5
    for every text. Only fixed-size aggregates are collected to the driver.
    """
    examples = _build_training_examples(docs_with_stats, labels)
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    )
    mean, deviation = np.nan_to_num(np.array(moments.first(), float))
    features = FourierFeatures.draw(
        mean, np.maximum(deviation, _MIN_DEVIATION), n_features, bandwidth, seed
    )

    def accumulate_equations(equations: np.ndarray, batch: pa.RecordBatch) -> None:
        equations += [
            x.T @ np.column_stack([x, y]) for x, y in _split_by_fold(batch, features)
        ]

    shape = (_NUM_FOLDS, features.width, features.width + 1)
    fold_equations = sum_over_partitions(examples, accumulate_equations, shape)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = [
        _solve_ridge(total - held_out, ridge) for held_out in fold_equations
    ]

    def accumulate_histograms(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        for (x, y), weights in zip(
            _split_by_fold(batch, features), out_of_fold_weights
        ):
            bins = np.searchsorted(_CALIBRATION_GRID[:-1], x @ weights)
            histograms += [
                np.bincount(bins, weight, len(_CALIBRATION_GRID))
                for weight in (None, y)
            ]

    counts, positives = sum_over_partitions(
        examples, accumulate_histograms, (2, len(_CALIBRATION_GRID))
    )
    if not (non_empty := counts > 0).any():
        return QualityModel(
            features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
        )
    curve = fit_isotonic(counts[non_empty], positives[non_empty])
    return QualityModel(
        features, _solve_ridge(total, ridge), _CALIBRATION_GRID[non_empty], curve
    )


def _predict_probability(statistics: Column | str, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        scores = np.zeros(len(rows))
        has_words = rows.is_valid().to_numpy(zero_copy_only=False)
        scores[has_words] = model(to_matrix(rows.drop_null(), len(STATISTICS)))
        return pa.array(scores.clip(0, 1))

    return predict(statistics)


def score_quality(
    docs_with_stats: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` columns to the output of `add_text_statistics`.

    `score` is the probability that the document is high quality, and `predicted` is 1 if the score
    is at least `threshold`, else 0. A text that is null or has no words scores 0. Scores depend
    only on the text, so duplicate rows and null ids need no special handling.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless
    an output column has the same name.
    """
    scored = docs_with_stats.withColumn(
        "score", _predict_probability("statistics", model)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
