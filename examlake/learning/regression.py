"""Ordinary least squares in one pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from examlake.operators.summaries import create_inline_table


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit a linear regression and return one row per `term` with its `coefficient`.

    Rows with a null feature or target are dropped; `students` is the number of rows used.
    Spark aggregates the covariance matrix, whose size depends only on the number of features.
    Central moments are more numerically stable than raw sums of squares. A constant feature gets
    coefficient 0, collinear features share their effect, and empty input gives null coefficients.
    """
    columns = [*features, target]
    pairs = combinations_with_replacement(columns, 2)
    row_count, means, covariances = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
        )
        .first()
    )
    coefficients = (
        _solve(np.array(means), covariances) if row_count else [None] * len(columns)
    )
    terms = zip(("intercept", *features), coefficients)
    return create_inline_table(
        df.sparkSession,
        [(term, coefficient, row_count) for term, coefficient in terms],
        "term string, coefficient double, students bigint",
    )


def _solve(means: np.ndarray, upper_triangle: Sequence[float]) -> list[float]:
    """Solve for the intercept and slopes from means and covariances, with the target last."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    # Standardize the features so that the result does not depend on their scales.
    scale = np.sqrt(np.diag(covariance)[:-1])
    scale[scale <= 1e-12 * np.abs(means[:-1])] = np.inf
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / scale, rcond=1e-12)[0]
        / scale
    )
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]
