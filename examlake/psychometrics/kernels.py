"""NumPy kernels for the Rasch model, applied by each task to one Arrow batch at a time.

Under the Rasch model a student of ability `theta` answers an item of difficulty `b` correctly
with probability `1 / (1 + exp(b - theta))`.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ABILITY_TOLERANCE = 1e-11
_MAX_ABILITY_ITERATIONS = 100


def build_answered_mask(
    first_slot: pa.Array, pattern: pa.Array, item_of_slot: np.ndarray
) -> np.ndarray:
    """Return a students-by-items boolean mask that is true where the pattern has a `1`."""
    encoded = pattern.to_numpy(zero_copy_only=False).astype(np.bytes_)
    rows, offsets = np.nonzero(
        encoded.view(np.uint8).reshape(len(encoded), encoded.itemsize) == ord("1")
    )
    answered = np.zeros((len(encoded), item_of_slot.max(initial=-1) + 1), dtype=bool)
    answered[rows, item_of_slot[first_slot.to_numpy()[rows] + offsets]] = True
    return answered


def find_unique_rows(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct combination of values, and the inverse indices."""
    codes = [column.dictionary_encode().indices.to_numpy() for column in columns]
    row_keys = np.ravel_multi_index(codes, [code.max(initial=0) + 1 for code in codes])
    _, unique_idx, inverse_idx = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    return unique_idx, inverse_idx


def compute_response_probabilities(
    ability: np.ndarray, difficulty: np.ndarray
) -> np.ndarray:
    """Return the students-by-items matrix of correct-response probabilities."""
    return 1 / (1 + np.outer(np.exp(-ability), np.exp(difficulty)))


def solve_abilities(
    answered: np.ndarray, raw_scores: np.ndarray, difficulty: np.ndarray
) -> np.ndarray:
    """Solve for the abilities at which the expected scores equal `raw_scores`.

    No score may be zero or perfect. Uses bracketed Newton's method, falling back to bisection when
    a step would leave the bracket, so it also converges across wide gaps between difficulties.
    """
    log_odds = np.log(raw_scores / (answered.sum(axis=1) - raw_scores))
    low = log_odds + difficulty.min(initial=0)
    high = log_odds + difficulty.max(initial=0)
    ability = log_odds + (answered * difficulty).sum(axis=1) / answered.sum(axis=1)
    for _ in range(_MAX_ABILITY_ITERATIONS):
        probs = compute_response_probabilities(ability, difficulty) * answered
        residual = probs.sum(axis=1) - raw_scores
        low = np.where(residual < 0, ability, low)
        high = np.where(residual > 0, ability, high)
        step = residual / np.maximum((probs * (1 - probs)).sum(axis=1), 1e-300)
        converged = np.abs(step) < _ABILITY_TOLERANCE
        in_bracket = (low < ability - step) & (ability - step < high)
        ability = np.where(in_bracket | converged, ability - step, (low + high) / 2)
        if converged.all():
            break
    return ability


def compute_ability_estimates(
    answered: np.ndarray,
    raw_scores: np.ndarray,
    difficulty: np.ndarray,
    extreme_margin: float,
) -> np.ndarray:
    """Return each student's ability, standard error and expected percent correct as three rows.

    Estimates are NaN where the raw score is still zero or perfect after clipping by
    `extreme_margin`.
    """
    response_counts = answered.sum(axis=1)
    clipped_scores = np.clip(
        raw_scores, extreme_margin, response_counts - extreme_margin
    )
    estimable = (clipped_scores > 0) & (clipped_scores < response_counts)
    estimates = np.full((3, len(raw_scores)), np.nan)
    if estimable.any():
        ability = solve_abilities(
            answered[estimable], clipped_scores[estimable], difficulty
        )
        probs = compute_response_probabilities(ability, difficulty)
        information = (probs * (1 - probs) * answered[estimable]).sum(axis=1)
        estimates[:, estimable] = ability, information**-0.5, 100 * probs.mean(axis=1)
    return estimates


def compute_calibration_totals(
    answered: np.ndarray,
    raw_scores: np.ndarray,
    group_sizes: np.ndarray,
    difficulty: np.ndarray,
) -> np.ndarray:
    """Compute per-item totals for one calibration step from students grouped by pattern and score.

    Each column is an item. Row 0 counts responses from students with non-extreme scores (neither
    zero nor perfect), row 1 counts responses from students with perfect scores, and row 2 holds the
    expected number of correct responses from the former. The remaining rows are the information
    matrix of the difficulties, with the abilities profiled out.
    """
    perfect = raw_scores >= answered.sum(axis=1)
    non_extreme = (raw_scores > 0) & ~perfect
    mask = answered[non_extreme]
    weights = group_sizes[non_extreme]
    probs = (
        compute_response_probabilities(
            solve_abilities(mask, raw_scores[non_extreme], difficulty), difficulty
        )
        * mask
    )
    variance = probs * (1 - probs)
    ability_correction = (
        variance.T * (weights / np.maximum(variance.sum(axis=1), 1e-100))
    ) @ variance
    counts = (weights @ mask, group_sizes[perfect] @ answered[perfect], weights @ probs)
    return np.vstack([*counts, np.diag(weights @ variance) - ability_correction])


def compute_fit_totals(
    answered: np.ndarray, correct: np.ndarray, odds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the per-item (column) sums needed for infit, outfit and point-biserial correlation.

    `odds` holds the odds of a correct response. It is NaN for students without an ability estimate,
    who contribute only to the correlation.
    """
    raw_scores = correct.sum(axis=1)
    fit_mask = answered & ~np.isnan(odds)
    odds = np.where(fit_mask, odds, 1.0)
    squared_std_residual = np.where(correct, 1 / odds, odds) * fit_mask
    variance = odds / np.square(1 + odds) * fit_mask
    return {
        "measured": fit_mask.sum(axis=0),
        "responses": answered.sum(axis=0),
        "hits": correct.sum(axis=0),
        "totals": raw_scores @ answered,
        "squares": np.square(raw_scores) @ answered,
        "totals_of_hits": raw_scores @ correct,
        "surprises": squared_std_residual.sum(axis=0),
        "residuals": (squared_std_residual * variance).sum(axis=0),
        "variances": variance.sum(axis=0),
    }
