"""Estimate item difficulties by Rasch joint maximum likelihood.

The records are scanned twice: to count correct responses per item, and to count students per
pattern and raw score. Each subsequent iteration is a Spark job over those score groups only, and
Newton's method converges in a few iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.psychometrics import kernels
from examlake.psychometrics.classical import aggregate_scored_responses
from examlake.psychometrics.layout import ExamLayout
from examlake.psychometrics.rasch import with_response_patterns
from examlake.session import materialize, run_concurrently

log = logging.getLogger(__name__)

ItemCounts = dict[int, tuple[int, int]]

# Each step changes a difficulty by at most one logit, so only extreme data needs more than a few.
_NEWTON_STEPS = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 2e-5


class CalibratedItem(NamedTuple):
    co_item: int
    responses: int
    hits: int
    difficulty: float


class Calibration(NamedTuple):
    """The calibrated `items` and whether a unique finite solution was found (`determined`)."""

    items: list[CalibratedItem]
    determined: bool


def _count_score_groups(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Count `students` per pattern and raw score."""
    groups = with_response_patterns(sheets, layout).groupBy(
        "first_slot", "pattern", "hits"
    )
    return materialize(groups.agg(F.expr("count(*) AS students")), "score-groups")


def item_counts(sheets: DataFrame, layout: ExamLayout) -> ItemCounts:
    """Count scored and correct responses for each item in the layout, across all records."""
    agg_exprs = (F.expr("sum(records)"), F.expr("sum(int(symbol) * records)"))
    rows = (
        aggregate_scored_responses(sheets, layout)
        .groupBy("co_item")
        .agg(*agg_exprs)
        .collect()
    )
    counts_by_item = {item: (responses, correct) for item, responses, correct in rows}
    return dict.fromkeys(layout.items, (0, 0)) | counts_by_item


class _EstimationState:
    """The current difficulty estimates and the mask of active items."""

    def __init__(
        self, groups: DataFrame, layout: ExamLayout, counts: ItemCounts
    ) -> None:
        responses, correct = np.array(
            [counts[item] for item in layout.items], dtype=float
        ).T
        self._groups = groups
        self._item_of_slot = layout.item_of_slot
        self._all_hits = correct
        self.difficulty = np.log((responses - correct + 0.5) / (correct + 0.5))
        self.active = (correct > 0) & (correct < responses)
        self._always_right = ~self.active & (correct > 0)
        self.responses = self.hits = np.zeros(0)
        self.determined = True

    def improve(self) -> float:
        """Take one Newton step and return its size.

        Records and items with extreme scores are excluded first. Their responses are known to be
        all 0 or all 1, so they can be subtracted from the counts without rescanning the records.
        """
        while self.active.any():
            totals = self._sum_over_groups()
            self.responses, self.hits = (
                totals[0],
                self._all_hits[self.active] - totals[1],
            )
            is_extreme = (self.hits == 0) | (self.hits == self.responses)
            if not is_extreme.any():
                return self._step(excess=totals[2] - self.hits, information=totals[3:])
            active_indices = np.flatnonzero(self.active)
            self._always_right[active_indices] = is_extreme & (self.hits > 0)
            self.active[active_indices] = ~is_extreme
        return 0.0

    def _step(self, excess: np.ndarray, information: np.ndarray) -> float:
        # Difficulties are identified only up to an additive constant, so the matrix is singular.
        step, _, rank, _ = np.linalg.lstsq(information, excess, rcond=1e-12)
        step -= step.mean()
        self.determined = rank >= len(step) - 1
        step_size = float(np.abs(step).max())
        updated_difficulty = self.difficulty[self.active] + step / max(step_size, 1.0)
        self.difficulty[self.active] = updated_difficulty - updated_difficulty.mean()
        return step_size

    def _sum_over_groups(self) -> np.ndarray:
        """Sum `kernels.compute_calibration_totals` for active items, collecting only the result."""
        slot_to_item = self._item_of_slot
        active = self.active
        always_correct = self._always_right
        difficulty = self.difficulty[active]
        shape = (len(difficulty) + 3, len(difficulty))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape)
            for batch in batches:
                answered = kernels.build_answered_mask(
                    batch["first_slot"], batch["pattern"], slot_to_item
                )
                raw_scores = batch["hits"].to_numpy() - answered[:, always_correct].sum(
                    axis=1
                )
                student_counts = batch["students"].to_numpy().astype(float)
                totals += kernels.compute_calibration_totals(
                    answered[:, active], raw_scores, student_counts, difficulty
                )
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "value": totals.ravel()}
            )

        partial_sums_df = self._groups.mapInArrow(
            compute_partial_sums, "cell bigint, value double"
        )
        cell_totals = (
            partial_sums_df.groupBy("cell").agg(F.expr("sum(value) AS value")).toArrow()
        )
        return cell_totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def calibrate(
    sheets: DataFrame, layout: ExamLayout, counts: ItemCounts | None = None
) -> Calibration:
    """Estimate zero-centred difficulties for the items with both correct and incorrect responses.

    Pass precomputed `item_counts` as `counts` to avoid a scan.
    """
    if not layout.slots:
        return Calibration([], determined=True)
    scans = [_count_score_groups] if counts else [_count_score_groups, item_counts]
    scan_results = run_concurrently(
        sheets.sparkSession, lambda scan: scan(sheets, layout), scans
    )
    state = _EstimationState(
        scan_results[_count_score_groups], layout, counts or scan_results[item_counts]
    )
    converged = any(
        state.improve() < _CONVERGENCE_TOLERANCE for _ in range(_NEWTON_STEPS)
    )
    if not (determined := bool(converged and state.determined)):
        log.warning(
            "The responses fix no single finite set of difficulties; these are arbitrary."
        )

    active = state.active
    columns = (state.responses, state.hits, state.difficulty[active])
    items = [
        CalibratedItem(int(item), int(responses), int(correct), float(difficulty))
        for item, responses, correct, difficulty in zip(
            np.array(layout.items)[active], *columns
        )
    ]
    return Calibration(items, determined)
