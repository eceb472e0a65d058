"""Recalibrate an exam from the main sitting and resit responses, and rescore every student."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.ingest.parsing import add_record_id, parse_items_with_ids, parse_results
from examlake.operators.summaries import prepend_literal_columns, create_inline_table
from examlake.psychometrics.calibration import ItemCounts, calibrate, item_counts
from examlake.psychometrics.layout import ExamLayout, prepare_answer_sheets
from examlake.psychometrics.rasch import estimate_abilities, item_diagnostics
from examlake.schema import RAW_ITEMS, RAW_RESIT, RAW_RESULTS
from examlake.sources.tables import Tables

log = logging.getLogger(__name__)

# Conventional extreme score adjustment: added to zero scores and subtracted from perfect scores.
EXTREME_MARGIN = 0.3


class UnstableCalibrationError(ValueError):
    """The responses fix no single finite set of difficulties, or no question fits."""


@dataclass(frozen=True)
class FitThresholds:
    """Thresholds for dropping items whose infit or outfit is too high (noisy) or too low (overfit).

    Two more checks are disabled by default. `min_correlation` drops items that are uncorrelated
    with the rest of the exam. `min_coverage` is the minimum response count as a fraction of the
    most answered item's, since a withdrawn item still gets a few responses from misaligned vectors.
    """

    min_fit: float = 0.7
    max_fit: float = 1.3
    min_correlation: float = -1.0
    min_coverage: float = 0.0

    def objection(
        self, infit: float, outfit: float, correlation: float | None
    ) -> str | None:
        """Return the name of the first failed check, or None if all pass."""
        if not self.min_fit <= infit <= self.max_fit:
            return "infit"
        if not self.min_fit <= outfit <= self.max_fit:
            return "outfit"
        if correlation is not None and max(correlation, -1) < self.min_correlation:
            return "correlation"
        return None


class RecalibrationResult(NamedTuple):
    """The output `tables`; `stable` if every iteration had a unique solution and an item remains."""

    tables: Tables
    stable: bool


class _ItemEvaluation(NamedTuple):
    co_item: int
    outfit: float | None
    infit: float | None
    cor_bisserial: float | None
    parametro_b: float | None
    responses: int
    iteration: int
    objection: str | None


_ITEM_EVALUATION_DDL = (
    "co_item bigint, outfit double, infit double, cor_bisserial double, parametro_b double, "
    "responses bigint, iteration bigint, objection string"
)


def _find_low_coverage_items(
    counts: ItemCounts, thresholds: FitThresholds
) -> list[_ItemEvaluation]:
    min_responses = thresholds.min_coverage * max(
        (responses for responses, _ in counts.values()), default=0
    )
    return [
        _ItemEvaluation(
            item, None, None, None, None, responses, iteration=0, objection="coverage"
        )
        for item, (responses, _) in counts.items()
        if 0 < responses < min_responses
    ]


def _evaluate_items(
    sheets: DataFrame, layout: ExamLayout, thresholds: FitThresholds, iteration: int
) -> list[_ItemEvaluation]:
    """Evaluate each item of a calibrated layout against the thresholds in a single scan."""
    difficulties = dict(zip(layout.items, layout.difficulties.tolist()))
    return [
        _ItemEvaluation(
            row.co_item,
            row.outfit,
            row.infit,
            row.point_biserial,
            difficulties[row.co_item],
            row.responses,
            iteration,
            thresholds.objection(row.infit, row.outfit, row.point_biserial),
        )
        for row in item_diagnostics(sheets, layout).collect()
    ]


def _union_sittings(results_raw: DataFrame, resit_raw: DataFrame | None) -> DataFrame:
    """Union the records of both sittings, tagging each with its source table name in `tabela`."""
    main_sitting = prepend_literal_columns(results_raw, tabela=RAW_RESULTS.name)
    if resit_raw is None:
        return main_sitting
    resit = prepend_literal_columns(
        resit_raw.select(RAW_RESIT.order, *RAW_RESIT.fields), tabela=RAW_RESIT.name
    )
    return main_sitting.unionByName(resit, allowMissingColumns=True)


def recalibrate(
    results_raw: DataFrame,
    items_raw: DataFrame,
    thresholds: FitThresholds = FitThresholds(),
    resit_raw: DataFrame | None = None,
    all_items: bool = False,
) -> RecalibrationResult:
    """Iteratively drop misfitting items and recalibrate until all remaining items fit.

    Starts from the items that the publisher retained, or from every item if `all_items` is set, and
    ignores their published parameters. The item set only shrinks, so the loop terminates.

    `item_prova` lists every item with its new parameters or, if dropped, the reason (`objection`)
    and the statistics from the `iteration` that dropped it. `student_scores` lists every record of
    either sitting with its new `proficiencia` and `nt_ger`, the expected percent correct over the
    retained items at that ability. Only records from the main sitting have a `co_nota`.
    """
    sheets = prepare_answer_sheets(_union_sittings(results_raw, resit_raw))
    layout = ExamLayout.read(items_raw)
    layout = layout if all_items else layout.kept()
    counts = item_counts(sheets, layout)
    dropped, is_stable = _find_low_coverage_items(counts, thresholds), True
    low_coverage_ids = {evaluation.co_item for evaluation in dropped}
    layout = layout.where(lambda slot: slot.co_item not in low_coverage_ids)
    for iteration in count(1):
        items, has_unique_solution = calibrate(sheets, layout, counts)
        layout = layout.with_difficulties(
            {item.co_item: item.difficulty for item in items}
        )
        evaluations, is_stable = (
            _evaluate_items(sheets, layout, thresholds, iteration),
            is_stable and has_unique_solution,
        )
        retained = [
            evaluation for evaluation in evaluations if evaluation.objection is None
        ]
        dropped += [
            evaluation for evaluation in evaluations if evaluation.objection is not None
        ]
        layout = layout.with_difficulties(
            {item.co_item: item.parametro_b for item in retained}
        )
        log.info(
            "Iteration %d kept %d of %d questions.",
            iteration,
            len(retained),
            len(evaluations),
        )
        if len(retained) == len(evaluations):
            break

    tables = {
        "item_prova": _build_item_table(items_raw, retained + dropped, all_items),
        "student_scores": _build_score_table(
            _union_sittings(add_record_id(results_raw), resit_raw), layout
        ),
    }
    return RecalibrationResult(tables, is_stable and bool(retained))


def _build_item_table(
    items_raw: DataFrame, evaluations: list[_ItemEvaluation], all_items: bool
) -> DataFrame:
    evaluations_df = create_inline_table(
        items_raw.sparkSession, evaluations, _ITEM_EVALUATION_DDL
    )
    skip_reason_expr = (
        f"IF({all_items} OR item_mantido = 1, 'not estimable', 'not kept')"
    )
    return (
        parse_items_with_ids(items_raw)
        .selectExpr("co_item", "file_pos", f"{skip_reason_expr} AS unjudged")
        .join(evaluations_df, "co_item", "left")
        .selectExpr(
            "* EXCEPT (unjudged, responses, iteration, objection)",
            "bigint(iteration IS NOT NULL AND objection IS NULL) AS item_mantido",
            "coalesce(responses, 0L) AS responses",
            "iteration",
            "IF(iteration IS NULL, unjudged, objection) AS objection",
        )
    )


def _build_score_table(records: DataFrame, layout: ExamLayout) -> DataFrame:
    return estimate_abilities(
        parse_results(records), layout, EXTREME_MARGIN
    ).selectExpr(
        "tabela",
        "record_id AS co_nota",
        "file_pos",
        "co_caderno",
        "responses",
        "hits",
        "theta AS proficiencia",
        "standard_error",
        "expected_percent AS nt_ger",
        "proficiencia AS published_proficiencia",
        "nt_ger AS published_nt_ger",
    )


def combine_estimates(tables: Tables) -> DataFrame:
    """Union item difficulty and fit with student scores, one row per record of the release."""
    columns_by_alias = {"estimate": "parametro_b", "infit": "infit", "outfit": "outfit"}
    items = prepend_literal_columns(
        tables["item_prova"], tabela=RAW_ITEMS.name
    ).selectExpr(
        "tabela",
        "file_pos",
        "IF(item_mantido = 0, iteration, NULL) AS dropped_round",
        *(
            f"IF(item_mantido = 1, {column}, NULL) AS {alias}"
            for alias, column in columns_by_alias.items()
        ),
    )
    students = tables["student_scores"].select(
        "tabela",
        "file_pos",
        F.col("proficiencia").alias("estimate"),
        "responses",
        "hits",
        "nt_ger",
    )
    return items.unionByName(students, allowMissingColumns=True)
