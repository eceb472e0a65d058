"""Ability estimation and item fit under the Rasch model.

The model needs only the items each student answered (the *pattern*) and their raw score. Spark
reduces the answer vectors to these sufficient statistics; only root finding runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.vectors import to_char_array, count_occurrences
from examlake.psychometrics import kernels
from examlake.psychometrics.classical import point_biserial
from examlake.psychometrics.layout import ExamLayout

# Published abilities and difficulties that exceed this in absolute value are data errors.
MAX_PLAUSIBLE_LOGITS = 10.0


def with_response_patterns(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Align the correctness vector and add `hits` (raw score) and `pattern` (`1` per scored slot)."""
    pattern = F.expr("replace(regexp_replace(answers, '[^01]', '-'), '0', '1')")
    aligned = layout.align(sheets, "ds_vt_ace_obj")
    return aligned.withColumns(
        {"pattern": pattern, "hits": count_occurrences("answers", "1")}
    )


def estimate_abilities(
    sheets: DataFrame, layout: ExamLayout, extreme_margin: float = 0.0
) -> DataFrame:
    """Add each record's scored `responses`, its `hits` and the maximum likelihood ability `theta`.

    Also adds the `standard_error` of `theta` and `expected_percent`, the expected percent correct
    over all items in the layout at that ability, which makes booklets comparable.

    Zero and perfect scores have no finite ability, so their estimates are null unless
    `extreme_margin` adjusts them by that fraction of a point. The job needs no shuffle, and each
    batch solves only its distinct combinations of pattern and raw score.
    """
    item_of_slot = layout.item_of_slot
    difficulty = layout.difficulties
    field_names = ["theta", "standard_error", "expected_percent"]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def estimate(
        first_slot: pa.Array, pattern: pa.Array, raw_scores: pa.Array
    ) -> pa.Array:
        unique_idx, inverse_idx = kernels.find_unique_rows(
            first_slot, pattern, raw_scores
        )
        first_slot, pattern, raw_scores = (
            column.take(unique_idx) for column in (first_slot, pattern, raw_scores)
        )
        answered = kernels.build_answered_mask(first_slot, pattern, item_of_slot)
        estimates = kernels.compute_ability_estimates(
            answered, raw_scores.to_numpy(), difficulty, extreme_margin
        )
        fields = [
            pa.array(values, mask=np.isnan(values))
            for values in estimates[:, inverse_idx]
        ]
        return pa.StructArray.from_arrays(fields, field_names)

    return (
        with_response_patterns(sheets, layout)
        .withColumn("responses", F.expr("bigint(octet_length(replace(pattern, '-')))"))
        .withColumn("_estimate", estimate("first_slot", "pattern", "hits"))
        .selectExpr("* EXCEPT (_estimate, answers, first_slot, pattern)", "_estimate.*")
    )


def item_fit(sheets: DataFrame, layout: ExamLayout, ability_col: str) -> DataFrame:
    """Compute each item's `outfit` and `infit` from the abilities in `ability_col`, skipping nulls.

    Both are mean squared residuals that are near 1 for an item that fits the model. Given the
    `odds` of a correct response, the squared standardised residual is `1 / odds` or `odds`, which
    avoids both an exponential per response and precision loss from subtraction.
    """
    easiness_sql = ", ".join(f"exp(-({slot.parametro_b!r}D))" for slot in layout.slots)
    responses = (
        layout.align(sheets, "ds_vt_ace_obj")
        .withColumn("strength", F.exp(ability_col))
        .select("*", F.posexplode(to_char_array("answers")).alias("place", "symbol"))
        .selectExpr(
            "first_slot + place AS slot",
            "symbol",
            f"strength * get(array({easiness_sql}), first_slot + place) AS odds",
        )
        .selectExpr(
            "slot",
            "CASE symbol WHEN '1' THEN 1 / odds WHEN '0' THEN odds END AS surprise",
            "IF(symbol IN ('0', '1'), odds / ((1 + odds) * (1 + odds)), NULL) AS variance",
        )
    )
    per_slot = responses.groupBy("slot").agg(
        F.expr("count(surprise) AS scored"),
        F.expr("sum(surprise) AS surprises"),
        F.expr("sum(surprise * variance) AS residuals"),
        F.expr("sum(variance) AS variances"),
    )
    return (
        layout.label(per_slot.where("scored > 0"))
        .groupBy("co_item")
        .agg(
            F.expr("sum(scored) AS responses"),
            F.expr("sum(surprises) / sum(scored) AS outfit"),
            F.expr("sum(residuals) / sum(variances) AS infit"),
        )
    )


def item_diagnostics(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Compute `item_fit` statistics and `point_biserial`, estimating abilities from the layout.

    Runs in a single pass without exploding responses into rows: each batch solves its distinct
    combinations of pattern and raw score and emits partial sums per item.
    """
    items = layout.items
    item_of_slot = layout.item_of_slot
    difficulty = layout.difficulties
    count_cols = (
        "measured",
        "responses",
        "hits",
        "totals",
        "squares",
        "totals_of_hits",
    )
    column_types = dict.fromkeys(count_cols, "bigint") | dict.fromkeys(
        ("surprises", "residuals", "variances"), "double"
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_slot, pattern, correct, raw_scores in (
            batch.columns for batch in batches
        ):
            unique_idx, inverse_idx = kernels.find_unique_rows(
                first_slot, pattern, raw_scores
            )
            deduped_columns = (
                column.take(unique_idx) for column in (first_slot, pattern)
            )
            answered = kernels.build_answered_mask(*deduped_columns, item_of_slot)
            deduped_scores = raw_scores.to_numpy()[unique_idx]
            ability, *_ = kernels.compute_ability_estimates(
                answered, deduped_scores, difficulty, extreme_margin=0
            )
            odds = np.exp(ability[:, None] - difficulty)
            correct_mask = kernels.build_answered_mask(
                first_slot, correct, item_of_slot
            )
            totals = kernels.compute_fit_totals(
                answered[inverse_idx], correct_mask, odds[inverse_idx]
            )
            yield pa.record_batch({"co_item": items, **totals})

    # Answers may contain any character, but the kernels require ASCII.
    correct_expr = "regexp_replace(answers, '[^01]', '-') AS correct"
    return (
        with_response_patterns(sheets.where(F.lit(bool(items))), layout)
        .selectExpr("first_slot", "pattern", correct_expr, "hits")
        .mapInArrow(
            compute_partial_sums,
            ", ".join(["co_item bigint", *map(" ".join, column_types.items())]),
        )
        .groupBy("co_item")
        .agg(*(F.sum(name).alias(name) for name in column_types))
        .where("measured > 0")
        .selectExpr(
            "co_item",
            "measured AS responses",
            "surprises / measured AS outfit",
            "residuals / variances AS infit",
            f"{point_biserial()} AS point_biserial",
        )
    )
