"""Detect differential item functioning (DIF) between two groups of students matched on ability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.vectors import to_char_array, count_occurrences
from examlake.operators.joins import join_dimension
from examlake.psychometrics.layout import ExamLayout

# Converts a log odds ratio to the ETS delta scale, on which 1.5 is a large effect.
_DELTA_SCALE = -2.35


def item_bias(
    sheets: DataFrame, layout: ExamLayout, course_groups: DataFrame
) -> DataFrame:
    """Compute Mantel-Haenszel DIF statistics per item for the focal and reference groups.

    `course_groups` maps each `co_curso` to a `focal` flag; unlisted courses are excluded. Students
    are stratified by total score, so a difference in overall ability is not treated as bias.
    `odds_ratio` is above 1, and `delta` below 0, when the focal group performs worse.
    """
    labelled_df = join_dimension(
        sheets, course_groups, "co_curso", spread_by="file_pos"
    )
    slot_counts_df = (
        layout.align(labelled_df, "ds_vt_ace_obj")
        .withColumn("total", count_occurrences("answers", "1"))
        .select("*", F.posexplode(to_char_array("answers")).alias("place", "symbol"))
        .where("symbol IN ('0', '1')")
        .selectExpr(
            "first_slot + place AS slot", "total", "focal", "symbol = '1' AS hit"
        )
        .groupBy("slot", "total", "focal", "hit")
        .agg(F.expr("count(*) AS students"))
    )
    cell_conditions = {
        "focal_hits": "focal AND hit",
        "focal_misses": "focal AND NOT hit",
        "other_hits": "NOT focal AND hit",
        "other_misses": "NOT focal AND NOT hit",
        "size": "true",
    }
    strata_df = (
        layout.label(slot_counts_df)
        .groupBy("co_item", "total")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, students, 0)) AS {name}")
                for name, condition in cell_conditions.items()
            )
        )
    )
    odds_ratio_expr = """try_divide(
        sum(other_hits / size * focal_misses), sum(other_misses / size * focal_hits))"""
    return strata_df.groupBy("co_item").agg(
        F.expr("sum(focal_hits + focal_misses) AS focal_responses"),
        F.expr("sum(other_hits + other_misses) AS other_responses"),
        F.expr(f"{odds_ratio_expr} AS odds_ratio"),
        F.expr(f"{_DELTA_SCALE}D * ln({odds_ratio_expr}) AS delta"),
    )
