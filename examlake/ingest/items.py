"""Build the exam item, booklet composition and student response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.vectors import to_char_array, parse_correctness, is_option
from examlake.operators.joins import join_dimension
from examlake.schema import COMPOSITION, ITEM

# Maps each booklet code to its position column in the item file.
POSITION_FIELDS = {1: "nu_item_prova_1", 2: "nu_item_prova_2"}


def build_items(items: DataFrame) -> DataFrame:
    """Build the `item_prova` table."""
    return ITEM.conform(items)


def unpivot_item_positions(items: DataFrame) -> DataFrame:
    """Unpivot to one row per item and booklet containing it, adding `co_caderno` and `posicao`."""
    stack_args = ", ".join(
        f"{booklet}L, {field}" for booklet, field in POSITION_FIELDS.items()
    )
    return items.selectExpr(
        "*", f"stack({len(POSITION_FIELDS)}, {stack_args}) AS (co_caderno, posicao)"
    ).where("posicao IS NOT NULL")


def keep_used_booklets(positions: DataFrame, booklets: DataFrame) -> DataFrame:
    """Filter positions to booklets used by at least one student."""
    return positions.join(booklets.select("co_caderno"), "co_caderno", "left_semi")


def build_booklet_composition(items: DataFrame, booklets: DataFrame) -> DataFrame:
    """Build the `composicao` table. Positions are kept as published, even if invalid."""
    return COMPOSITION.conform(
        keep_used_booklets(unpivot_item_positions(items), booklets)
    )


def resolve_positions(positions: DataFrame) -> DataFrame:
    """Drop positions below 1 and keep the highest `co_item` for each booklet position."""
    max_item_id = F.max("co_item").over(Window.partitionBy("co_caderno", "posicao"))
    valid_positions = positions.where("posicao >= 1").withColumn("_latest", max_item_id)
    return valid_positions.where("co_item = _latest").drop("_latest")


def explode_responses(vectors: DataFrame, positions: DataFrame) -> DataFrame:
    """Build the `resposta` table: one row per answer vector and item within the vector's length.

    `vectors` has `co_vetor`, `co_caderno` and the choice and correctness strings; `positions` has
    the `composicao` columns. Rows are exploded after the last join, so responses are never
    shuffled.
    """
    questions = (
        resolve_positions(positions)
        .groupBy("co_caderno")
        .agg(
            F.array_sort(F.collect_list(F.struct("co_item", "posicao"))).alias(
                "questions"
            )
        )
    )
    answer_arrays = join_dimension(
        vectors, questions, "co_caderno", spread_by="co_vetor"
    ).select(
        "co_vetor",
        "questions",
        to_char_array("ds_vt_esc_obj").alias("marks"),
        to_char_array("ds_vt_ace_obj").alias("grades"),
    )
    selected_option = F.expr("get(marks, int(posicao - 1))")
    return (
        answer_arrays.selectExpr("co_vetor", "marks", "grades", "inline(questions)")
        .where("posicao <= greatest(array_size(marks), array_size(grades))")
        .select(
            "co_vetor",
            "co_item",
            selected_option.alias("alternativa_marcada"),
            parse_correctness(F.expr("get(grades, int(posicao - 1))")).alias("acerto"),
            F.when(is_option(selected_option), "OK")
            .otherwise("INVALID")
            .alias("status"),
        )
    )
