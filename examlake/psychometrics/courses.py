"""Report student performance by course and item from the stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.joins import join_dimension, join_dimension_chain
from examlake.session import materialize
from examlake.sources.tables import Tables


def _collect_items_by_correctness(model: Tables) -> DataFrame:
    """Collect each vector's retained items into correct (`right`) and incorrect (`wrong`) arrays.

    Items are deduplicated within each task, and array size is bounded by the exam length. The
    responses are therefore shuffled once, on the key used to join them to their students.
    """
    retained_items_df = (
        model["item_prova"].where("item_mantido = 1").select("co_item").distinct()
    )
    scored_df = model["resposta"].where("co_vetor IS NOT NULL AND acerto IN (0, 1)")
    return (
        join_dimension(scored_df, retained_items_df, "co_item", spread_by="co_vetor")
        .groupBy("co_vetor")
        .agg(
            F.expr("collect_set(co_item) FILTER (WHERE acerto = 1) AS right"),
            F.expr("collect_set(co_item) FILTER (WHERE acerto = 0) AS wrong"),
        )
    )


def course_item_report(model: Tables) -> DataFrame:
    """Return the proportion correct per course and retained item, with regional and national rates.

    Duplicate rows for a vector and item count as one response if they agree and are dropped if
    they conflict. A response counts once per student referencing its vector. A course with no
    matching region has a null region and regional rate, but counts towards the national rate.
    """
    student_counts_df = (
        model["estudante"]
        .groupBy("co_vetor", "co_curso")
        .agg(F.expr("count(*) AS students"))
    )
    consistent_items_expr = (
        "concat(array_except(right, wrong), array_except(wrong, right))"
    )
    course_counts_df = (
        join_dimension(
            student_counts_df,
            _collect_items_by_correctness(model),
            "co_vetor",
            spread_by="co_curso",
        )
        .selectExpr("*", f"explode({consistent_items_expr}) AS co_item")
        .groupBy("co_curso", "co_item")
        .agg(
            F.expr("sum(students) AS responses"),
            F.expr("sum(IF(array_contains(right, co_item), students, 0)) AS hits"),
        )
    )
    region_lookups = {
        "co_curso": model["curso"].select("co_curso", "co_municipio"),
        "co_municipio": model["municipio"].select("co_municipio", "co_uf"),
        "co_uf": model["uf"].select("co_uf", "regiao"),
    }
    course_items_df = materialize(
        join_dimension_chain(course_counts_df, region_lookups, "left", spread_by=None),
        "course-items",
    )

    # One row per region and item. The struct makes the join null-safe for courses with no region.
    join_key = F.struct("regiao", "co_item").alias("area")
    item_window = "OVER (PARTITION BY area.co_item)"
    rates_df = (
        course_items_df.groupBy(join_key)
        .agg(F.expr("sum(responses) AS responses"), F.expr("sum(hits) AS hits"))
        .selectExpr(
            "area",
            "IF(area.regiao IS NULL, NULL, hits / responses) AS region_rate",
            f"sum(hits) {item_window} / sum(responses) {item_window} AS national_rate",
        )
    )
    return join_dimension(
        course_items_df.select("*", join_key),
        materialize(rates_df, "item-rates"),
        "area",
        spread_by="co_curso",
    ).selectExpr(
        "co_curso",
        "co_item",
        "regiao",
        "responses",
        "hits / responses AS hit_rate",
        "region_rate",
        "national_rate",
    )
