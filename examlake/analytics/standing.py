"""Student percentile ranks at course, state and national level."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examlake.analytics.links import with_scores
from examlake.operators.joins import join_dimension, join_dimension_chain
from examlake.operators.ordering import percentile_ranks
from examlake.schema import AREA_HITS
from examlake.session import materialize
from examlake.sources.tables import Tables

MEASURES = ("nt_ger", *AREA_HITS)


def _compute_percentile_ranks(model: Tables, measure_values: DataFrame) -> DataFrame:
    """Return the `frequency`, state and three percentiles per course, measure and distinct value.

    Each level is aggregated from the previous one, so only the first scans the student rows.
    """
    by_course = percentile_ranks(
        measure_values, "valor", "course_percentile", ["co_curso", "medida"]
    )
    location_dims = {
        "co_curso": model["curso"].select("co_curso", "co_municipio"),
        "co_municipio": model["municipio"].select("co_municipio", "co_uf"),
    }
    percentiles = materialize(
        join_dimension_chain(by_course, location_dims, "left", spread_by="valor"),
        "standings",
    )
    by_state = percentile_ranks(
        percentiles,
        "valor",
        "state_percentile",
        ["co_uf", "medida"],
        weight="frequency",
    )
    national = percentile_ranks(
        by_state, "valor", "national_percentile", ["medida"], weight="frequency"
    )
    for level_df, join_keys in (
        (by_state, ["co_uf", "medida", "valor"]),
        (national, ["medida", "valor"]),
    ):
        ranks = level_df.drop("frequency")
        percentiles = join_dimension(
            percentiles, ranks, join_keys, "left", spread_by="co_curso"
        )
    return percentiles


def student_percentiles(model: Tables) -> DataFrame:
    """Return course, state and national percentile ranks per student and non-null measure.

    A rank counts all lower values plus half of the equal ones, so ties share a rank and each group
    averages 50. Values are used as stored, even if out of range. A student with an unknown course
    or location has a null state and state rank, but is still ranked in the course and nationally.

    Only distinct values are ranked. No group is sorted in a single task, and hot keys (values
    shared by many students of one course) are salted when the ranks are joined back to students.
    """
    cast_exprs = (f"double({name}) AS {name}" for name in MEASURES)
    student_scores = with_scores(model, model["estudante"])
    measure_values = (
        materialize(
            student_scores.selectExpr("co_estudante", "co_curso", *cast_exprs),
            "measures",
        )
        .unpivot(["co_estudante", "co_curso"], list(MEASURES), "medida", "valor")
        .where("valor IS NOT NULL")
    )
    ranked = join_dimension(
        measure_values,
        _compute_percentile_ranks(model, measure_values),
        ["co_curso", "medida", "valor"],
        spread_by="co_estudante",
        counted_in="frequency",
        may_broadcast=False,
    )
    percentile_cols = (
        f"{level}_percentile" for level in ("course", "state", "national")
    )
    return ranked.select(
        "co_estudante", "medida", "co_curso", "co_uf", "valor", *percentile_cols
    )
