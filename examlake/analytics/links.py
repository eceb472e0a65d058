"""Join paths from students to their scores, institution and location.

Joins are inner unless stated otherwise, so students with an unmatched foreign key are dropped. A
single course can account for a large share of all students, so joins on the course key are either
skew-safe or pre-aggregated per course.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.joins import join_one_to_one, join_dimension_chain
from examlake.schema import MODEL
from examlake.session import Stage
from examlake.sources.tables import LazyTables, Tables

INSTITUTION_JOIN_PATH = ("curso", "ies")
MUNICIPALITY_JOIN_PATH = ("curso", "municipio")
STATE_JOIN_PATH = ("curso", "municipio", "uf")

_SCORED_STUDENTS_TABLE = "scored_students"


def _alias_name_column(model: Tables, table: str) -> DataFrame:
    """Return a table with its `nome` column, if any, renamed after it: `municipio` or `uf`."""
    df = model[table]
    return df.withColumnRenamed("nome", table) if "nome" in MODEL[table].types else df


def _tables_by_join_key(model: Tables, tables: Sequence[str]) -> dict[str, DataFrame]:
    return {MODEL[table].key[0]: _alias_name_column(model, table) for table in tables}


def join_dimensions(
    model: Tables, base_table: str, tables: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `base_table` to the dimension `tables` by following foreign keys."""
    primary_key = MODEL[base_table].key[0]
    return join_dimension_chain(
        _alias_name_column(model, base_table),
        _tables_by_join_key(model, tables),
        how,
        spread_by=primary_key,
    )


def with_scores(model: Tables, students: DataFrame, how: str = "inner") -> DataFrame:
    """Join `students` to their scores."""
    return join_one_to_one(students, model["notas"], "co_nota", how)


def stage_scored_students(model: Tables, stage: Stage) -> Tables:
    """Add a shared staging table for jobs with several analyses of `nt_ger` and `proficiencia`.

    The two large tables are joined and staged on first access, and the narrow result is reused.
    """

    def load_table(name: str) -> DataFrame:
        if name != _SCORED_STUDENTS_TABLE:
            return model[name]
        columns = ("co_estudante", "co_curso", "nt_ger", "proficiencia")
        return stage(scored_students(model).select(*columns), "scored-students")

    return LazyTables.of([*model, _SCORED_STUDENTS_TABLE], load_table)


def scored_students(model: Tables) -> DataFrame:
    """Return all students with their scores, using the staging table if available."""
    return (
        model[_SCORED_STUDENTS_TABLE]
        if _SCORED_STUDENTS_TABLE in model
        else with_scores(model, model["estudante"])
    )


def scores_with_location(model: Tables) -> DataFrame:
    """Return students with their scores and course location."""
    if _SCORED_STUDENTS_TABLE in model:
        return join_dimension_chain(
            model[_SCORED_STUDENTS_TABLE],
            _tables_by_join_key(model, STATE_JOIN_PATH),
            spread_by="co_estudante",
        )
    return with_scores(model, join_dimensions(model, "estudante", STATE_JOIN_PATH))


def totals_per_course(
    model: Tables, students: DataFrame, tables: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate `students` per course into a count and the SQL `agg_exprs`, then join `tables`."""
    totals = students.groupBy("co_curso").agg(
        *map(F.expr, ("count(*) AS students", *agg_exprs))
    )
    return join_dimension_chain(
        totals, _tables_by_join_key(model, tables), spread_by=None
    )


def score_totals_with_location(model: Tables, *agg_exprs: str) -> DataFrame:
    """Apply `totals_per_course` to students with scores, for courses with a known location."""
    return totals_per_course(model, scored_students(model), STATE_JOIN_PATH, *agg_exprs)
