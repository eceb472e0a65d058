"""Convert between the normalised model and the flat table with one row per student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.dedupe import first_per_key
from examlake.operators.joins import (
    join_dimension,
    join_one_to_one,
    join_dimension_chain,
)
from examlake.schema import (
    ANSWER_VECTOR,
    BOOKLET,
    COURSE,
    FLAT,
    INSTITUTION,
    MUNICIPALITY,
    SCORE,
    STATE,
    STUDENT,
    Table,
)
from examlake.session import Stage, run_concurrently
from examlake.sources.tables import Tables

DIMENSIONS = (STATE, MUNICIPALITY, INSTITUTION, COURSE, BOOKLET)


def flat_columns(table: Table) -> list[str]:
    """Return a dimension's column names in the flat table, prefixing `nome` with the table name."""
    return [f"{table.name}_nome" if name == "nome" else name for name in table.columns]


def normalize_flat_table(students: DataFrame) -> dict[str, DataFrame]:
    """Split flat rows with unique student ids into eight tables in third normal form.

    Conflicting dimension attributes are resolved by keeping the row with the lowest student id.
    The flat table has no item data, so the three item-level tables can't be recovered.
    """
    tables = {}
    for table in DIMENSIONS:
        key, *attributes = flat_columns(table)
        dimension = first_per_key(students, key, attributes, "co_estudante")
        tables[table.name] = dimension.toDF(*table.columns)
    with_keys = students.selectExpr(
        "*", "co_estudante AS co_nota", "co_estudante AS co_vetor"
    )
    for table in (SCORE, ANSWER_VECTOR, STUDENT):
        tables[table.name] = table.conform(with_keys)
    return tables


def _with_flat_names(model: Tables, table: Table) -> DataFrame:
    renames = zip(table.columns, flat_columns(table))
    return model[table.name].selectExpr(
        [f"{name} AS {flat_name}" for name, flat_name in renames]
    )


def attach_dimensions(students: DataFrame, model: Tables) -> DataFrame:
    """Left join students to the course dimension, its parent dimensions and booklets, if present.

    Unmatched foreign keys are preserved, with nulls for the dimension attributes.
    """
    course_dimensions = (COURSE, INSTITUTION, MUNICIPALITY, STATE)
    join_chain = {
        table.key[0]: _with_flat_names(model, table) for table in course_dimensions
    }
    joined = join_dimension_chain(
        students, join_chain, "left", spread_by="co_estudante"
    )
    if BOOKLET.name not in model:
        return joined
    return join_dimension(
        joined, model[BOOKLET.name], "co_caderno", "left", spread_by="co_estudante"
    )


def stage_dimensions(spark: SparkSession, model: Tables, stage: Stage) -> Tables:
    """Materialise dimensions derived from a large table so join planning uses their actual size."""
    names = [table.name for table in DIMENSIONS]
    return run_concurrently(spark, lambda name: stage(model[name], name), names)


def select_flat_columns(df: DataFrame) -> DataFrame:
    """Select whichever of the 36 flat columns are present in `df`, in schema order."""
    existing_columns = set(df.columns)
    return df.selectExpr([name for name in FLAT.columns if name in existing_columns])


def flatten(model: Tables) -> DataFrame:
    """Denormalise to one row per student, including orphans. Booklets and vectors are optional."""
    joined = attach_dimensions(model["estudante"], model)
    joined = join_one_to_one(joined, model[SCORE.name], "co_nota", "left")
    if ANSWER_VECTOR.name in model:
        joined = join_one_to_one(joined, model[ANSWER_VECTOR.name], "co_vetor", "left")
    return select_flat_columns(joined)
