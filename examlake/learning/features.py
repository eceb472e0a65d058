"""Student features that are available before the exam."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examlake.analytics import links
from examlake.sources.tables import Tables

# Age, municipal Human Development Index (HDI), course size, distance learning and public ownership.
FEATURES = {
    "nu_idade": "nu_idade",
    "idh": "idh",
    "qtd_vagas": "qtd_vagas",
    "ead": "modalidade <=> 'EAD'",
    "publica": "co_categad <=> 1",
}


def student_features(tables: Tables, how: str) -> DataFrame:
    """Return `co_estudante`, `nt_ger` and the features as doubles, via `inner` or `left` joins."""
    students = links.join_dimensions(
        tables, "estudante", ["curso", "ies", "municipio"], how
    )
    features = (
        f"double({expression}) AS {name}" for name, expression in FEATURES.items()
    )
    return links.with_scores(tables, students, how).selectExpr(
        "co_estudante", "nt_ger", *features
    )
