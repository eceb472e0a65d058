"""Row-level listings. Every sort uses a unique key as its tiebreaker, so pagination is stable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.analytics import links
from examlake.operators.ordering import sort_and_number
from examlake.sources.tables import Tables

AGE_LIMIT = 25
ON_SITE = "Presencial"
MIN_SEATS = 80
HIGH_SCORE = 70.0
EASY_DIFFICULTY_THRESHOLD = 0.0
HIGH_PROFICIENCY = 1.5
REGION = "Sudeste"


def students_older_than(model: Tables, age: int = AGE_LIMIT) -> DataFrame:
    """Return students strictly older than `age`."""
    return (
        model["estudante"]
        .where(F.col("nu_idade") > age)
        .select("co_estudante", "nu_idade")
    )


def courses_with_seats(
    model: Tables, modality: str = ON_SITE, min_seats: int = MIN_SEATS
) -> DataFrame:
    """Return courses exactly matching `modality` with at least `min_seats` seats, largest first."""
    return (
        model["curso"]
        .where((F.col("modalidade") == modality) & (F.col("qtd_vagas") >= min_seats))
        .select("co_curso", "qtd_vagas")
        .orderBy(F.desc("qtd_vagas"), "co_curso")
    )


def courses_of_institution(
    model: Tables, institution: int, modality: str = ON_SITE
) -> DataFrame:
    """Return an institution's courses that exactly match `modality`."""
    condition = (F.col("co_ies") == institution) & (F.col("modalidade") == modality)
    return model["curso"].where(condition).select("co_curso")


def high_scores(model: Tables, cutoff: float = HIGH_SCORE) -> DataFrame:
    """Return overall scores at or above `cutoff`, highest first."""
    return (
        model["notas"]
        .where(F.col("nt_ger") >= cutoff)
        .select("co_nota", "nt_ger")
        .orderBy(F.desc("nt_ger"), "co_nota")
    )


def easy_items(
    model: Tables, bound: float = EASY_DIFFICULTY_THRESHOLD, kept_only: bool = True
) -> DataFrame:
    """Return exam items with a difficulty strictly below `bound`, easiest first."""
    items = (
        model["item_prova"].where("item_mantido = 1")
        if kept_only
        else model["item_prova"]
    )
    return (
        items.where(F.col("parametro_b") < bound)
        .select("co_item", "parametro_b", "item_mantido")
        .orderBy("parametro_b", "co_item")
    )


def students_above_proficiency(
    model: Tables, cutoff: float = HIGH_PROFICIENCY
) -> DataFrame:
    """Return students whose proficiency exceeds `cutoff` on the stored scale, highest first."""
    return (
        links.scored_students(model)
        .where(F.col("proficiencia") > cutoff)
        .select("co_estudante", "proficiencia")
        .orderBy(F.desc("proficiencia"), "co_estudante")
    )


def municipalities_in_region(model: Tables, region: str = REGION) -> DataFrame:
    """Return a region's municipalities with their state, without deduplicating by name."""
    locations = links.join_dimensions(model, "municipio", ["uf"])
    return locations.where(F.col("regiao") == region).select(
        "municipio", "uf", "regiao"
    )


def course_municipalities(model: Tables) -> DataFrame:
    """Return each course with its municipality name, sorted by that name in code point order."""
    return (
        links.join_dimensions(model, "curso", ["municipio"])
        .select("co_curso", "municipio")
        .orderBy("municipio", "co_curso")
    )


def courses_by_development_index(model: Tables) -> DataFrame:
    """Return each course with its municipality's development index, highest first, nulls last."""
    return (
        links.join_dimensions(model, "curso", ["municipio"])
        .select("co_curso", "municipio", "idh")
        .orderBy(F.desc_nulls_last("idh"), "co_curso")
    )


def student_modality_category(model: Tables) -> DataFrame:
    """Return each student with their course modality and institution category."""
    students = links.join_dimensions(model, "estudante", links.INSTITUTION_JOIN_PATH)
    return students.select("co_estudante", "modalidade", "co_categad")


def student_institution(model: Tables) -> DataFrame:
    """Return each student with their institution's category and academic organisation."""
    students = links.join_dimensions(model, "estudante", links.INSTITUTION_JOIN_PATH)
    return students.select("co_estudante", "co_categad", "co_orgacad")


def student_score_region(model: Tables) -> DataFrame:
    """Return each student with their region and overall score, which is null if absent."""
    return links.scores_with_location(model).select("co_estudante", "regiao", "nt_ger")


def sorted_score_listing(model: Tables) -> DataFrame:
    """Sort all students by region, then by descending score, with row numbers for pagination."""
    sort_keys = [F.asc("regiao"), F.desc_nulls_last("nt_ger"), F.asc("co_estudante")]
    scores = student_score_region(model).select("regiao", "nt_ger", "co_estudante")
    return sort_and_number(scores, sort_keys, "linha")


def booklet_items(model: Tables) -> DataFrame:
    """Return each booklet's items with their difficulty, ordered by position."""
    return (
        model["composicao"]
        .join(model["caderno"].select("co_caderno"), "co_caderno", "left_semi")
        .join(model["item_prova"], "co_item")
        .select("co_caderno", "co_item", "posicao", "parametro_b")
        .orderBy("co_caderno", "posicao", "co_item")
    )
