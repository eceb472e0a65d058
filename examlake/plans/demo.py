"""Populate the model with synthetic data of any size, for experimenting without a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.draws import UniformSampler
from examlake.functions.geography import decode_region, decode_state
from examlake.ingest.items import explode_responses
from examlake.operators.joins import join_one_to_one
from examlake.schema import AREA_HITS, MODEL
from examlake.session import make_scratch_path
from examlake.sources.store import TableStore, open_tables
from examlake.sources.tables import LazyTables, Tables

# State code for each of the eleven municipalities: nine states covering all five regions.
_STATE_OF_MUNICIPALITY = (13, 23, 29, 31, 31, 33, 35, 35, 41, 43, 53)
_INSTITUTIONS = 5
_COURSES = 15
_COURSE_CODE_STEP = 100
_BOOKLETS = 2
_ROWS_PER_TASK = 2_000_000


def _generate_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate IDs 1 to `num_rows` in bounded-size partitions, using all cores for large ranges."""
    min_partitions = min(spark.sparkContext.defaultParallelism, num_rows // 10_000)
    return spark.range(
        1,
        num_rows + 1,
        numPartitions=max(min_partitions, 1 + num_rows // _ROWS_PER_TASK),
    )


def _generate_municipalities(spark: SparkSession, sampler: UniformSampler) -> DataFrame:
    state_expr = f"bigint(element_at(array{_STATE_OF_MUNICIPALITY}, int(id)))"
    return _generate_ids(spark, len(_STATE_OF_MUNICIPALITY)).select(
        F.expr(f"{state_expr} * 100000 + id AS co_municipio"),
        F.expr("'Cidade ' || id AS nome"),
        (sampler.integer("idh", 737, 824) / 1000).alias("idh"),
        F.expr(f"{state_expr} AS co_uf"),
    )


def _generate_states(municipalities_df: DataFrame) -> DataFrame:
    codes_df = municipalities_df.selectExpr(
        "co_uf", "co_uf DIV 10 AS region"
    ).distinct()
    return codes_df.withColumns(
        {"nome": decode_state("co_uf"), "regiao": decode_region("region")}
    )


def _generate_institutions(spark: SparkSession, sampler: UniformSampler) -> DataFrame:
    return _generate_ids(spark, _INSTITUTIONS).select(
        F.expr("id AS co_ies"),
        F.expr("IF(id % 2 = 1, 1, 4) AS co_categad"),
        sampler.integer("organisation", 1, 3).alias("co_orgacad"),
    )


def _generate_courses(spark: SparkSession, sampler: UniformSampler) -> DataFrame:
    municipality_codes = [
        state * 100000 + i for i, state in enumerate(_STATE_OF_MUNICIPALITY, start=1)
    ]
    return _generate_ids(spark, _COURSES).withColumns(
        {
            "co_curso": F.expr(f"id * {_COURSE_CODE_STEP}"),
            "modalidade": F.when(sampler.integer("remote", 1, 4) == 1, "EAD").otherwise(
                "Presencial"
            ),
            "qtd_vagas": sampler.integer("seats", 2, 6) * 20,
            "co_ies": sampler.integer("owner", 1, _INSTITUTIONS),
            "co_municipio": sampler.choice("place", municipality_codes),
        }
    )


def _generate_items(
    spark: SparkSession, sampler: UniformSampler, num_items: int
) -> DataFrame:
    return _generate_ids(spark, num_items).withColumns(
        {
            "co_item": F.col("id"),
            "outfit": sampler.hundredths("outfit", 0.8, 1.2),
            "infit": sampler.hundredths("infit", 0.8, 1.2),
            "cor_bisserial": sampler.hundredths("discrimination", 0.2, 0.5),
            "parametro_b": sampler.hundredths("difficulty", -1, 1),
            "item_mantido": sampler.integer("kept", 0, 1),
        }
    )


def _generate_students(
    spark: SparkSession, sampler: UniformSampler, num_students: int, num_items: int
) -> DataFrame:
    """Generate students with scores and answer vectors. The answer key is A for every item."""
    answers = [sampler.choice(f"mark-{i}", "ABCDE") for i in range(num_items)]
    students_df = _generate_ids(spark, num_students).withColumns(
        {
            "tp_sexo": sampler.choice("sex", "MF"),
            "nu_idade": sampler.integer("age", 22, 42),
            "ano_fim_em": sampler.integer("left-school", 2014, 2019),
            "ano_in_grad": sampler.integer("began-degree", 2015, 2020),
            "co_curso": sampler.integer("course", 1, _COURSES) * _COURSE_CODE_STEP,
            **{name: sampler.integer(name, 0, 5) for name in AREA_HITS},
            "proficiencia": sampler.hundredths("proficiency", 300, 800),
            "nt_ger": sampler.hundredths("score", 40, 90),
            "per_acerto_enare": sampler.hundredths("percentage", 40, 95),
            "ds_vt_esc_obj": F.concat(*answers),
        }
    )
    return students_df.selectExpr(
        "*",
        *(f"id AS {name}" for name in ("co_estudante", "co_nota", "co_vetor")),
        f"id % {_BOOKLETS} + 1 AS co_caderno",
        "'A' AS tp_inscricao",
        "'N' AS tp_pr_ger",
        "1 AS co_turno_grad",
        "2025 AS nu_ano",
        f"repeat('A', {num_items:d}) AS ds_vt_gab_obj",
        "translate(ds_vt_esc_obj, 'ABCDE', '10000') AS ds_vt_ace_obj",
    )


def generate_exam_tables(
    spark: SparkSession, students: int = 300, items: int = 5, seed: int = 42
) -> Tables:
    """Deterministically generate all eleven tables, satisfying every data quality rule."""
    if students < 0 or items < 1:
        raise ValueError("A model needs at least one question, and 0 or more students.")
    sampler = UniformSampler(seed)
    students_df = _generate_students(spark, sampler, students, items)
    composition_df = _generate_ids(spark, items).selectExpr(
        f"explode(sequence(1L, {_BOOKLETS}L)) AS co_caderno",
        "id AS co_item",
        "id AS posicao",
    )
    builders = {
        "resposta": lambda: explode_responses(students_df, composition_df),
        "estudante": lambda: students_df,
        "notas": lambda: students_df,
        "vetores": lambda: students_df,
        "uf": lambda: _generate_states(_generate_municipalities(spark, sampler)),
        "municipio": lambda: _generate_municipalities(spark, sampler),
        "ies": lambda: _generate_institutions(spark, sampler),
        "curso": lambda: _generate_courses(spark, sampler),
        "caderno": lambda: _generate_ids(spark, _BOOKLETS).selectExpr(
            "id AS co_caderno",
            f"{items:d} AS nu_item",
            "0 AS nu_item_x",
            "0 AS nu_item_z",
        ),
        "item_prova": lambda: _generate_items(spark, sampler, items),
        "composicao": lambda: composition_df,
    }
    return LazyTables.of(builders, lambda name: MODEL[name].conform(builders[name]()))


def student_roster(model: Tables) -> DataFrame:
    """Return each student's IDs, main attributes, scores and response count."""
    response_counts_df = (
        model["resposta"].groupBy("co_vetor").agg(F.expr("count(*) AS responses"))
    )
    scored_df = join_one_to_one(model["estudante"], model["notas"], "co_nota")
    return join_one_to_one(
        scored_df, response_counts_df, "co_vetor", "left"
    ).selectExpr(
        *(
            "co_estudante",
            "co_nota",
            "co_vetor",
            "co_caderno",
            "tp_inscricao",
            "tp_pr_ger",
        ),
        "coalesce(responses, 0L) AS responses",
        *("tp_sexo", "nu_idade", "co_curso", "proficiencia", "nt_ger"),
    )


def create_demo_model(
    spark: SparkSession,
    output_dir: str,
    students: int = 300,
    items: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Publish a synthetic model, replacing any in `output_dir`, and return its student roster."""
    tables = generate_exam_tables(spark, students, items, seed)
    return student_roster(TableStore(spark, output_dir).replace(tables))


def seed_demo_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Publish a synthetic model with the same student count as `data_dir`; return its roster."""
    num_students = open_tables(spark, data_dir)["estudante"].count()
    target_dir = output_dir or make_scratch_path(spark, "demo")
    return create_demo_model(spark, target_dir, num_students, seed=seed)
