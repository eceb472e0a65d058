"""Schemas and integrity constraints for the tables the library reads and writes.

Table and column names are Portuguese because the published microdata uses them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from examlake.functions.geography import REGION_NAMES


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source_name: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` unless every required column is present, ignoring case."""
    missing = sorted(set(required) - {name.lower() for name in available})
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Parquet enforces no constraints, so jobs check them."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    domains: Mapping[str, tuple] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """SQL type by column name, in column order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def not_null(self) -> list[str]:
        """Non-nullable columns: the primary key, all foreign keys and the required columns."""
        non_nullable = {*self.key, *self.parents, *self.required}
        return [name for name in self.columns if name in non_nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema. Missing optional columns become null."""
        available = {name.lower() for name in df.columns}
        require_columns(self.name, available, self.not_null)
        return df.selectExpr(
            *(
                f"CAST({name if name in available else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
            )
        )


def _build_columns_ddl(names: Iterable[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


AREA_HITS = tuple(f"qt_acerto_a_{area}" for area in range(1, 6))
RAW_AREA_HITS = tuple(f"qt_acerto_area_{area}" for area in range(1, 6))
GRADES = ("proficiencia", "nt_ger", "per_acerto_enare")
BOOKLET_SIZES = ("nu_item", "nu_item_x", "nu_item_z")
# The answer key, the published correctness and the student's choices, one character per question.
VECTORS = ("ds_vt_gab_obj", "ds_vt_ace_obj", "ds_vt_esc_obj")

_PERSON_DDL = (
    "co_estudante bigint, tp_inscricao string, tp_sexo string, nu_idade bigint, "
    "ano_fim_em bigint, ano_in_grad bigint, co_turno_grad bigint, tp_pr_ger string"
)
_BOOKLET_DDL = f"co_caderno bigint, {_build_columns_ddl(BOOKLET_SIZES, 'bigint')}"
_SCORES_DDL = (
    f"{_build_columns_ddl(AREA_HITS, 'bigint')}, {_build_columns_ddl(GRADES, 'double')}"
)
_ANSWERS_DDL = f"nu_ano bigint, {_build_columns_ddl(VECTORS, 'string')}"

STATE = Table(
    "uf",
    "co_uf bigint, nome string, regiao string",
    key=("co_uf",),
    required=("nome", "regiao"),
    domains={"regiao": tuple(REGION_NAMES.values())},
)
MUNICIPALITY = Table(
    "municipio",
    "co_municipio bigint, nome string, idh double, co_uf bigint",
    key=("co_municipio",),
    required=("nome",),
    parents={"co_uf": "uf"},
)
INSTITUTION = Table(
    "ies", "co_ies bigint, co_categad bigint, co_orgacad bigint", key=("co_ies",)
)
COURSE = Table(
    "curso",
    "co_curso bigint, modalidade string, qtd_vagas bigint, co_ies bigint, co_municipio bigint",
    key=("co_curso",),
    parents={"co_ies": "ies", "co_municipio": "municipio"},
)
BOOKLET = Table("caderno", _BOOKLET_DDL, key=("co_caderno",))
ITEM = Table(
    "item_prova",
    "co_item bigint, outfit double, infit double, cor_bisserial double, parametro_b double, "
    "item_mantido bigint",
    key=("co_item",),
    domains={"item_mantido": (0, 1)},
)
SCORE = Table("notas", f"co_nota bigint, {_SCORES_DDL}", key=("co_nota",))
ANSWER_VECTOR = Table("vetores", f"co_vetor bigint, {_ANSWERS_DDL}", key=("co_vetor",))
STUDENT = Table(
    "estudante",
    f"{_PERSON_DDL}, co_curso bigint, co_caderno bigint, co_nota bigint, co_vetor bigint",
    key=("co_estudante",),
    unique=("co_nota", "co_vetor"),
    parents={
        "co_curso": "curso",
        "co_caderno": "caderno",
        "co_nota": "notas",
        "co_vetor": "vetores",
    },
)
COMPOSITION = Table(
    "composicao",
    "co_caderno bigint, co_item bigint, posicao bigint",
    key=("co_caderno", "co_item"),
    parents={"co_caderno": "caderno", "co_item": "item_prova"},
)
RESPONSE = Table(
    "resposta",
    "co_vetor bigint, co_item bigint, alternativa_marcada string, acerto bigint, status string",
    key=("co_vetor", "co_item"),
    domains={"acerto": (0, 1)},
    parents={"co_vetor": "vetores", "co_item": "item_prova"},
)

MODEL = {
    table.name: table
    for table in (
        STATE,
        MUNICIPALITY,
        INSTITUTION,
        COURSE,
        BOOKLET,
        ITEM,
        SCORE,
        ANSWER_VECTOR,
        STUDENT,
        COMPOSITION,
        RESPONSE,
    )
}

# An archive's `caderno`, `item_prova` and `composicao` in one file; `section` is the discriminator.
EXAM_CATALOG = Table(
    "exam_catalog",
    f"row_no bigint, section string, {_BOOKLET_DDL}, {ITEM.ddl}, posicao bigint",
)

FLAT = Table(
    "student_flat",
    f"{_PERSON_DDL}, co_curso bigint, modalidade string, qtd_vagas bigint, "
    "co_ies bigint, co_categad bigint, co_orgacad bigint, "
    "co_municipio bigint, municipio_nome string, idh double, "
    f"co_uf bigint, uf_nome string, regiao string, {_BOOKLET_DDL}, {_SCORES_DDL}, {_ANSWERS_DDL}",
)


@dataclass(frozen=True)
class RawTable:
    """The schema of a raw release file: string fields plus a unique ordering column."""

    name: str
    integers: tuple[str, ...] = ()
    reals: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    order: str = "file_pos"

    @property
    def fields(self) -> tuple[str, ...]:
        return self.integers + self.reals + self.texts

    @property
    def ddl(self) -> str:
        return f"{self.order} bigint, {_build_columns_ddl(self.fields, 'string')}"


RAW_COURSES = RawTable(
    "courses_raw",
    integers=(
        "co_curso",
        "co_ies",
        "co_categad",
        "co_orgacad",
        "co_munic_curso",
        "co_uf_curso",
        "co_regiao_curso",
    ),
)
RAW_RESULTS = RawTable(
    "results_raw",
    integers=("nu_ano", "co_curso", "co_caderno", *BOOKLET_SIZES, *RAW_AREA_HITS),
    reals=GRADES,
    texts=(*VECTORS, "tp_pr_ger"),
)
# A second sitting of the same booklets by other students. Not included in a load.
RAW_RESIT = RawTable("resit_raw", integers=("co_caderno",), texts=("ds_vt_ace_obj",))
RAW_ITEMS = RawTable(
    "items_raw",
    integers=("nu_item_prova_1", "nu_item_prova_2", "item_mantido"),
    reals=("outfit", "infit", "cor_bisserial", "parametro_b"),
)
NAME_SHEET = RawTable(
    "municipality_sheet", texts=("code_cell", "name_cell"), order="row_no"
)
CODE_LABELS = RawTable(
    "code_labels", texts=("variavel", "codigo", "rotulo"), order="row_no"
)

RELEASE = {
    table.name: table
    for table in (RAW_COURSES, RAW_RESULTS, RAW_ITEMS, NAME_SHEET, CODE_LABELS)
}
