"""Small edge-case tables for tests. All values, including malformed text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from examlake.schema import (
    AREA_HITS,
    EXAM_CATALOG,
    FLAT,
    MODEL,
    RAW_AREA_HITS,
    RELEASE,
    Table,
)

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_JUNK_VALUES = (
    None,
    "",
    " ",
    ".",
    ",",
    "NA",
    "NaN",
    "1e3",
    "1.234,5",
    'n/d; "x"',
    "2,5",
    "9" * 20,
)
_NAMES = ("N/D", "Zé", "Águas", "Bela", "Bela", 'a;"b"', "𝔘", "ｚ", "", " pad ")
_REGIONS = ("Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste")


def write_table(path: Path, name: str, rows: Rows) -> None:
    """Write rows to Parquet using the declared schema of table `name`. Omitted fields are null."""
    table_definitions = {
        **MODEL,
        **RELEASE,
        FLAT.name: FLAT,
        EXAM_CATALOG.name: EXAM_CATALOG,
    }
    column_types = Table(name, table_definitions[name].ddl).types
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


class _DataGenerator(random.Random):
    def spell(self, number: float) -> str | None:
        """Render a number in one of the microdata's formats, or occasionally return a junk value."""
        text = str(number)
        if self.random() < 0.08:
            return self.choice(_JUNK_VALUES)
        variants = (
            f" {text}\t",
            f"\N{NO-BREAK SPACE}{text}",
            f"{float(number)}e0",
            f"{number:+07}",
        )
        return self.choice(variants) if self.random() < 0.2 else text.replace(".", ",")

    def maybe(self, value: object, missing: float = 0.1) -> object:
        return None if self.random() < missing else value

    def course(self, max_code: int) -> int:
        """Return a random course code, skewed so that about a third of rows get course 7."""
        return 7 if self.random() < 1 / 3 else self.randint(1, max_code)

    def positions(self, count: int) -> list[int]:
        """Return unique, unordered byte offsets sampled from widely separated ranges."""
        starts = (-(2**40), 0, 2**18 - 40, 2**36 - 40, 2**62)
        return self.sample(
            [start + offset for start in starts for offset in range(count)], count
        )

    def damage(self, vector: str) -> str | None:
        malformed = (
            None,
            "",
            vector[:5],
            " " + vector,
            vector.lower(),
            "Ç😀" + vector,
            vector * 300,
        )
        return self.choice(malformed) if self.random() < 0.15 else vector


def _generate_result_record(rng: _DataGenerator, file_pos: int) -> dict:
    answer_key = "ABXCDEZABCDE"
    ability = rng.gauss(0, 1)
    answers = "".join(
        key if rng.gauss(ability, 1.5) > 0 else rng.choice("ABCDE.*")
        for key in answer_key
    )
    grades = "".join(
        "9" if key in "XZ" else str(int(key == answer))
        for key, answer in zip(answer_key, answers)
    )
    numeric_fields = {
        "nu_ano": rng.choice((2024, 2025, 2025)),
        "co_curso": rng.course(34),
        "co_caderno": rng.choice((0, 1, 1, 1, 2, 2, 2, 3, -1)),
        "nu_item": rng.choice((12, 13)),
        "nu_item_x": 1,
        "nu_item_z": rng.randint(0, 1),
        **{name: rng.randint(0, 18) for name in RAW_AREA_HITS},
        "proficiencia": rng.choice((round(ability, 3),) * 9 + (12.5,)),
        "nt_ger": rng.choice(
            (0, 5, 100, 100.5, -1, *(round(50 + 15 * ability, 1),) * 9)
        ),
        "per_acerto_enare": round(rng.uniform(0, 100), 1),
    }
    return {
        "file_pos": file_pos,
        **{name: rng.spell(number) for name, number in numeric_fields.items()},
        "ds_vt_gab_obj": rng.damage(answer_key),
        "ds_vt_ace_obj": rng.damage(grades),
        "ds_vt_esc_obj": rng.damage(answers),
        "tp_pr_ger": rng.choice(("555", "555", " 222\t", "", None, "a\nb")),
    }


def _generate_course_record(rng: _DataGenerator, file_pos: int) -> dict:
    course = rng.course(30)
    municipality = rng.choice((course % 12,) * 9 + (13,))
    numeric_fields = {
        "co_curso": course,
        "co_ies": rng.choice((course % 9,) * 9 + (40,)),
        "co_categad": rng.randint(1, 2),
        "co_orgacad": course % 3,
        "co_munic_curso": municipality,
        "co_uf_curso": (11, 29, 35, 43, 53, 99)[municipality % 6],
        "co_regiao_curso": municipality % 6 + 1,
    }
    return {
        "file_pos": file_pos,
        **{name: rng.spell(code) for name, code in numeric_fields.items()},
    }


def _generate_items(rng: _DataGenerator) -> list[dict]:
    booklet_positions = [(pos, 13 - pos) for pos in range(1, 13)]
    booklet_positions += [(4, 9), (0, -3), (14, 3000), (2**40, 2**31), (None, None)]
    difficulty_overrides = {2: "0,0", 5: "NaN", 6: "-11", 8: "-0,5"}
    return [
        {
            "file_pos": 10 * item_number,
            "nu_item_prova_1": None if booklet1_pos is None else str(booklet1_pos),
            "nu_item_prova_2": "" if booklet2_pos is None else f"{booklet2_pos},0",
            **{name: rng.spell(1.05) for name in ("outfit", "infit", "cor_bisserial")},
            "parametro_b": difficulty_overrides.get(
                item_number, str(item_number / 7 - 1)
            ),
            "item_mantido": {3: "0", 10: "2", 11: None}.get(item_number, "1"),
        }
        for item_number, (booklet1_pos, booklet2_pos) in enumerate(
            booklet_positions, start=1
        )
    ]


def _generate_lookup_sheets() -> dict[str, list[dict]]:
    municipalities = [
        ("CÓDIGO", "NOME"),
        (None, None),
        ("1", "FIRST"),
        ("001", " POÇO D'ÁGUA DE ZEL-AÇU\t"),
        ("1", "\N{NO-BREAK SPACE}"),
        ("2.0", "NOT A CODE"),
        (" +3 ", "gleba 2a  dos SAPOS"),
        ("4", "A\N{COMBINING ACUTE ACCENT}GUA Ⅷ"),
        ("9" * 20, "TOO LARGE"),
        ("5", None),
        ("77", "UNUSED"),
    ]
    labels = [
        (None, None, "Heading"),
        ("TP_SEXO", "F", "Old"),
        (" tp_Sexo ", " F", " New "),
        ("TP_SEXO", "F", " "),
        ("TP_SEXO", "", "Blank"),
        ("TP_INSCRICAO", "1", "Regular"),
        ("CO_CATEGAD", "1", "Public"),
        ("CO_ORGACAD", "02", "Padded"),
        ("CO_TURNO_GRAD", "2", "Evening"),
        ("TP_PR_GER", "555", "Present"),
    ]
    return {
        name: [
            dict(zip(RELEASE[name].fields, row), row_no=i) for i, row in enumerate(rows)
        ]
        for name, rows in (
            ("municipality_sheet", municipalities),
            ("code_labels", labels),
        )
    }


def _generate_flat_rows(rng: _DataGenerator) -> list[dict]:
    values_by_type = {
        "bigint": (1, 2, 3, -4),
        "double": (0.5, -1.25e-7, 3e21),
        "string": _NAMES + _REGIONS,
    }
    rows = [
        {
            **{
                name: rng.maybe(rng.choice(values_by_type[dtype]))
                for name, dtype in FLAT.types.items()
            },
            "co_estudante": rng.maybe(rng.course(150)),
            "co_curso": rng.maybe(rng.course(20), missing=0.3),
            "ds_vt_ace_obj": rng.choice(("00110", "", "line\r\nbreak", "back\\", '"')),
        }
        for _ in range(200)
    ]
    return rows + rows[:40]


def _generate_model_tables(rng: _DataGenerator) -> dict[str, list[dict]]:
    students = [
        {
            "co_estudante": 3 * i - 20,
            "tp_inscricao": rng.choice(("1", "2", None)),
            "tp_sexo": rng.choice(("F", "M", "f", " F", "", None)),
            "nu_idade": rng.maybe(rng.choice((0, 22, 25, 26, 28, 31, 99))),
            "co_turno_grad": rng.maybe(rng.randint(1, 3)),
            "tp_pr_ger": rng.maybe("555"),
            "co_curso": rng.course(33),
            "co_caderno": 1,
            "co_nota": 1000 - i,
            "co_vetor": i // 2 if i < 100 else i,
        }
        for i in range(300)
    ]
    boundary_scores = (0.0, 5.0, 5.000000000000001, 70.0, 100.0, 100.5, -1.0)
    scores = [
        {
            "co_nota": 1005 - i,
            **{name: rng.maybe(rng.randint(0, 18), missing=0.03) for name in AREA_HITS},
            "proficiencia": rng.maybe(rng.choice((1.5, -0.3, 650.0, rng.gauss(0, 1)))),
            "nt_ger": rng.maybe(
                rng.gauss(60, 9) if i % 9 else rng.choice(boundary_scores)
            ),
        }
        for i in range(295)
    ]
    # The only student in the Centro-Oeste region has all-null scores.
    students.append(
        {**students[0], "co_estudante": 5000, "co_curso": 90, "co_nota": 5000}
    )
    scores.append({"co_nota": 5000})
    courses = [
        {
            "co_curso": code,
            "modalidade": rng.choice(
                ("Presencial", "Presencial", "EAD", "presencial ", None)
            ),
            "qtd_vagas": rng.maybe(rng.choice((40, 79, 80, 120))),
            "co_ies": 1 if code % 3 == 1 else rng.randint(2, 9),
            "co_municipio": code if code == 90 else code % 13,
        }
        for code in (*range(1, 31), 60, 90)
    ]
    return {
        "estudante": students,
        "notas": scores,
        "curso": courses,
        "ies": [
            {
                "co_ies": code,
                "co_categad": code % 4 or None,
                "co_orgacad": code % 3 or None,
            }
            for code in range(1, 9)
        ],
        "municipio": [
            {
                "co_municipio": code,
                "nome": _NAMES[code % len(_NAMES)],
                "idh": rng.maybe(round(rng.random(), 3)),
                "co_uf": 5 if code == 90 else (1, 2, 3, 4, 6, 8, 99)[code % 7],
            }
            for code in (*range(12), 50, 90)
        ],
        "uf": [
            {
                "co_uf": code,
                "nome": f"State {code % 7}",
                "regiao": _REGIONS[(code - 1) % 5],
            }
            for code in range(1, 9)
        ],
    }


def _generate_archive_tables(rng: _DataGenerator) -> dict[str, list[dict]]:
    items = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 0),
        (3, 0),
        (4, 2),
        (5, 1),
        (6, None),
        (None, 1),
    ]
    item_positions = [
        (1, 1),
        (1, 1),
        (2, 5),
        (2, 2),
        (3, 3),
        (5, 3),
        (4, 0),
        (4, 6),
        (6, 900),
        (None, 4),
    ]
    catalog = [
        *({"section": "caderno", "co_caderno": code} for code in (1, 1, 2, None)),
        *(
            {"section": "item_prova", "co_item": item_id, "item_mantido": retained}
            for item_id, retained in items
        ),
        *(
            {
                "section": "composicao",
                "co_caderno": booklet,
                "co_item": item,
                "posicao": position,
            }
            for booklet in (1, 7, None)
            for item, position in item_positions
        ),
        {"section": "notes", "co_item": 3, "item_mantido": 1},
    ]
    vectors = [
        {
            "co_vetor": code,
            "ds_vt_ace_obj": rng.damage("".join(rng.choices("0019", k=6))),
            "ds_vt_esc_obj": rng.damage("".join(rng.choices("AAB.", k=6))),
        }
        for code in (*range(5, 320), 200, 201, None, None)
    ]
    responses = [
        {
            "co_vetor": rng.maybe(rng.course(330), missing=0.02),
            "co_item": rng.maybe(rng.randint(1, 7), missing=0.02),
            "alternativa_marcada": rng.choice(("A", "A", "B", "a", None)),
            "acerto": rng.choice((0, 0, 1, 9, None)),
            "status": rng.choice(("OK", "OK", "OK", "INVALID", None)),
        }
        for _ in range(2500)
    ]
    return {
        "exam_catalog": [{**row, "row_no": i} for i, row in enumerate(catalog)],
        "vetores": vectors + vectors[250:255],
        "resposta": responses,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, malformed values, duplicates, orphans, ties and key skew."""
    rng = _DataGenerator(seed)
    *positions, blank_row_pos = rng.positions(300)
    results = [_generate_result_record(rng, pos) for pos in positions]
    duplicates = [
        {**record, "file_pos": 2**50 + pos}
        for pos, record in enumerate(results[:10] * 2)
    ]
    return {
        "results_raw": [*results, *duplicates, {"file_pos": blank_row_pos}],
        "courses_raw": [
            _generate_course_record(rng, pos) for pos in rng.positions(250)
        ],
        "items_raw": _generate_items(rng)[::-1],
        "student_flat": _generate_flat_rows(rng),
        **_generate_lookup_sheets(),
        **_generate_model_tables(rng),
        **_generate_archive_tables(rng),
    }
