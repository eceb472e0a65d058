"""Write a small test release as delimited files. All records and their defects are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

from examlake.schema import RAW_COURSES, RAW_ITEMS, RAW_RESULTS, RawTable
from tests.awkward_tables import Rows

COURSE_FILE = "release/DADOS/Exame/microdados_exame_2025_arq1.txt"
RESULT_FILE = "release/DADOS/Exame/microdados_exame_2025_arq3.txt"
ITEM_FILE = "release/DADOS/microdados2025_parametros_itens.txt"

COURSES = [
    dict(zip(RAW_COURSES.fields, record))
    for record in (
        ("10", "1", "", "2", "3100", "31", "3"),
        ("010", "2", "4", "3", "2900", "29", "2"),
        ("20", "1", "4", "3", "2900", "29", "2"),
        ("", "3", "1", "1", "4100", "41", "4"),
    )
]
RESULTS = [
    {
        "co_curso": "10",
        "proficiencia": "1,0",
        "ds_vt_esc_obj": "AB",
        "ds_vt_ace_obj": "01",
    },
    {"co_curso": "10", "proficiencia": "2.0", "co_caderno": "0", "ds_vt_esc_obj": "*"},
    {"co_curso": "20", "tp_pr_ger": " 222 "},
    {"co_curso": "99", "nt_ger": "70"},
]
ITEMS = [
    {"nu_item_prova_1": "2", "parametro_b": "-0,5", "item_mantido": "1"},
    {
        "nu_item_prova_1": "1",
        "nu_item_prova_2": "1",
        "parametro_b": "1",
        "item_mantido": "0",
    },
]


def write_file(
    path: Path, schema: RawTable, records: Rows, encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, delimiter=";")
        writer.writerow(name.upper() for name in schema.fields)
        writer.writerows(
            [record.get(name) for name in schema.fields] for record in records
        )


def write_release(
    folder: Path, courses: Rows = COURSES, results: Rows = RESULTS, items: Rows = ITEMS
) -> str:
    write_file(folder / COURSE_FILE, RAW_COURSES, courses, "utf-8-sig")
    write_file(folder / RESULT_FILE, RAW_RESULTS, results)
    write_file(folder / ITEM_FILE, RAW_ITEMS, items)
    (folder / "release/DADOS/Exame/microdados_exame_2025_arq10.txt").write_text(
        "OTHER\n1\n"
    )
    return str(folder)
