"""Tests for delimited text readers and release discovery. All file contents are synthetic."""

import csv
import re
from itertools import product
from zipfile import ZipFile

import pytest

from examlake.plans.releases import validate_release
from examlake.schema import FLAT, RAW_ITEMS, MissingColumnsError
from examlake.sources.delimited import read_flat_file, read_microdata, read_name_sheet
from examlake.sources.records import (
    MAX_RECORD_LINES_SETTING,
    MalformedTextError,
    UnclosedQuoteError,
)
from examlake.sources.release import ReleaseError, ReleaseFolder, open_release
from examlake.sources.workbook import read_workbook_names
from tests.comparison import collect_sorted_rows
from tests.releases import ITEM_FILE, ITEMS, write_file, write_release


@pytest.mark.parametrize("multiline", [True, False])
def test_selects_columns_by_name_and_preserves_raw_text(spark, tmp_path, multiline):
    path = tmp_path / "data.txt"
    lines = [
        "B;EXTRA;A",
        ' 007 ;x;"a;""b"""',
        "",
        ";;",
        "NA;x;#back\\",
        "short",
        "1;2;3;4",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert read_microdata(spark, path, ["a", "b"], multiline=multiline).collect() == [
        ('a;"b"', " 007 "),
        ("", ""),
        ("#back\\", "NA"),
        ("", "short"),
        ("3", "1"),
    ]
    assert read_microdata(spark, path).columns == ["b", "extra", "a"]
    with pytest.raises(MissingColumnsError, match="absent"):
        read_microdata(spark, path, ["a", "absent"])


def test_special_character_combinations_round_trip(spark, tmp_path):
    special_chars = "\";' \t\\#\0\x1a\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}a😀"
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    with (tmp_path / "data.txt").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            ["ABC", *([text] * 3 for text in texts)]
        )
    assert read_microdata(spark, tmp_path / "data.txt").collect() == [
        (text,) * 3 for text in texts
    ]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.txt").write_text("A;B\n1;2\n")
    (tmp_path / "two.txt").write_text("B;A\n2;1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_microdata(spark, tmp_path, multiline=False).collect()
    with pytest.raises(MalformedTextError, match="different headers"):
        read_microdata(spark, tmp_path)


def test_reads_latin1_export_with_declared_schema(spark, tmp_path):
    latin1_chars = bytes(set(range(1, 256)) - set(b"\r\n")).decode("latin-1")
    values = {
        "co_estudante": "9007199254740993",
        "idh": "7,5E-1",
        "ds_vt_ace_obj": "00110",
        "municipio_nome": '"' + latin1_chars.replace('"', '""') + '"',
        "uf_nome": " São Paulo ",
    }
    columns = FLAT.columns[::-1]
    lines = [
        ";".join(columns).upper(),
        ";".join(values.get(name, "") for name in columns),
    ]
    (tmp_path / "flat.csv").write_bytes("\n".join(lines).encode("latin-1"))
    flat_df = read_flat_file(spark, tmp_path / "flat.csv")
    assert flat_df.dtypes == list(FLAT.types.items())
    assert flat_df.first().asDict() == dict.fromkeys(FLAT.columns) | values | {
        "co_estudante": 2**53 + 1,
        "idh": 0.75,
        "municipio_nome": latin1_chars,
    }


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_row_numbers_follow_file_order_regardless_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    parts = {
        "part-2": range(1, 40),
        "part-9": range(40, 1500),
        "part-10": range(1500, 2001),
    }
    for name, numbers in parts.items():
        (tmp_path / name).write_text(
            "N\n\n" + "".join(f"{number}\n" for number in numbers)
        )
    numbered_df = read_microdata(spark, tmp_path, number="place")
    assert collect_sorted_rows(numbered_df) == [
        (number, str(number)) for number in range(1, 2001)
    ]


def test_release_requires_all_three_files(spark, tmp_path):
    write_file(tmp_path / ITEM_FILE, RAW_ITEMS, ITEMS)
    with pytest.raises(ReleaseError, match="lacks the files: courses .*, results "):
        ReleaseFolder(spark, tmp_path)


def test_rejects_multiple_releases_in_one_folder(spark, tmp_path):
    write_release(tmp_path / "2024")
    write_release(tmp_path / "2025")
    with pytest.raises(ReleaseError, match="Two "):
        ReleaseFolder(spark, tmp_path)


def test_open_release_ignores_unrelated_parquet_table(spark, tmp_path):
    write_release(tmp_path)
    (tmp_path / "notes.parquet").touch()
    assert isinstance(open_release(spark, tmp_path), ReleaseFolder)


def test_validation_reports_missing_columns_and_wrong_counts(spark, tmp_path):
    write_release(tmp_path)
    (tmp_path / ITEM_FILE).write_text(
        "NU_ITEM_PROVA_1;NU_ITEM_PROVA_2;PARAMETRO_B;OTHER\n;;;\n\n"
    )
    assert collect_sorted_rows(
        validate_release(spark, tmp_path, courses=4, results=5)
    ) == [
        ("courses", 4, 4, 7, "", True),
        ("items", 1, None, 4, "cor_bisserial,infit,item_mantido,outfit", False),
        ("results", 4, 5, 18, "", False),
    ]


def test_empty_file_fails_validation(spark, tmp_path):
    write_release(tmp_path)
    (tmp_path / ITEM_FILE).write_text("")
    failures_df = validate_release(spark, tmp_path).where("NOT passed")
    assert failures_df.select("arquivo", "records", "header_columns").collect() == [
        ("items", 0, 0)
    ]


def write_workbook(path, sheet_name):
    """Write a minimal Excel workbook with shared-string, inline-string and numeric cells."""
    rows = (
        '<c r="A1" t="s"><v>0</v></c>',
        '<c r="B2"><v>3100</v></c><c r="C2" t="s"><v>1</v></c>',
        '<c r="B9" t="str"><v>2900</v></c><c r="C9" t="inlineStr"><is><t>ILHÉUS</t></is></c>',
    )
    parts = {
        "workbook.xml": f'<sheet name="Other" r:id="a"/><sheet name="{sheet_name}" r:id="b"/>',
        "_rels/workbook.xml.rels": '<Relationship Id="b" Target="worksheets/sheet2.xml"/>',
        "sharedStrings.xml": "<si><t>Note</t></si><si><r><t>JI-</t></r><r><t>PARANÁ</t></r></si>",
        "worksheets/sheet2.xml": "".join(f"<row>{cells}</row>" for cells in rows),
    }
    with ZipFile(path, "w") as workbook:
        for name, body in parts.items():
            workbook.writestr(
                f"xl/{name}",
                f'<root xmlns="urn:main" xmlns:r="urn:links">{body}</root>',
            )


def test_reads_municipality_names_from_excel_dictionary(spark, tmp_path):
    write_release(tmp_path)
    write_workbook(tmp_path / "release/Dicionario_2025.xlsx", "MUNICÍPIOS")
    assert collect_sorted_rows(
        ReleaseFolder(spark, tmp_path).read()["municipality_sheet"]
    ) == [
        (1, None, None),
        (2, "3100", "JI-PARANÁ"),
        (3, "2900", "ILHÉUS"),
    ]
    write_workbook(tmp_path / "without.xlsx", "CURSOS")
    assert read_workbook_names(spark, tmp_path / "without.xlsx").collect() == []


@pytest.mark.parametrize("split_bytes", [150, 1 << 27])
def test_multiline_records_match_sequential_parsing(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    texts = [
        "".join(chars) for chars in product(['"', ";", "\n", "\r\n", "é"], repeat=3)
    ]
    texts += ["a\rb", "long\n" * 100, "NOTE;N", " \n ", "#\\\n"]
    parts = {"part-9": texts[:50], "part-10": texts[50:]}
    for name, notes in parts.items():
        with (tmp_path / name).open("w", encoding="latin-1", newline="") as file:
            csv.writer(file, delimiter=";").writerows(
                [("NOTE", "N"), (), *zip(notes, notes)]
            )
            file.write('5" disk;stray\r\n')
    normalized = [
        [(re.sub("\r\n?", "\n", note),) * 2 for note in notes]
        for notes in parts.values()
    ]
    records = [
        record for part in normalized for record in (*part, ('5" disk', "stray"))
    ]
    actual_df = read_microdata(spark, tmp_path, encoding="ISO-8859-1", number="place")
    assert collect_sorted_rows(actual_df) == [
        (i, *record) for i, record in enumerate(records, start=1)
    ]


def test_unclosed_quote_raises_error(spark, configure, tmp_path):
    (tmp_path / "open.txt").write_text('A;B\n1;"x\n2;y\n')
    with pytest.raises(UnclosedQuoteError, match="open.txt"):
        read_microdata(spark, tmp_path / "open.txt")
    configure(MAX_RECORD_LINES_SETTING, 3)
    (tmp_path / "far.txt").write_text('A;B\n1;"x\n2;y\n3;y\n4;y"\n')
    with pytest.raises(Exception, match="open for over 3 lines"):
        read_microdata(spark, tmp_path / "far.txt")


def test_name_sheet_reads_multiline_note_as_single_row(spark, tmp_path):
    (tmp_path / "names.csv").write_text('"A note\n;1;NOT A PLACE"\n;3100;REAL\n')
    sheet_df = read_name_sheet(spark, tmp_path / "names.csv")
    assert collect_sorted_rows(sheet_df) == [(1, None, None), (2, "3100", "REAL")]
