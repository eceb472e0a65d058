"""Build the state, municipality, institution and course dimensions from the course file.

The file repeats a course's attributes once per enrolled student, and the duplicates can conflict.
All attributes for a key come from its first record. Each table is deduplicated independently, so a
later record for a course can still introduce an institution, municipality or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.geography import decode_region, decode_state
from examlake.functions.numbers import parse_plain_integer
from examlake.functions.text import blank_to_null, title_case
from examlake.ingest.parsing import parse_numbers
from examlake.operators.dedupe import drop_null_keys, first_per_key, last_per_key
from examlake.operators.joins import lookup_with_default
from examlake.schema import COURSE, MUNICIPALITY, RAW_COURSES


def course_records(courses_raw: DataFrame) -> DataFrame:
    """Parse the course records and drop those without a course code."""
    return drop_null_keys(parse_numbers(courses_raw, RAW_COURSES), "co_curso")


def distinct_course_records(courses_raw: DataFrame) -> DataFrame:
    """Return `course_records` without exact duplicates, for jobs that need every field.

    `file_pos` is the position of the first occurrence and `records` is the occurrence count.
    Deduplicating first means each distinct raw record is parsed once instead of once per student.
    """
    deduplicated = courses_raw.groupBy(*RAW_COURSES.fields).agg(
        F.expr("min(file_pos) AS file_pos"), F.expr("count(*) AS records")
    )
    return course_records(deduplicated)


def clean_name_dictionary(sheet: DataFrame) -> DataFrame:
    """Return one title-cased `nome` per `co_municipio` from the municipality sheet.

    Headers, notes and blank names are skipped. A repeated code is treated as a correction, so the
    last valid row is kept.
    """
    entries = sheet.select(
        "row_no",
        parse_plain_integer("code_cell").alias("co_municipio"),
        blank_to_null("name_cell").alias("nome"),
    ).where("nome IS NOT NULL")
    latest = last_per_key(entries, "co_municipio", ["nome"], "row_no")
    return latest.withColumn("nome", title_case("nome"))


def build_states(records: DataFrame) -> DataFrame:
    """Build the `uf` table with decoded state and region names."""
    return first_per_key(
        records, "co_uf_curso", ["co_regiao_curso"], "file_pos"
    ).select(
        F.expr("co_uf_curso AS co_uf"),
        decode_state("co_uf_curso").alias("nome"),
        decode_region("co_regiao_curso").alias("regiao"),
    )


def build_municipalities(
    records: DataFrame, sheet: DataFrame | None = None
) -> DataFrame:
    """Build the `municipio` table with names from `sheet`. Releases have no development index."""
    municipalities = first_per_key(
        records, "co_munic_curso", ["co_uf_curso"], "file_pos"
    )
    names = None if sheet is None else clean_name_dictionary(sheet)
    with_names = lookup_with_default(
        municipalities.toDF("co_municipio", "co_uf"),
        names,
        "co_municipio",
        "nome",
        spread_by=None,
    )
    return MUNICIPALITY.conform(with_names)


def build_institutions(records: DataFrame) -> DataFrame:
    """Build the `ies` table."""
    return first_per_key(records, "co_ies", ["co_categad", "co_orgacad"], "file_pos")


def first_course_records(records: DataFrame) -> DataFrame:
    """Return the institution, municipality and `first_file_pos` of each course's first record."""
    columns = ["co_ies", "co_munic_curso", "file_pos"]
    return first_per_key(records, "co_curso", columns, "file_pos").toDF(
        "co_curso", "co_ies", "co_municipio", "first_file_pos"
    )


def build_courses(records: DataFrame) -> DataFrame:
    """Build the `curso` table. Releases do not include modality or seat counts."""
    return COURSE.conform(first_course_records(records))
