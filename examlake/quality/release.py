"""Report the data that loading a release would silently drop, duplicate, override or set to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.numbers import is_missing, raw_integer
from examlake.ingest.dimensions import distinct_course_records
from examlake.ingest.parsing import numeric_parsers
from examlake.operators.sizing import ensure_parallelism
from examlake.operators.summaries import (
    prepend_literal_columns,
    aggregate_reports,
    union_all,
    sum_or_zero,
)
from examlake.quality.rules import LOAD_VALIDATION_RULES, violated_rules_sql
from examlake.schema import MODEL, RAW_RESULTS
from examlake.sources.tables import Tables

# Source fields of each dimension built from the course file: the key, then its attributes.
DIMENSION_SOURCE_FIELDS = {
    "curso": ("co_curso", "co_ies", "co_munic_curso"),
    "ies": ("co_ies", "co_categad", "co_orgacad"),
    "municipio": ("co_munic_curso", "co_uf_curso"),
    "uf": ("co_uf_curso", "co_regiao_curso"),
}

# The columns of those dimensions that a release populates.
RELEASED_COLUMNS = {
    "curso": ("co_ies", "co_municipio"),
    "ies": ("co_categad", "co_orgacad"),
    "municipio": ("nome", "co_uf"),
    "uf": ("nome", "regiao"),
}


def missing_value_profile(results_raw: DataFrame) -> DataFrame:
    """Return each numeric field's range and `missing`, `parsed` and `junk` (unparseable) counts."""
    parsers = numeric_parsers(RAW_RESULTS)
    value_columns = {f"{name}_value": parser for name, parser in parsers.items()}
    # Only values that parsed to null need the missing-value check.
    missing_flags = {
        f"{name}_missing": F.isnull(f"{name}_value") & is_missing(name)
        for name in parsers
    }
    profiles = (
        {
            "coluna": f"'{name}'",
            "missing": f"count_if({name}_missing)",
            "parsed": f"count({name}_value)",
            "junk": f"count(*) - count_if({name}_missing) - count({name}_value)",
            "lowest": f"double(min({name}_value))",
            "highest": f"double(max({name}_value))",
        }
        for name in parsers
    )
    parsed_df = (
        ensure_parallelism(results_raw, "file_pos")
        .withColumns(value_columns)
        .withColumns(missing_flags)
    )
    return aggregate_reports(parsed_df, profiles)


def check_correctness_codes(results_raw: DataFrame) -> DataFrame:
    """Count the characters in the correctness vectors, and those that are neither 0 nor 1."""
    counts_df = results_raw.agg(
        sum_or_zero("length(ds_vt_ace_obj)").alias("checked"),
        sum_or_zero("length(regexp_replace(ds_vt_ace_obj, '[01]+', ''))").alias(
            "violations"
        ),
    )
    return prepend_literal_columns(counts_df, tabela="resposta", coluna="acerto")


def _count_records_per_course(
    courses_raw: DataFrame, results_raw: DataFrame
) -> DataFrame:
    """Count both files' records per course. One aggregation avoids a join and keeps null codes."""
    course_code = raw_integer("co_curso").alias("co_curso")
    enrolments_df = courses_raw.select(
        course_code, F.expr("bigint(NULL) AS result_pos")
    )
    results_df = results_raw.select(course_code, F.expr("file_pos AS result_pos"))
    return (
        enrolments_df.unionByName(results_df)
        .groupBy("co_curso")
        .agg(
            F.expr("count(*) - count(result_pos) AS enrolled"),
            F.expr("count(result_pos) AS results"),
            F.expr("min(result_pos) AS first_file_pos"),
        )
    )


def find_missing_courses(courses_raw: DataFrame, results_raw: DataFrame) -> DataFrame:
    """Return course codes in the results but not in the course file, with their first position."""
    return (
        _count_records_per_course(courses_raw, results_raw)
        .where("enrolled = 0 AND co_curso IS NOT NULL")
        .drop("enrolled")
    )


def reconcile_course_counts(
    courses_raw: DataFrame, results_raw: DataFrame
) -> DataFrame:
    """Compare enrolment and result counts per course, the only grain that links the two files."""
    return _count_records_per_course(courses_raw, results_raw).selectExpr(
        "co_curso", "enrolled", "results", "results - enrolled AS difference"
    )


def find_dimension_conflicts(courses_raw: DataFrame) -> DataFrame:
    """Find keys with conflicting attributes; `overruled` counts records differing from the first."""
    stack_args = ", ".join(
        f"'{table}', {key}, array({', '.join(fields)})"
        for table, (key, *fields) in DIMENSION_SOURCE_FIELDS.items()
    )
    variants_df = (
        distinct_course_records(courses_raw)
        .selectExpr(
            "file_pos",
            "records",
            f"stack({len(DIMENSION_SOURCE_FIELDS)}, {stack_args}) AS (tabela, codigo, description)",
        )
        .where("codigo IS NOT NULL")
        .groupBy("tabela", "codigo", "description")
        .agg(F.expr("sum(records) AS support"), F.expr("min(file_pos) AS file_pos"))
    )
    return (
        variants_df.groupBy("tabela", "codigo")
        .agg(
            F.expr("sum(support) AS records"),
            F.expr("count(*) AS variants"),
            F.expr("sum(support) - min_by(support, file_pos) AS overruled"),
        )
        .where("variants > 1")
    )


def find_duplicate_results(results_raw: DataFrame) -> DataFrame:
    """Result records that occur more than once, each of which a load counts as another student.

    `answered` tells whether the record marks any option. If not, its copies may well be different
    people, since the absent students of one course look alike. Records are compared by a SHA-256
    digest of all fields, so the vectors aren't shuffled.
    """
    digest = (
        f"unhex(sha2(to_json(array({', '.join(RAW_RESULTS.fields)})), 256)) AS digest"
    )
    return (
        ensure_parallelism(results_raw, "file_pos")
        .groupBy(F.expr(digest), "co_curso")
        .agg(
            F.expr("min(file_pos) AS first_file_pos"),
            F.expr("max(file_pos) AS last_file_pos"),
            F.expr("count(*) AS copies"),
            F.expr("any(ds_vt_esc_obj RLIKE '[A-Ea-e]') IS TRUE AS answered"),
        )
        .where("copies > 1")
        .withColumn("co_curso", raw_integer("co_curso"))
        .drop("digest")
    )


def diff_dimensions(stored: Tables, incoming: Tables) -> DataFrame:
    """Return the dimension keys that would be `added`, `removed` or `changed` by loading `incoming`.

    Only columns that a release can populate are compared; `colunas` lists those that changed. If an
    incoming row fails validation, `reason` lists the violated rules, and its key is reported as
    `removed` if it is already stored or `refused` otherwise.
    """

    def diff_table(table: str, columns: Sequence[str]) -> DataFrame:
        def select_snapshot(model: Tables, alias: str, *extra_exprs: str) -> DataFrame:
            attributes_sql = f"struct({', '.join(columns)}) AS {alias}"
            return model[table].selectExpr(
                f"{MODEL[table].key[0]} AS codigo", attributes_sql, *extra_exprs
            )

        reason_sql = (
            f"{violated_rules_sql(LOAD_VALIDATION_RULES.get(table, []))} AS reason"
        )
        change_type_sql = """CASE
            WHEN old IS NULL THEN IF(reason IS NULL, 'added', 'refused')
            WHEN new IS NULL OR reason IS NOT NULL THEN 'removed'
            WHEN old IS DISTINCT FROM new THEN 'changed' END"""
        changed_columns_sql = ", ".join(
            f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
        )
        return (
            select_snapshot(stored, "old")
            .join(select_snapshot(incoming, "new", reason_sql), "codigo", "full")
            .withColumn("change", F.expr(change_type_sql))
            .where("change IS NOT NULL")
            .selectExpr(
                f"'{table}' AS tabela",
                "codigo",
                "change",
                f"IF(change = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS colunas",
                "reason",
            )
        )

    return union_all(
        diff_table(table, columns) for table, columns in RELEASED_COLUMNS.items()
    )
