"""Incrementally update the stored course table between full loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.numbers import raw_integer
from examlake.ingest.dimensions import build_courses, course_records
from examlake.quality.rules import failing_rows, passing_rows, row_rules
from examlake.schema import COURSE
from examlake.sources.store import Draft, TableStore, open_tables, open_output_store

# Expressions that merge a course's existing (`old`) and incoming (`new`) foreign keys.
_FOREIGN_KEYS_EXPR = "struct(co_ies, co_municipio)"
_MERGE_EXPRS = {
    "co_ies": "coalesce(new, old).co_ies",
    "co_municipio": "coalesce(new, old).co_municipio",
    "placeholder": "placeholder IS TRUE AND new IS NULL",
}
_OUTCOME_EXPR = """CASE
    WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged'
END AS outcome"""


def merge_courses(store: TableStore, raw_courses_df: DataFrame) -> DataFrame:
    """Upsert a release's courses into the store's `curso`; return each course with its `outcome`.

    Existing courses get the new institution and municipality but keep their modality and seats,
    which releases don't include. Incomplete courses are written to `rejected_curso` and not merged.
    Other tables are preserved, and the merge is idempotent.
    """
    draft = Draft(store, keep_current=True)
    rules = row_rules(COURSE)
    source_df = draft.stage(build_courses(course_records(raw_courses_df)), "offered")
    target_df = draft.stored()["curso"]
    valid_df = passing_rows(source_df, rules).selectExpr(
        "co_curso", f"{_FOREIGN_KEYS_EXPR} AS new"
    )
    merged_df = (
        target_df.selectExpr("*", f"{_FOREIGN_KEYS_EXPR} AS old")
        .join(valid_df, "co_curso", "full")
        .selectExpr(
            *(
                f"{_MERGE_EXPRS.get(name, name)} AS {name}"
                for name in target_df.columns
            ),
            _OUTCOME_EXPR,
        )
    )
    outcomes_df = draft.stage(merged_df, "outcomes")
    draft.write_all(
        {
            "curso": outcomes_df.drop("outcome"),
            "rejected_curso": failing_rows(source_df, rules),
        }
    )
    draft.publish()
    return outcomes_df


def insert_placeholders(store: TableStore, raw_results_df: DataFrame) -> DataFrame:
    """Append a placeholder row to `curso` for each unknown course code; return the full table.

    This keeps students with those codes from being dropped by a join to `curso`. The new rows lack
    the institution and municipality that the model requires, so they are flagged as `placeholder`.
    Existing files are not rewritten, and reruns are idempotent.
    """
    draft = Draft(store, keep_current=True)
    raw_codes_df = raw_results_df.select("co_curso").distinct()
    parsed_codes_df = raw_codes_df.withColumn("co_curso", raw_integer("co_curso"))
    missing_df = parsed_codes_df.dropna().subtract(
        draft.stored()["curso"].select("co_curso")
    )
    placeholders_df = COURSE.conform(
        missing_df.selectExpr("*", "NULL AS co_ies", "NULL AS co_municipio")
    )
    draft.append("curso", placeholders_df.selectExpr("*", "true AS placeholder"))
    return draft.publish()["curso"].withColumn(
        "placeholder", F.expr("placeholder IS TRUE")
    )


def _course_store(
    spark: SparkSession,
    output_dir: str | None,
    load_initial_courses: Callable[[], DataFrame],
) -> TableStore:
    store = open_output_store(spark, output_dir, "courses")
    store.begin_with(lambda _: {"curso": load_initial_courses()})
    return store


def upsert_courses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the release's courses into a store seeded from the `curso` table in `data_dir`."""
    tables = open_tables(spark, data_dir)
    store = _course_store(spark, output_dir, lambda: tables["curso"])
    return merge_courses(store, tables["courses_raw"])


def add_placeholder_courses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add placeholder courses for unmatched results to a store seeded from the release."""
    tables = open_tables(spark, data_dir)
    store = _course_store(
        spark, output_dir, lambda: build_courses(course_records(tables["courses_raw"]))
    )
    return insert_placeholders(store, tables["results_raw"])
