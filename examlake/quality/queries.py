"""Data quality queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.ingest.model import build_model
from examlake.ingest.parsing import parse_numbers
from examlake.operators.summaries import union_all
from examlake.quality import flat, release, rules
from examlake.schema import FLAT, ITEM, RAW_ITEMS, STATE
from examlake.session import materialize
from examlake.sources.archive import open_all_tables, open_keyed_tables
from examlake.sources.store import open_tables


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the flat table against each of the model's unique key constraints."""
    return flat.check_keys(open_tables(spark, data_dir)[FLAT.name])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat table's nulls in columns that the model requires."""
    return flat.check_required(open_tables(spark, data_dir)[FLAT.name])


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domain violations in incoming region names, item retention flags and correctness codes."""
    tables = open_tables(spark, data_dir)
    items = parse_numbers(tables["items_raw"], RAW_ITEMS)
    reports = (
        rules.count_violations(tables[FLAT.name], [rules.domain_rule(STATE, "regiao")]),
        rules.count_violations(items, [rules.domain_rule(ITEM, "item_mantido")]),
        release.check_correctness_codes(tables["results_raw"]),
    )
    return union_all(report.drop("regra") for report in reports)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key between the stored tables."""
    return rules.check_foreign_keys(open_keyed_tables(spark, data_dir))


def audit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique, not-null, domain and foreign key violations in the stored tables."""
    return rules.audit(open_all_tables(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric result field for missing values and unparseable values that load as null."""
    return release.missing_value_profile(open_tables(spark, data_dir)["results_raw"])


def missing_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course codes that appear in the results but not in the course file."""
    tables = open_tables(spark, data_dir)
    return release.find_missing_courses(tables["courses_raw"], tables["results_raw"])


def reconcile_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrolment and result record counts per course."""
    tables = open_tables(spark, data_dir)
    return release.reconcile_course_counts(tables["courses_raw"], tables["results_raw"])


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses, institutions and locations with conflicting attribute values."""
    return release.find_dimension_conflicts(open_tables(spark, data_dir)["courses_raw"])


def resent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result records that were sent more than once, with their course and where they stand."""
    return release.find_duplicate_results(open_tables(spark, data_dir)["results_raw"])


def release_changes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Diff a release's courses, institutions and locations against a stored model.

    The stored model is read from `model_dir`, which defaults to `data_dir`.
    """
    incoming = build_model(open_tables(spark, data_dir), stage=materialize)
    return release.diff_dimensions(open_tables(spark, model_dir or data_dir), incoming)
