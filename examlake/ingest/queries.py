"""Ingestion steps exposed as standalone queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.ingest import dimensions, flat
from examlake.ingest.labels import label_students
from examlake.ingest.model import build_model
from examlake.ingest.parsing import add_record_id, parse_numbers
from examlake.operators.dedupe import smallest_per_key
from examlake.operators.sizing import ensure_parallelism
from examlake.schema import FLAT, RAW_RESULTS
from examlake.session import materialize
from examlake.sources.store import open_tables


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the result records in file order."""
    results = open_tables(spark, data_dir)["results_raw"]
    return add_record_id(results).select("file_pos", "record_id")


def parse_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 14 numeric fields of each result record; invalid values become null."""
    fields = RAW_RESULTS.integers + RAW_RESULTS.reals
    results_raw = open_tables(spark, data_dir)["results_raw"].selectExpr(
        "file_pos", *fields
    )
    return parse_numbers(ensure_parallelism(results_raw, "file_pos"), RAW_RESULTS)


def clean_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title-cased name per code in the release's municipality sheet."""
    return dimensions.clean_name_dictionary(
        open_tables(spark, data_dir)["municipality_sheet"]
    )


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each student's categorical attributes into labels."""
    tables = open_tables(spark, data_dir)
    return label_students(tables, tables["code_labels"])


def build_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension from the course file, with names and regions."""
    return build_model(open_tables(spark, data_dir))["uf"]


def build_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the municipality dimension from the course file, with names and states."""
    return build_model(open_tables(spark, data_dir))["municipio"]


def build_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution dimension from the first record for each institution."""
    return build_model(open_tables(spark, data_dir))["ies"]


def build_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course dimension from the first record for each course."""
    return build_model(open_tables(spark, data_dir))["curso"]


def build_booklets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booklets used by students, with their item counts."""
    return build_model(open_tables(spark, data_dir))["caderno"]


def build_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam items, numbered in file order, with their published parameters."""
    return build_model(open_tables(spark, data_dir))["item_prova"]


def build_booklet_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each item in each booklet used by students."""
    return build_model(open_tables(spark, data_dir))["composicao"]


def build_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed scores for each result record."""
    return build_model(open_tables(spark, data_dir))["notas"]


def build_answer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer key, correctness and choice strings for each result record."""
    return build_model(open_tables(spark, data_dir))["vetores"]


def build_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one student row per result record, with course, booklet, score and vector keys."""
    return build_model(open_tables(spark, data_dir))["estudante"]


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and item, with the selected option and its correctness."""
    return build_model(open_tables(spark, data_dir), with_responses=True)["resposta"]


def flat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and then denormalise the flat table so each key has consistent attributes."""
    export = FLAT.conform(open_tables(spark, data_dir)[FLAT.name])
    students = materialize(smallest_per_key(export, "co_estudante"), "students")
    dim_attributes = {
        name for table in flat.DIMENSIONS for name in flat.flat_columns(table)[1:]
    }
    facts = students.selectExpr(
        [name for name in FLAT.columns if name not in dim_attributes]
    )
    dim_tables = flat.stage_dimensions(
        spark, flat.normalize_flat_table(students), materialize
    )
    return flat.select_flat_columns(flat.attach_dimensions(facts, dim_tables))
