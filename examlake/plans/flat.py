"""Normalize a flat export into the model, and denormalize a model or release into a flat table."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from examlake.ingest import flat
from examlake.ingest.model import build_model
from examlake.ingest.parsing import parse_results_with_ids
from examlake.ingest.students import with_model_columns
from examlake.operators.dedupe import resolve_duplicate_keys
from examlake.operators.summaries import (
    prepend_literal_columns,
    size_profile,
    union_all,
)
from examlake.schema import BOOKLET_SIZES, FLAT, require_columns
from examlake.sources.archive import open_keyed_tables
from examlake.sources.delimited import read_flat_file
from examlake.sources.store import Draft, TableStore, open_tables, open_output_store
from examlake.sources.tables import LazyTables, Tables


def normalize(store: TableStore, export_df: DataFrame) -> Tables:
    """Publish a flat export as eight tables, quarantining rejected rows in `rejected_student_flat`.

    Rows with a null student ID are rejected. For duplicate IDs, the row that sorts first is kept
    and the rest are rejected.
    """
    require_columns("The flat table", export_df.columns, FLAT.columns)
    flat_df = FLAT.conform(export_df)
    draft = Draft(store)
    resolved_df = draft.stage(
        resolve_duplicate_keys(flat_df, "co_estudante"), "settled"
    )

    def build_rejected_rows() -> DataFrame:
        null_key_df = flat_df.where("co_estudante IS NULL").selectExpr(
            "*", "1L AS copies"
        )
        duplicate_counts_df = resolved_df.selectExpr(
            *FLAT.columns, "copies - int(wins) AS copies"
        )
        return null_key_df.selectExpr(
            "*", "'not_null(co_estudante)' AS reason"
        ).unionByName(
            duplicate_counts_df.where("copies > 0").selectExpr(
                "*", "'unique(co_estudante)' AS reason"
            )
        )

    tables = flat.normalize_flat_table(resolved_df.where("wins"))
    draft.write_all(
        ChainMap(tables, LazyTables({"rejected_student_flat": build_rejected_rows}))
    )
    published = draft.publish()
    return {name: published[name] for name in tables}


def _profile_tables(tables: Tables) -> DataFrame:
    return union_all(
        prepend_literal_columns(size_profile(df), tabela=name)
        for name, df in tables.items()
    )


def normalize_flat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flat table in `data_dir` as eight normalized tables; return row and null counts."""
    export_df = open_tables(spark, data_dir)[FLAT.name]
    return _profile_tables(
        normalize(open_output_store(spark, output_dir, "model"), export_df)
    )


def normalize_flat_file(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Write a delimited flat export as eight normalized tables; return row and null counts."""
    export_df = read_flat_file(spark, path, encoding)
    return _profile_tables(
        normalize(open_output_store(spark, output_dir, "model"), export_df)
    )


def flatten_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized model: one row per student, including orphaned records."""
    flat_df = flat.flatten(open_keyed_tables(spark, data_dir))
    return open_output_store(spark, output_dir, "flat").replace({FLAT.name: flat_df})[
        FLAT.name
    ]


def flatten_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw release as the 36-column flat table and return it. No rows are rejected.

    Each result record already contains the student, scores and vectors, so there is no need to
    normalize and rejoin them.
    """
    release = open_tables(spark, data_dir)
    draft = Draft(open_output_store(spark, output_dir, "flat"))
    dimensions = flat.stage_dimensions(
        spark, build_model(release, stage=draft.stage), draft.stage
    )
    students_df = with_model_columns(
        parse_results_with_ids(release["results_raw"])
    ).drop(*BOOKLET_SIZES)
    draft.write(
        FLAT.name, FLAT.conform(flat.attach_dimensions(students_df, dimensions))
    )
    return draft.publish()[FLAT.name]
