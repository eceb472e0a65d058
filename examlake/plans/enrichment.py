"""Backfill columns that releases do not provide, using external registers as reference data.

After a load, course modality, seat count and municipal development index are null, so listings that
depend on them are empty. The course and municipality registers supply those values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.ingest.model import build_model
from examlake.operators.joins import join_one_to_one
from examlake.operators.summaries import aggregate_reports, union_all
from examlake.quality.rules import quarantine_invalid_rows, count_duplicate_keys
from examlake.schema import MODEL
from examlake.session import run_concurrently
from examlake.sources.store import Draft, TableStore, open_tables, open_output_store
from examlake.sources.tables import MissingTableError, Tables

ENRICHMENT_COLUMNS = {"curso": ("modalidade", "qtd_vagas"), "municipio": ("idh",)}


def _join_register_values(
    name: str, existing_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Left join the register's values to the existing rows as the struct column `offered`."""
    (key,) = MODEL[name].key
    if count_duplicate_keys(register_df, [key]).first().violations:
        raise ValueError(f"The register for {name} lists some {key} more than once.")
    lookup_df = register_df.selectExpr(
        key, f"struct({', '.join(ENRICHMENT_COLUMNS[name])}) AS offered"
    )
    return join_one_to_one(existing_df, lookup_df, key, "left")


def _summarize_coverage(name: str, joined_df: DataFrame) -> DataFrame:
    reports = (
        {
            "tabela": f"'{name}'",
            "coluna": f"'{column}'",
            "kept": f"count({column})",
            "filled": f"count_if({column} IS NULL AND offered.{column} IS NOT NULL)",
            "missing": f"count_if({column} IS NULL AND offered.{column} IS NULL)",
        }
        for column in ENRICHMENT_COLUMNS[name]
    )
    return aggregate_reports(joined_df, reports)


def fill_from_registers(store: TableStore, registers: Tables) -> DataFrame:
    """Backfill nulls in the stored model from the `curso` and `municipio` tables in `registers`.

    Non-null values are never overwritten, no rows are inserted, and other tables are unchanged.
    Returns per-column counts of `kept`, `filled` and still `missing` values.
    """
    table_names = [name for name in ENRICHMENT_COLUMNS if name in registers]
    if not table_names:
        raise MissingTableError("The registers have neither curso nor municipio.")
    draft = Draft(store, keep_current=True)
    model = draft.stored()

    def backfill_table(name: str) -> DataFrame:
        joined_df = _join_register_values(name, model[name], registers[name])
        fill_exprs = {
            c: f"coalesce({c}, offered.{c}) AS {c}" for c in ENRICHMENT_COLUMNS[name]
        }
        draft.write(
            name,
            joined_df.selectExpr([fill_exprs.get(c, c) for c in model[name].columns]),
        )
        return _summarize_coverage(name, joined_df)

    reports = run_concurrently(store.spark, backfill_table, table_names)
    draft.publish()
    return union_all(reports.values())


def enrich_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a stored model's modality, seat count and development index from `data_dir`.

    An empty store is first initialized with the courses and municipalities from the release in
    `data_dir`, using the same validation and quarantine rules as a regular load.
    """
    tables = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir, "model")
    store.begin_with(
        lambda stage: quarantine_invalid_rows(
            build_model(tables, stage=stage), ENRICHMENT_COLUMNS
        )
    )
    return fill_from_registers(store, tables)
