"""Store multiple exam editions in one model.

Each load assigns student and item IDs from 1, and every edition has its own booklet 1. To avoid key
collisions, an appended release's IDs are offset past all existing ones, including orphaned foreign
keys. States, municipalities, institutions and courses keep their official codes as natural keys,
and only new ones are inserted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake import __version__
from examlake.analytics.links import (
    STATE_JOIN_PATH,
    join_dimensions,
    scored_students,
    with_scores,
)
from examlake.ingest.model import build_model
from examlake.operators.joins import (
    join_dimension,
    join_one_to_one,
    join_dimension_chain,
)
from examlake.operators.ordering import rank_by_position
from examlake.operators.summaries import create_inline_table, union_all
from examlake.quality.rules import quarantine_invalid_rows, quarantine_name
from examlake.schema import MODEL, NAME_SHEET, RAW_COURSES, RAW_ITEMS, RAW_RESULTS
from examlake.session import Stage, run_concurrently
from examlake.sources.archive import open_all_tables
from examlake.sources.files import fingerprint
from examlake.sources.release import open_release
from examlake.sources.store import (
    Draft,
    NothingPublishedError,
    TableStore,
    open_output_store,
)
from examlake.sources.tables import LazyTables, Tables

log = logging.getLogger(__name__)

EDITIONS_TABLE = "editions"

_SHARED_TABLES = ("uf", "municipio", "ies", "curso")
# Maps each offset name to the ID columns it applies to.
_ID_COLUMNS = {
    "student_offset": ("co_estudante", "co_nota", "co_vetor"),
    "item_offset": ("co_item",),
    "booklet_offset": ("co_caderno",),
}


class Edition(NamedTuple):
    """A row of the `editions` table: an appended release and its ID offsets."""

    edition: int
    digest: str
    records: int
    student_offset: int
    item_offset: int
    booklet_offset: int


_EDITION_DDL = ", ".join(
    f"{f} {'string' if f == 'digest' else 'bigint'}" for f in Edition._fields
)


class UnknownEditionError(ValueError):
    """Raised when a model has no appended edition with the requested number."""


def list_editions(model: Tables) -> list[Edition]:
    """Return the appended editions, oldest first. Data that predates them is edition 0."""
    return (
        sorted(Edition(*row) for row in model[EDITIONS_TABLE].collect())
        if EDITIONS_TABLE in model
        else []
    )


def _edition_number(table_name: str, editions: Sequence[Edition]) -> Column:
    """Derive each row's edition from its key range. Applies only to edition-specific tables."""
    key = MODEL[table_name].key[0]
    edition_col = F.lit(0)
    offset_name = next(
        offset_name for offset_name, columns in _ID_COLUMNS.items() if key in columns
    )
    for edition in editions:
        edition_col = F.when(
            F.col(key) > getattr(edition, offset_name), edition.edition
        ).otherwise(edition_col)
    return edition_col.cast("bigint")


def _fingerprint_release(release: Tables) -> tuple[str, dict[str, int]]:
    """Return a content hash independent of file format and row order, and per-table row counts."""
    checksum_dfs = []
    for table in (RAW_COURSES, RAW_RESULTS, RAW_ITEMS, NAME_SHEET):
        if table.name in release:
            fields = ", ".join(f"coalesce({name}, '')" for name in table.fields)
            # Ignore empty spreadsheet rows, since they are dropped when the sheet is saved as text.
            df = release[table.name].where(
                f"{table != NAME_SHEET} OR concat({fields}) <> ''"
            )
            checksum_expr = f"sum(CAST(xxhash64({fields}) AS DECIMAL(28))) AS total"
            checksum_dfs.append(
                df.selectExpr(
                    f"'{table.name}' AS name", "count(*) AS records", checksum_expr
                )
            )
    table_stats = sorted(map(tuple, union_all(checksum_dfs).collect()))
    return fingerprint(table_stats), {
        name: row_count for name, row_count, _ in table_stats
    }


def _compute_id_offsets(model: Tables) -> dict[str, int]:
    """Return each offset as the maximum of its ID columns across the model, floored at 0."""
    max_id_dfs = [
        model[name].selectExpr(
            f"'{offset_name}' AS kind", f"coalesce(max({column}), 0) AS highest"
        )
        for name, table in MODEL.items()
        for offset_name, columns in _ID_COLUMNS.items()
        for column in columns
        if name in model and column in table.types
    ]
    offsets = dict.fromkeys(_ID_COLUMNS, 0)
    for offset_name, max_id in union_all(max_id_dfs).collect() if max_id_dfs else ():
        offsets[offset_name] = max(offsets[offset_name], max_id)
    return offsets


def _build_rows_to_append(
    existing: Tables, incoming: Tables, edition: Edition, stage: Stage
) -> Tables:
    """Return valid and quarantined rows with offset IDs, skipping existing shared-table keys."""
    ranked_df = rank_by_position(
        incoming["caderno"].select("co_caderno"), "co_caderno", "rank"
    )
    booklet_ranks_df = stage(ranked_df, "booklet-ranks")
    id_exprs = {"co_caderno": f"rank + {edition.booklet_offset}L"} | {
        name: f"{name} + {getattr(edition, offset_name)}L"
        for offset_name in ("student_offset", "item_offset")
        for name in _ID_COLUMNS[offset_name]
    }

    def remap_ids(name: str) -> DataFrame:
        df, table = incoming[name], MODEL[name]
        if "co_caderno" in table.types:
            df = join_dimension(
                df, booklet_ranks_df, "co_caderno", spread_by=table.key[-1]
            )
        return df.selectExpr(*(f"{id_exprs.get(c, c)} AS {c}" for c in table.columns))

    validated = quarantine_invalid_rows(LazyTables.of(MODEL, remap_ids), MODEL)

    def select_new_rows(name: str) -> DataFrame:
        if name not in MODEL:
            return validated[name].withColumn(
                "edition", F.lit(edition.edition).cast("bigint")
            )
        if name in _SHARED_TABLES and name in existing:
            (key,) = MODEL[name].key
            return join_one_to_one(
                validated[name], existing[name].select(key), key, "left_anti"
            )
        return validated[name]

    return LazyTables.of(validated, select_new_rows)


def append_edition(
    store: TableStore,
    release_dir: str,
    with_responses: bool = False,
    encoding: str = "UTF-8",
) -> tuple[Tables, Edition]:
    """Atomically append a release to the stored model; return the model and the release's edition.

    Existing files are never rewritten. Rows that fail load validation are appended to
    `rejected_<table>` with their `reason` and `edition`. Releases are identified by content hash,
    so the append is idempotent, even from another directory or format. An interrupted append
    resumes, reusing its completed tables. If a concurrent job commits first, the append fails
    without modifying the model.
    """
    release = open_release(store.spark, release_dir, encoding)
    base_version = store.current()
    input_fingerprint = fingerprint(
        release.fingerprint, base_version, with_responses, __version__
    )
    draft = Draft(store, input_fingerprint, keep_current=True, base=base_version)
    existing = draft.stored()
    raw_tables = release.read(draft.stage)
    editions = list_editions(existing)

    scans = {_fingerprint_release: raw_tables, _compute_id_offsets: existing}
    results = run_concurrently(store.spark, lambda scan: scan(scans[scan]), scans)
    (digest, row_counts), offsets = (
        results[_fingerprint_release],
        results[_compute_id_offsets],
    )
    if matching_edition := next(
        (edition for edition in editions if edition.digest == digest), None
    ):
        draft.abandon(f"The release is edition {matching_edition.edition}.")
        log.info(
            "The model already holds this release, as edition %d.",
            matching_edition.edition,
        )
        return existing, matching_edition
    if max(offsets.values()) + max(row_counts.values()) >= 2**63:
        draft.abandon("The ids would overflow.")
        raise OverflowError(
            f"The stored ids leave no room for the release's: {offsets}"
        )

    edition_number = editions[-1].edition + 1 if editions else 1
    edition = Edition(edition_number, digest, row_counts[RAW_RESULTS.name], **offsets)
    incoming = build_model(raw_tables, with_responses, draft.stage)
    draft.append_all(_build_rows_to_append(existing, incoming, edition, draft.stage))
    draft.append(
        EDITIONS_TABLE, create_inline_table(store.spark, [edition], _EDITION_DDL)
    )
    return draft.publish(), edition


def linked_students(model: Tables, edition: Edition) -> DataFrame:
    """Return all students with values from related tables; `appended` flags those in `edition`."""
    students_df = join_dimensions(
        model, "estudante", ("curso", "ies", "municipio", "uf"), "left"
    )
    vector_counts_df = (
        model["vetores"].groupBy("co_vetor").agg(F.expr("count(*) AS vectors"))
    )
    last_items_df = (
        model["composicao"]
        .groupBy("co_caderno")
        .agg(F.expr("max(co_item) AS last_item"))
    )
    for join_key, lookup_df in (
        ("co_caderno", last_items_df),
        ("co_vetor", vector_counts_df),
    ):
        students_df = join_dimension(
            students_df, lookup_df, join_key, "left", spread_by="co_estudante"
        )
    first_id = edition.student_offset + 1
    last_id = edition.student_offset + edition.records
    return with_scores(model, students_df, "left").selectExpr(
        "co_estudante",
        "co_curso",
        "co_caderno",
        "co_nota",
        "co_vetor",
        f"co_estudante BETWEEN {first_id} AND {last_id} AS appended",
        "nt_ger",
        "co_categad",
        "regiao",
        "coalesce(vectors, 0L) AS vectors",
        "last_item",
    )


def append_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    with_responses: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Append a release as a new edition and return all students joined to their related tables.

    An empty store is first initialized with a copy of any model tables in `release_dir`.
    """

    def load_initial_tables(_: Stage) -> Tables:
        source_tables: Tables = {}
        with suppress(NothingPublishedError):
            source_tables = open_all_tables(spark, release_dir)
        return LazyTables.of(
            MODEL.keys() & source_tables,
            lambda name: MODEL[name].conform(source_tables[name]),
        )

    store = open_output_store(spark, output_dir, "model")
    store.begin_with(load_initial_tables)
    return linked_students(
        *append_edition(store, release_dir, with_responses, encoding)
    )


def withdraw_edition(spark: SparkSession, model_dir: str, edition: int) -> DataFrame:
    """Delete an appended edition from a stored model so that a corrected release can replace it.

    Its students, items, booklets and quarantined rows are deleted atomically. Shared dimensions
    are retained, since other editions may reference them. Returns the remaining (`linhas`) and
    `removed` row counts per table. No file is rewritten unless a later job has merged the edition's
    rows with others.
    """
    draft = Draft(TableStore(spark, model_dir), keep_current=True)
    existing = draft.stored()
    editions = list_editions(existing)
    if edition not in (entry.edition for entry in editions):
        raise UnknownEditionError(f"{model_dir} has no appended edition {edition}.")
    per_edition_tables = [name for name in MODEL if name not in _SHARED_TABLES]
    edition_cols = {
        name: _edition_number(name, editions) for name in per_edition_tables
    }
    for name in (EDITIONS_TABLE, *map(quarantine_name, MODEL)):
        if name in existing and "edition" in existing[name].columns:
            edition_cols[name] = F.col("edition")

    def delete_edition_rows(name: str) -> tuple[int, int]:
        return draft.remove_rows(name, edition_cols[name] == edition)

    counts = run_concurrently(spark, delete_edition_rows, edition_cols)
    draft.publish()
    ddl = "tabela string, linhas bigint, removed bigint"
    return create_inline_table(
        spark, ((name, *counts[name]) for name in per_edition_tables), ddl
    )


def compare_editions(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return student count, mean score and edition-over-edition `change` by region and edition."""
    model = open_all_tables(spark, model_dir)
    agg_exprs = (
        "count(*) AS students",
        "count(nt_ger) AS scored",
        "sum(nt_ger) AS points",
    )
    course_totals_df = (
        scored_students(model)
        .groupBy(
            "co_curso",
            _edition_number("estudante", list_editions(model)).alias("edition"),
        )
        .agg(*map(F.expr, agg_exprs))
    )
    dimensions = {
        MODEL[name].key[0]: model[name].drop("nome") for name in STATE_JOIN_PATH
    }
    previous_mean = F.lag("mean_score").over(
        Window.partitionBy("regiao").orderBy("edition")
    )
    return (
        join_dimension_chain(course_totals_df, dimensions, spread_by=None)
        .groupBy("regiao", "edition")
        .agg(
            F.expr("sum(students) AS students"),
            F.expr("try_divide(sum(points), sum(scored)) AS mean_score"),
        )
        .withColumn("change", F.col("mean_score") - previous_mean)
        .orderBy("regiao", "edition")
    )
