"""Load a release into the eleven tables of the model."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from examlake import __version__
from examlake.analytics.aggregates import proficiency_by_region
from examlake.ingest.model import build_model
from examlake.operators.joins import join_one_to_one
from examlake.operators.summaries import create_inline_table, union_all
from examlake.quality.keys import find_duplicate_key
from examlake.quality.rules import (
    LOAD_VALIDATION_RULES,
    quarantine_invalid_rows,
    count_violations,
    quarantine_name,
)
from examlake.schema import ITEM, MODEL
from examlake.session import run_concurrently
from examlake.sources.files import Location, fingerprint
from examlake.sources.release import open_release
from examlake.sources.store import Draft, TableStore, open_output_store
from examlake.sources.tables import Tables

log = logging.getLogger(__name__)

# These tables share their ID sequence with `estudante`, so its uniqueness check covers them.
_STUDENT_KEYED_TABLES = ("notas", "vetores", "resposta")


class DuplicateKeyError(ValueError):
    """Raised when a table about to be written contains a duplicate primary key."""


class NothingToResumeError(ValueError):
    """Raised when a store has no resumable load for a release."""


class ReleaseLoad:
    """Load a release, given as delimited files or raw tables, into a store.

    Readers see the previous model until `publish`. If the load is interrupted before that, a retry
    with the same release and store reuses the completed tables. IDs are record numbers, so they
    are consistent across tables written by different attempts.
    """

    def __init__(
        self,
        store: TableStore,
        release_dir: str,
        with_responses: bool = False,
        encoding: str = "UTF-8",
        strict: bool = False,
    ) -> None:
        release = open_release(store.spark, release_dir, encoding)
        self._spark = store.spark
        options = {
            "release": Location(store.spark, release_dir).path,
            "load": {
                "with_responses": with_responses,
                "encoding": encoding,
                "strict": strict,
            },
        }
        input_fingerprint = fingerprint(
            release.fingerprint, with_responses, __version__
        )
        self._draft = Draft(store, input_fingerprint, options=options)
        self._strict = strict
        self._raw = release.read(self._draft.stage)
        self._candidates = build_model(self._raw, with_responses, self._draft.stage)
        self._rows: dict[str, int] = {}

    @cached_property
    def violations(self) -> list[Row]:
        """The number of rows that a write would reject, per load validation rule."""
        # Counting student violations needs no IDs, so a rejected release is never shuffled.
        tables = ChainMap(
            {"estudante": build_model(self._raw)["estudante"]}, self._candidates
        )
        reports = run_concurrently(
            self._spark,
            lambda name: count_violations(tables[name], LOAD_VALIDATION_RULES[name]),
            LOAD_VALIDATION_RULES,
        )
        return (
            union_all(reports.values())
            .select("tabela", "coluna", "violations")
            .collect()
        )

    def run(self) -> Tables | None:
        """Write and publish all tables. In strict mode, abort and return None on any violation."""
        if self._strict and (
            failed_rules := [rule for rule in self.violations if rule.violations]
        ):
            reason = ", ".join(f"{rule.tabela}.{rule.coluna}" for rule in failed_rules)
            self._draft.abandon(f"The release breaks the rules of {reason}.")
            log.warning(
                "The release breaks the rules of %s; nothing was published.", reason
            )
            return None
        self.write()
        return self.publish()

    def write(self, table_names: Iterable[str] = MODEL) -> None:
        """Check key uniqueness for the given tables, then write their valid and rejected rows.

        Rejecting a row does not cascade to other tables or reassign IDs. Rows with orphaned
        foreign keys are not rejected; `examlake.quality` reports them.
        """
        table_names = list(table_names)
        self._require_unique_keys(
            name for name in table_names if name not in _STUDENT_KEYED_TABLES
        )
        self._rows |= self._draft.write_and_count(
            quarantine_invalid_rows(self._candidates, table_names)
        )

    def publish(self) -> Tables:
        """Atomically replace the previous model with the written tables."""
        return self._draft.publish()

    def summary(self) -> DataFrame:
        """Return the stored (`linhas`) and `rejected` row counts for each written table."""
        row_counts = self._rows
        summary_rows = (
            (n, row_counts[n], row_counts.get(quarantine_name(n), 0))
            for n in MODEL
            if n in row_counts
        )
        return create_inline_table(
            self._spark, summary_rows, "tabela string, linhas bigint, rejected bigint"
        )

    def _require_unique_keys(self, table_names: Iterable[str]) -> None:
        def select_keys(name: str) -> DataFrame:
            return self._candidates[name].select(*MODEL[name].key)

        if duplicate := find_duplicate_key(
            run_concurrently(self._spark, select_keys, table_names)
        ):
            table, key = duplicate
            raise DuplicateKeyError(f"{table} holds the key {key} twice.")


def response_summary(model: Tables) -> DataFrame:
    """Summarise a loaded model's stored responses per item, including quarantined items."""
    item_dfs = (
        model[name].select("co_item")
        for name in (ITEM.name, quarantine_name(ITEM.name))
    )
    return (
        model["resposta"]
        .unionByName(union_all(item_dfs), allowMissingColumns=True)
        .groupBy("co_item")
        .agg(
            F.expr("count(co_vetor) AS responses"),
            F.expr("count_if(acerto = 1) AS correct"),
            F.expr("count(co_vetor) - count(acerto) AS unscored"),
            F.expr("count_if(status <> 'OK') AS invalid"),
            F.expr("max(IF(acerto = 1, co_vetor, NULL)) AS last_vetor"),
        )
    )


def load_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    with_responses: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Replace the stored model with a release, quarantining invalid rows; return the row counts."""
    store = open_output_store(spark, output_dir, "model")
    load = ReleaseLoad(store, release_dir, with_responses, encoding)
    load.run()
    return load.summary()


def load_release_with_responses(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load a release with one response row per student and item; return the totals per item."""
    store = open_output_store(spark, output_dir, "model")
    return response_summary(ReleaseLoad(store, release_dir, True, encoding).run())


def resume_release_load(
    spark: SparkSession, release_dir: str, output_dir: str
) -> DataFrame:
    """Resume an interrupted load; return each student with their stored score and answer vector.

    The latest load of this release resumes with its original options, including strict mode. A
    load that failed validation can't be resumed. The three joined tables may come from different
    attempts, so the result shows that their keys are consistent.
    """
    store = TableStore(spark, output_dir)
    release_path = Location(spark, release_dir).path
    latest_draft = next(
        (v for v in store.drafts() if store.job(v).get("release") == release_path), None
    )
    if latest_draft is None:
        raise NothingToResumeError(
            f"{output_dir} holds no unfinished load of {release_dir}."
        )
    is_resumable = latest_draft in store.unfinished()
    model = (
        ReleaseLoad(store, release_dir, **store.job(latest_draft)["load"]).run()
        if is_resumable
        else None
    )
    if model is None:
        raise NothingToResumeError(
            f"{release_dir} was refused, as it breaks the model's rules."
        )
    student_scores_df = join_one_to_one(model["estudante"], model["notas"], "co_nota")
    joined_df = join_one_to_one(student_scores_df, model["vetores"], "co_vetor")
    return joined_df.select(
        "co_estudante", "co_curso", "nu_ano", "nt_ger", "ds_vt_ace_obj"
    )


def load_release_strict(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    with_responses: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Replace the stored model only if the release passes validation; return violation counts."""
    store = open_output_store(spark, output_dir, "model")
    load = ReleaseLoad(store, release_dir, with_responses, encoding, strict=True)
    published = load.run() is not None
    ddl = "tabela string, coluna string, violations bigint, published boolean"
    return create_inline_table(
        spark, [(*rule, published) for rule in load.violations], ddl
    )


def release_to_region_proficiency(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Return proficiency by region from a trial load of only the five required tables."""
    store = open_output_store(spark, output_dir, "trial-model")
    load = ReleaseLoad(store, release_dir, encoding=encoding)
    load.write(["uf", "municipio", "curso", "notas", "estudante"])
    return proficiency_by_region(load.publish())
