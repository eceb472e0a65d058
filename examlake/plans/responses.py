"""Reconcile a stored response table with the stored answer vectors.

Responses are fully derived from a vector and its booklet, so a table with missing, stale or
orphaned rows can be repaired without the source release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.ingest.items import explode_responses
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import (
    ensure_splittable,
    limit_rows_per_file,
    size_tasks_for_rows,
)
from examlake.schema import ANSWER_VECTOR, RESPONSE
from examlake.sources.archive import open_all_tables
from examlake.sources.store import Draft, TableStore, open_output_store
from examlake.sources.tables import Tables

_REJECTION_REASON_EXPR = """CASE
    WHEN co_vetor IS NULL THEN 'not_null(co_vetor)' WHEN vectors > 1 THEN 'unique(co_vetor)'
    WHEN students = 0 THEN 'no student' WHEN students > 1 THEN 'several students'
END AS reason"""
_OUTCOME_EXPR = """CASE
    WHEN pair_rows = 0 THEN 'inserted' WHEN pair_rows = 1 AND copies = 1 THEN 'unchanged'
    ELSE 'updated'
END AS outcome"""
_REMOVAL_REASON_EXPR = """CASE
    WHEN expected THEN 'repeated' WHEN pair_expected THEN 'stale' ELSE 'no such answer'
END AS reason"""


def _judged_vectors(vectors: DataFrame, students: DataFrame) -> DataFrame:
    """Return distinct vectors with their row count (`copies`), booklet and rejection `reason`."""
    key_counts_df = (
        vectors.selectExpr(
            "co_vetor", "false AS is_student", "bigint(NULL) AS co_caderno"
        )
        .union(students.selectExpr("co_vetor", "true", "co_caderno"))
        .groupBy("co_vetor")
        .agg(
            F.expr("count_if(NOT is_student) AS vectors"),
            F.expr("count_if(is_student) AS students"),
            F.expr("max(co_caderno) AS co_caderno"),
        )
    )
    distinct_df = (
        vectors.groupBy(*ANSWER_VECTOR.columns)
        .agg(F.expr("count(*) AS copies"))
        .withColumn("content", F.xxhash64(*ANSWER_VECTOR.columns))
    )
    return join_dimension(
        distinct_df, key_counts_df, "co_vetor", "left", spread_by="content"
    ).selectExpr(*ANSWER_VECTOR.columns, "copies", "co_caderno", _REJECTION_REASON_EXPR)


def _compared(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare stored and expected responses per distinct row and per (vector, item) key.

    Exact duplicates are aggregated before the first shuffle, so only a key's distinct rows are
    sent to its partition.
    """
    key_window = "OVER (PARTITION BY co_vetor, co_item)"
    return (
        stored.selectExpr(*RESPONSE.columns, "false AS derived")
        .union(expected.selectExpr(*RESPONSE.columns, "true"))
        .groupBy(*RESPONSE.columns)
        .agg(
            F.expr("count_if(NOT derived) AS copies"),
            F.expr("any(derived) AS expected"),
        )
        .selectExpr(
            "*",
            f"sum(copies) {key_window} AS pair_rows",
            f"any(expected) {key_window} AS pair_expected",
        )
    )


def repair_responses(store: TableStore, model: Tables) -> DataFrame:
    """Rebuild the store's `resposta` from the model's vectors; return its rows with an `outcome`.

    A vector is valid if its ID appears exactly once in both `vetores` and `estudante`; the others
    are written to `rejected_vetores`. An item duplicated in a booklet uses its first position.
    Removed rows are appended to `rejected_resposta`, deduplicated with a count in `copies`. Other
    tables are preserved, and the operation is idempotent.

    Rows are counted before each step so that task count, not task size, grows with the model.
    """
    draft = Draft(store, keep_current=True)
    stored_tables = draft.stored()
    vectors_df = model["vetores"]
    students_df = model["estudante"].select("co_vetor", "co_caderno")
    positions_df = (
        model["composicao"]
        .where("co_item IS NOT NULL AND posicao > 0")
        .groupBy("co_caderno", "co_item")
        .agg(F.expr("min(posicao) AS posicao"))
    )
    with size_tasks_for_rows(store.spark, vectors_df.count() + students_df.count()):
        vectors_df = ensure_splittable(vectors_df, draft.stage, "given-vectors")
        students_df = ensure_splittable(students_df, draft.stage, "given-students")
        validation_df = draft.stage(_judged_vectors(vectors_df, students_df), "vectors")
        valid_df = validation_df.where("reason IS NULL")
        expected_count = explode_responses(valid_df, positions_df).count()
    with size_tasks_for_rows(
        store.spark, stored_tables[RESPONSE.name].count() + expected_count
    ):
        stored_df = ensure_splittable(
            stored_tables[RESPONSE.name], draft.stage, "given-responses"
        )
        # Repartition before exploding, since one file of vectors yields enough rows for many tasks.
        expected_df = explode_responses(valid_df.repartition("co_vetor"), positions_df)
        comparison_df = draft.stage(_compared(stored_df, expected_df), "compared")

    removed_df = comparison_df.selectExpr(
        *RESPONSE.columns, "copies - int(expected) AS copies", _REMOVAL_REASON_EXPR
    )
    write_quarantine = (
        draft.append if "rejected_resposta" in stored_tables else draft.write
    )
    write_quarantine("rejected_resposta", removed_df.where("copies > 0"))
    draft.write_all(
        {
            RESPONSE.name: RESPONSE.conform(comparison_df.where("expected")),
            "rejected_vetores": validation_df.where("reason IS NOT NULL").drop(
                "co_caderno"
            ),
        }
    )
    draft.publish()
    return comparison_df.where("expected").selectExpr(*RESPONSE.columns, _OUTCOME_EXPR)


def backfill_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert responses from the vectors in `data_dir`, removing duplicate and orphaned rows.

    An empty store is seeded with a copy of `resposta` from `data_dir`. To repair a loaded model in
    place, pass its directory as both `data_dir` and `output_dir`.
    """
    model = open_all_tables(spark, data_dir)
    store = open_output_store(spark, output_dir, "responses")
    with limit_rows_per_file(spark):
        store.begin_with(
            lambda _: {RESPONSE.name: RESPONSE.conform(model[RESPONSE.name])}
        )
    return repair_responses(store, model)
