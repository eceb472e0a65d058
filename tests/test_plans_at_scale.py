"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from examlake.analytics import queries as analytics
from examlake.analytics.equivalent_sql import PROFICIENCY_BY_REGION
from examlake.ingest import queries as ingest
from examlake.operators.dedupe import resolve_duplicate_keys
from examlake.operators.sizing import input_bytes
from examlake.plans import responses
from examlake.plans.catalog import copy_to_catalog
from examlake.plans.scripts import STANDARD_LISTINGS, run_sql, split_statements
from examlake.psychometrics import queries as psychometrics
from examlake.sources.store import open_tables
from examlake.streaming.figures import score_regions
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize(
    "query, pushed, columns",
    [
        (
            analytics.high_scores,
            "GreaterThanOrEqual(nt_ger,70.0)",
            "co_nota:bigint,nt_ger:double",
        ),
        (analytics.score_histogram, "LessThanOrEqual(nt_ger,100.0)", "nt_ger:double"),
        (
            analytics.students_above_proficiency,
            "GreaterThan(proficiencia,1.5)",
            "co_estudante:bigint,co_nota:bigint",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of, query, pushed, columns
):
    plan = plan_of(query(spark, small_dir))
    assert pushed in plan and f"struct<{columns}>" in plan


def test_ingest_prunes_unused_raw_columns(spark, small_dir, plan_of):
    assert "co_categad" not in plan_of(ingest.build_courses(spark, small_dir))
    assert "ds_vt" not in plan_of(ingest.build_scores(spark, small_dir))


def test_unused_row_number_adds_no_shuffle(spark, small_dir, as_if_large, plan_of):
    assert "Exchange" not in plan_of(
        ingest.build_students(spark, small_dir).select("co_curso")
    )


def test_small_dimension_joins_do_not_shuffle_students(spark, small_dir, plan_of):
    assert "partitioning" not in plan_of(
        analytics.student_institution(spark, small_dir)
    )


def test_tiny_tables_are_broadcast_with_auto_broadcast_disabled(
    spark, small_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(analytics.municipalities_in_region(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_skewed_join_to_large_course_table_is_salted(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(analytics.student_institution(spark, awkward_dir))
    assert set(re.findall(r"hashpartitioning\(co_curso, (\w+)", plan)) == {"_salt"}


@pytest.mark.parametrize(
    "query", [analytics.proficiency_by_region, analytics.median_score_by_region]
)
def test_large_queries_avoid_single_partition_and_broadcast_only_hot_keys(
    spark, small_dir, as_if_large, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    broadcasts = re.findall(r"\) BroadcastExchange\n(.*)", plan)
    assert set(broadcasts) <= {"Input [2]: [_hot, _salts]"}
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_estimate_proficiency_uses_one_vectorized_udf_and_no_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(psychometrics.estimate_proficiency(spark, small_dir))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_bucketed_student_score_join_avoids_shuffle(
    spark, small_dir, as_if_large, plan_of
):
    assert copy_to_catalog(spark, small_dir, "exam", buckets=4).count() == 6
    regions_df = analytics.proficiency_by_region(spark, "catalog:exam")
    assert "hashpartitioning(co_nota" not in plan_of(regions_df)
    assert_matches_sql(regions_df, PROFICIENCY_BY_REGION, small_dir, ordered=True)


def test_aqe_splits_skewed_course_partition_in_sql_listing(
    spark, as_if_large, configure, plan_of
):
    # Spark's default skew threshold is 256 MB; scale the settings down for a small table.
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", 32)
    ids_df = spark.range(0, 60_000, 1, 8)
    tables = {
        "estudante": ids_df.selectExpr(
            "xxhash64(id) co_estudante", "IF(id % 3 = 0, 7, id) co_curso"
        ),
        "curso": ids_df.selectExpr(
            "id AS co_curso", "'EAD' AS modalidade", "id AS co_ies"
        ),
        "ies": ids_df.selectExpr("id AS co_ies", "1 AS co_categad"),
    }
    listing_df = run_sql(spark, tables, split_statements(STANDARD_LISTINGS)[2])
    assert listing_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in plan_of(listing_df)


def test_score_batch_join_does_not_reshuffle_students(
    spark, small_dir, as_if_large, plan_of
):
    model = open_tables(spark, small_dir)
    with score_regions(model) as regions_df:
        plan = plan_of(model["notas"].join(regions_df, "co_nota")).partition(
            "InMemoryRelation"
        )[0]
    assert "InMemoryTableScan" in plan and plan.count("Exchange") == 1


def test_narrow_projection_of_large_fact_table_is_not_broadcast(
    spark, medium_dir, as_if_large, configure, plan_of
):
    scores_df = open_tables(spark, medium_dir)["notas"]
    configure("spark.sql.autoBroadcastJoinThreshold", input_bytes(scores_df) - 1)
    assert "Broadcast" not in plan_of(
        analytics.students_above_proficiency(spark, medium_dir)
    )


def test_score_answers_avoids_explode_and_shuffle(spark, small_dir, plan_of):
    plan = plan_of(psychometrics.score_answers(spark, small_dir))
    assert not re.search("Generate|Exchange", plan)


@pytest.mark.parametrize("content", ["0", "id"], ids=["exact copies", "different rows"])
def test_deduplication_with_hot_key_keeps_partitions_balanced(
    spark, as_if_large, plan_of, content
):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"IF(id % 3 = 0, {content}, id) AS content"
    )
    resolved_df = resolve_duplicate_keys(df, "key")
    assert re.search(
        r"LeftAnti.*hashpartitioning\(key, 8\)", plan_of(resolved_df), re.DOTALL
    )
    result = resolved_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (result.copies.sum(), result.wins.sum()) == (30_000, 20_001)
    assert result.task.value_counts().max() <= 1.5 * 30_000 / 8


@pytest.mark.parametrize("students", [400, 2400])
def test_backfill_partition_size_stays_bounded_as_input_grows(
    spark, configure, monkeypatch, tmp_path, students
):
    configure("spark.examlake.taskRows", 500)
    vector_ids = range(students)
    item_ids = range(1, 5)
    answer = {"alternativa_marcada": "A", "acerto": 1, "status": "OK"}
    vector = {"ds_vt_esc_obj": "AAAA", "ds_vt_ace_obj": "1111"}
    response_keys = [
        (vector_id, item_id) for vector_id in vector_ids for item_id in (1, 2)
    ] + [(0, 1)] * students
    tables = {
        "estudante": [
            {"co_vetor": vector_id, "co_caderno": 1} for vector_id in vector_ids
        ],
        "vetores": [{"co_vetor": vector_id, **vector} for vector_id in vector_ids],
        "composicao": [
            {"co_caderno": 1, "co_item": item_id, "posicao": item_id}
            for item_id in item_ids
        ],
        "resposta": [
            {"co_vetor": vector_id, "co_item": item_id, **answer}
            for vector_id, item_id in response_keys
        ],
    }
    max_partition_sizes = []

    def track_partition_sizes(step):
        def wrapper(*inputs):
            result = step(*inputs)
            for df in (*inputs, result):
                partition_ids = (
                    df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
                )
                max_partition_sizes.append(partition_ids.value_counts().max())
            return result

        return wrapper

    for step_name in ("_judged_vectors", "_compared"):
        monkeypatch.setattr(
            responses, step_name, track_partition_sizes(getattr(responses, step_name))
        )
    original_conf = spark.conf.getAll
    backfilled_df = responses.backfill_responses(spark, write_tables(tmp_path, tables))
    assert len(max_partition_sizes) == 6 and max(max_partition_sizes) <= 2 * 500
    assert spark.conf.getAll == original_conf
    outcomes = dict.fromkeys(response_keys, "unchanged") | {(0, 1): "updated"}
    assert collect_sorted_rows(backfilled_df) == [
        (
            vector_id,
            item_id,
            *answer.values(),
            outcomes.get((vector_id, item_id), "inserted"),
        )
        for vector_id in vector_ids
        for item_id in item_ids
    ]
