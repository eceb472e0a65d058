"""Tests for the stored outputs and idempotency of multi-step jobs."""

import re
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from examlake.analytics import equivalent_sql as sql
from examlake.analytics.queries import sorted_score_listing
from examlake.ingest.flat import flatten
from examlake.operators.summaries import create_inline_table
from examlake.plans import (
    courses,
    dashboard,
    demo,
    enrichment,
    flat,
    report,
    responses,
    scripts,
)
from examlake.quality.rules import audit, check_row_rules
from examlake.schema import FLAT, MODEL, MissingColumnsError
from examlake.sources.store import TableStore, open_tables
from tests.awkward_tables import write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
    run_duckdb,
)


def read_in_file_order(df):
    paths = sorted(unquote(urlparse(path).path) for path in df.inputFiles())
    return pa.concat_tables(map(pq.read_table, paths))


@pytest.fixture(scope="module")
def demo_model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("demo"))
    demo.create_demo_model(spark, model_dir, students=2000)
    return open_tables(spark, model_dir)


def test_upsert_courses_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = courses.upsert_courses(spark, awkward_dir, str(tmp_path))
    second_run = courses.upsert_courses(spark, awkward_dir, str(tmp_path))
    stored = open_tables(spark, tmp_path)
    assert "updated" in {row.outcome for row in first_run.collect()}
    assert {row.outcome for row in second_run.collect()} == {"unchanged"}
    assert collect_sorted_rows(stored["curso"]) == collect_sorted_rows(
        first_run.drop("outcome")
    )
    rejected = stored["rejected_curso"].collect()
    assert rejected and all(None in (row.co_ies, row.co_municipio) for row in rejected)


def test_add_placeholder_courses_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = courses.add_placeholder_courses(spark, awkward_dir, str(tmp_path))
    second_run = courses.add_placeholder_courses(spark, awkward_dir, str(tmp_path))
    assert not first_run.where("placeholder").isEmpty()
    assert collect_sorted_rows(second_run) == collect_sorted_rows(first_run)
    assert set(first_run.inputFiles()) <= set(second_run.inputFiles())


def test_merge_clears_placeholder_flag_only_for_courses_in_release(spark, tmp_path):
    release = {
        "results_raw": [{"file_pos": pos, "co_curso": str(pos)} for pos in (1, 2, 3)],
        "courses_raw": [
            {"file_pos": 1, "co_curso": "2", "co_ies": "7", "co_munic_curso": "8"}
        ],
        "curso": [{"co_curso": 1, "co_ies": 1, "co_municipio": 1}],
    }
    tables = open_tables(spark, write_tables(tmp_path / "in", release))
    store = TableStore(spark, tmp_path / "model")
    store.replace({"curso": tables["curso"]})
    courses.insert_placeholders(store, tables["results_raw"])
    courses.merge_courses(store, tables["courses_raw"])
    courses_df = store.read()["curso"].select("co_curso", "co_ies", "placeholder")
    assert collect_sorted_rows(courses_df) == [
        (1, 1, False),
        (2, 7, False),
        (3, None, True),
    ]


def test_enrichment_only_fills_nulls(spark, tmp_path):
    def create_courses_df(*rows):
        return create_inline_table(spark, rows, MODEL["curso"].ddl)

    store = TableStore(spark, tmp_path)
    store.replace(
        {
            "curso": create_courses_df((1, "EAD", None, 1, 1), (2, None, None, 1, 1)),
            "uf": create_courses_df(),
        }
    )
    register_df = create_courses_df((1, "Presencial", 80, 9, 9), (3, "EAD", 40, 9, 9))
    coverage_df = enrichment.fill_from_registers(store, {"curso": register_df})
    assert collect_sorted_rows(coverage_df) == [
        ("curso", "modalidade", 1, 0, 1),
        ("curso", "qtd_vagas", 0, 1, 1),
    ]
    with pytest.raises(ValueError, match="more than once"):
        enrichment.fill_from_registers(store, {"curso": register_df.union(register_df)})
    assert collect_sorted_rows(store.read()["curso"]) == [
        (1, "EAD", 80, 1, 1),
        (2, None, None, 1, 1),
    ]
    assert "uf" in store.read()


def test_normalize_flat_loads_or_rejects_every_row(spark, awkward_dir, tmp_path):
    flat.normalize_flat(spark, awkward_dir, str(tmp_path))
    stored = open_tables(spark, tmp_path)
    export_df = open_tables(spark, awkward_dir)[FLAT.name]
    rejected_counts = dict(
        stored["rejected_student_flat"].groupBy("reason").sum("copies").collect()
    )
    assert (
        rejected_counts["not_null(co_estudante)"]
        == export_df.where("co_estudante IS NULL").count()
    )
    assert (
        stored["estudante"].count() + sum(rejected_counts.values()) == export_df.count()
    )


def test_normalize_flat_file_reads_delimited_export(spark, tmp_path):
    student = {
        "co_estudante": "1",
        "co_uf": "35",
        "uf_nome": "São Paulo",
        "regiao": "Sudeste",
    }
    lines = [
        ";".join(FLAT.columns),
        ";".join(student.get(name, "") for name in FLAT.columns),
    ]
    (tmp_path / "flat.csv").write_text("\n".join(lines), "latin-1")
    flat.normalize_flat_file(spark, str(tmp_path / "flat.csv"), str(tmp_path / "model"))
    assert open_tables(spark, tmp_path / "model")["uf"].collect() == [
        (35, "São Paulo", "Sudeste")
    ]


def test_normalize_raises_on_missing_columns(spark, awkward_dir, tmp_path):
    export_df = open_tables(spark, awkward_dir)[FLAT.name].drop("idh")
    with pytest.raises(MissingColumnsError, match="idh"):
        flat.normalize(TableStore(spark, tmp_path), export_df)


def test_flatten_normalize_round_trip_preserves_referenced_rows(
    spark, demo_model, tmp_path
):
    flat_df = flatten(demo_model)
    assert flat_df.dtypes == list(FLAT.types.items())
    for name, restored_df in flat.normalize(
        TableStore(spark, tmp_path), flat_df
    ).items():
        assert restored_df.dtypes == demo_model[name].dtypes
        if name in ("uf", "municipio", "ies"):
            assert set(restored_df.collect()) <= set(demo_model[name].collect())
        else:
            assert collect_sorted_rows(restored_df) == collect_sorted_rows(
                demo_model[name]
            )


def test_demo_model_passes_audit(demo_model):
    assert {name: demo_model[name].count() for name in MODEL} == {
        **{
            "uf": 9,
            "municipio": 11,
            "ies": 5,
            "curso": 15,
            "caderno": 2,
            "item_prova": 5,
        },
        **{
            "notas": 2000,
            "vetores": 2000,
            "estudante": 2000,
            "composicao": 10,
            "resposta": 10_000,
        },
    }
    assert len({row.regiao for row in demo_model["uf"].collect()}) == 5
    assert {row.violations for row in audit(demo_model).collect()} == {0}
    answers_df = (
        demo_model["resposta"]
        .select("alternativa_marcada", "acerto", "status")
        .distinct()
    )
    assert collect_sorted_rows(answers_df) == [
        (choice, int(choice == "A"), "OK") for choice in "ABCDE"
    ]


def test_seeded_demo_model_matches_source_student_count(spark, medium_dir):
    roster = (
        demo.seed_demo_model(spark, medium_dir).toPandas().sort_values("co_estudante")
    )
    ids = list(range(1, open_tables(spark, medium_dir)["estudante"].count() + 1))
    assert (
        list(roster.co_estudante)
        == list(roster.co_nota)
        == list(roster.co_vetor)
        == ids
    )
    assert list(roster.co_caderno) == [student_id % 2 + 1 for student_id in ids]
    assert set(zip(roster.tp_inscricao, roster.tp_pr_ger, roster.responses)) == {
        ("A", "N", 5)
    }
    for column, values in (
        ("tp_sexo", "MF"),
        ("nu_idade", range(22, 43)),
        ("co_curso", range(100, 1501, 100)),
    ):
        frequencies = (
            roster[column].value_counts(normalize=True, dropna=False).to_dict()
        )
        assert frequencies == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), rel=0.2
        )
    for column, low, high in (("proficiencia", 300, 800), ("nt_ger", 40, 90)):
        assert roster[column].between(low, high).all()
        assert (roster[column] == roster[column].round(2)).all()
        assert roster[column].mean() == pytest.approx((low + high) / 2, rel=0.02)
    assert abs(roster.proficiencia.corr(roster.nt_ger)) < 0.05


def test_score_listing_is_sorted_across_part_files(spark, awkward_dir, as_if_large):
    listing_df = sorted_score_listing(spark, awkward_dir)
    assert len(listing_df.inputFiles()) > 1
    assert read_in_file_order(listing_df)["linha"].to_pylist() == list(
        range(1, listing_df.count() + 1)
    )


def test_final_report_writes_results_previews_and_chart_data(
    spark, awkward_dir, tmp_path
):
    report.final_report(spark, awkward_dir, str(tmp_path), proficiency=1.5)
    stored = open_tables(spark, tmp_path)
    for name, statement in {
        "courses_with_seats": sql.LARGE_ON_SITE_COURSES,
        "students_above_proficiency": sql.PROFICIENT_STUDENTS,
        "courses_by_development_index": sql.COURSES_BY_DEVELOPMENT_INDEX,
        "preview_student_modality": sql.STUDENT_MODALITY_PREVIEW,
        "booklet_items": sql.BOOKLET_ITEMS,
        "students_per_municipality": sql.STUDENTS_PER_MUNICIPALITY,
        "students_older_than_preview": f"{sql.STUDENTS_OVER_25} ORDER BY 1 LIMIT 5",
        "students_above_proficiency_preview": f"{sql.PROFICIENT_STUDENTS} LIMIT 5",
        "student_score_region_preview": f"{sql.STUDENT_SCORE_REGION} ORDER BY 1 LIMIT 5",
        "age_histogram": sql.AGE_HISTOGRAM,
        "score_box_stats": sql.SCORE_BOX_STATS,
    }.items():
        assert_same_table(
            read_in_file_order(stored[name]), run_duckdb(statement, awkward_dir), True
        )
    assert_matches_sql(stored["score_outliers"], sql.SCORE_OUTLIERS, awkward_dir)
    assert_matches_sql(stored["table_row_counts"], sql.TABLE_ROW_COUNTS, awkward_dir)


def test_dashboard_refresh_applies_settings(spark, awkward_dir, tmp_path):
    TableStore(spark, tmp_path).replace({"stale": spark.range(1)})
    metrics_df = dashboard.dashboard_refresh(
        spark,
        awkward_dir,
        str(tmp_path),
        score_cutoff=100,
        difficulty_bound=-0.5,
        kept_only=False,
        region="Sul",
        proficiency_cutoff=600,
    )
    stored = open_tables(spark, tmp_path)
    assert "stale" not in stored
    assert {row.nt_ger for row in stored["high_scores"].collect()} == {100, 100.5}
    assert [row.co_item for row in stored["easy_items"].collect()] == [6, 1, 3]
    assert {row.regiao for row in stored["municipalities_in_region"].collect()} == {
        "Sul"
    }
    assert {
        row.proficiencia for row in stored["students_above_proficiency"].collect()
    } == {650}
    assert ("easy_items", "count", 3) in metrics_df.collect()
    for name, statement in {
        "course_municipalities": sql.COURSE_MUNICIPALITIES,
        "student_institution": sql.STUDENT_INSTITUTION,
        "student_score_region": sql.STUDENT_SCORE_REGION,
        "booklet_items": sql.BOOKLET_ITEMS,
    }.items():
        assert_matches_sql(stored[name], statement, awkward_dir)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "-- it's; a comment\nSELECT ';', \"a;b\", `c;d`",
        r"SELECT 'it\'s;', 'it''s;', r'\' /* ; */",
        "SELECT /*+ REBALANCE */ 3",
    ]
    assert (
        scripts.split_statements(";\n".join(statements) + ";; -- the end") == statements
    )


def test_sql_script_runs_in_order_and_writes_each_result(spark, awkward_dir, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        "CREATE OR REPLACE TEMP VIEW south AS SELECT * FROM UF WHERE REGIAO = 'Sul';"
        "SELECT M.NOME, S.NOME FROM Municipio M JOIN south S ON M.CO_UF = S.CO_UF;"
        "SELECT * FROM south WHERE false"
    )
    summary_df = scripts.run_sql_script(
        spark, awkward_dir, str(tmp_path / "out"), str(script)
    )
    assert collect_sorted_rows(summary_df) == [(2, 2, 2, 0), (3, 0, 0, 0)]
    assert open_tables(spark, tmp_path / "out")["consulta_2"].columns == [
        "NOME",
        "NOME_2",
    ]


def test_bound_parameters_prevent_sql_injection(spark, awkward_dir):
    # Simulated SQL injection attempt.
    payload = "Sul' OR '1' = '1"
    query = "SELECT count(*), ?, '{braces}' FROM uf WHERE regiao = ?"
    result = scripts.run_parameterised_sql(
        spark, awkward_dir, query, [payload, payload]
    )
    assert result.first() == (0, payload, "{braces}")


def test_sql_tables_are_isolated_between_calls(spark, awkward_dir, tmp_path):
    count_query = "SELECT count(*) FROM Estudante"
    other_dir = write_tables(tmp_path, {"uf": []})
    first_result = scripts.run_parameterised_sql(spark, awkward_dir, count_query)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        scripts.run_parameterised_sql(spark, other_dir, count_query)
    assert first_result.first()[0] == 301

    session = spark.newSession()
    session.range(2).createTempView("estudante")
    assert (
        scripts.run_parameterised_sql(session, awkward_dir, count_query).first()[0]
        == 301
    )
    assert session.sql(count_query).first()[0] == 2


def test_enriched_model_passes_row_rules(spark, awkward_dir, tmp_path):
    enrichment.enrich_model(spark, awkward_dir, str(tmp_path))
    stored = open_tables(spark, tmp_path)
    assert check_row_rules(stored).where("violations > 0").collect() == []
    assert not stored["rejected_curso"].isEmpty()


@pytest.mark.parametrize("job", [dashboard.dashboard_refresh, report.final_report])
def test_job_joins_students_to_scores_once(spark, awkward_dir, written_plans, job):
    job(spark, awkward_dir)
    writes_with_join = [
        name
        for name, plan in written_plans
        if re.search(r"Join Inner, \(co_nota", plan)
    ]
    assert writes_with_join == ["staged-scored-students"]


def test_backfill_quarantines_removed_rows_and_is_idempotent(spark, tmp_path):
    existing_rows = [(1, 1, "A", 1, "OK")] * 2 + [
        (1, 2, "B", 1, "OK"),
        (2, 1, "A", 1, "OK"),
        (None,) * 5,
    ]
    vector = {"ds_vt_esc_obj": "AB", "ds_vt_ace_obj": "109"}
    tables = {
        "estudante": [
            {"co_vetor": vector_id, "co_caderno": 1} for vector_id in (1, 2, 3, 3)
        ],
        "vetores": [
            {"co_vetor": vector_id, **vector} for vector_id in (1, 2, 2, 3, 4, None)
        ],
        "composicao": [
            {"co_caderno": 1, "co_item": pos, "posicao": pos} for pos in (1, 2, 3, 4)
        ],
        "resposta": [
            dict(zip(MODEL["resposta"].columns, row)) for row in existing_rows
        ],
    }
    dirs = write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    expected = [
        (1, 1, "A", 1, "OK"),
        (1, 2, "B", 0, "OK"),
        (1, 3, None, None, "INVALID"),
    ]
    for outcomes in (["updated", "updated", "inserted"], ["unchanged"] * 3):
        result = responses.backfill_responses(spark, *dirs)
        assert collect_sorted_rows(result) == [
            (*row, outcome) for row, outcome in zip(expected, outcomes)
        ]
    stored = open_tables(spark, dirs[1])
    assert collect_sorted_rows(stored["resposta"]) == expected
    rejected_df = stored["rejected_resposta"].select(
        "co_vetor", "co_item", "copies", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (None, None, 1, "no such answer"),
        (1, 1, 1, "repeated"),
        (1, 2, 1, "stale"),
        (2, 1, 1, "no such answer"),
    ]
    assert collect_sorted_rows(
        stored["rejected_vetores"].select("co_vetor", "copies", "reason")
    ) == [
        (None, 1, "not_null(co_vetor)"),
        (2, 2, "unique(co_vetor)"),
        (3, 1, "several students"),
        (4, 1, "no student"),
    ]
