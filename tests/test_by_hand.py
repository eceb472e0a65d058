"""Test queries on small synthetic tables against hand-calculated results."""

import math

import pytest
from pytest import approx

from examlake.analytics import queries as analytics
from examlake.ingest import queries as ingest
from examlake.psychometrics import queries as psychometrics
from examlake.quality import queries as quality
from tests.awkward_tables import write_tables
from tests.comparison import collect_sorted_rows


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "uf": table("co_uf nome regiao", (1, "One", "Sul"), (2, "Two", "Norte")),
    "municipio": table("co_municipio nome co_uf", (10, "A", 1), (20, "B", 2)),
    "ies": table("co_ies co_categad", (1, 1), (2, 4)),
    "curso": table("co_curso co_ies co_municipio", (1, 1, 10), (2, 1, 10), (3, 2, 20)),
    "estudante": table(
        "co_estudante co_curso co_nota co_vetor tp_sexo",
        *((1, 1, 1, 1, "F"), (2, 2, 2, 2, "M"), (3, 3, 3, 3, None), (4, 99, 4, 1, "F")),
    ),
    "notas": table(
        "co_nota nt_ger proficiencia qt_acerto_a_1",
        *(
            (1, 70.0, 1.0, 10),
            (2, 50.0, None, 14),
            (3, 90.0, 2.0, 7),
            (4, 69.9, 1.5, 1),
        ),
    ),
    "exam_catalog": table(
        "section co_item item_mantido",
        ("item_prova", 1, 1),
        ("item_prova", 2, 0),
        ("notes", 2, 1),
    ),
    "resposta": table(
        "co_vetor co_item acerto",
        *(
            (1, 1, 1),
            (1, 1, 1),
            (2, 1, 0),
            (2, 1, 9),
            (3, 1, 0),
            (3, 1, 1),
            (1, 2, 1),
            (8, 1, 1),
        ),
    ),
    "code_labels": table(
        "row_no variavel codigo rotulo",
        (1, "TP_SEXO", "F", "Old"),
        (2, " tp_sexo", "F", "Female"),
    ),
    "courses_raw": table(
        "file_pos co_curso co_ies",
        (1, "1", "5"),
        (2, "01", "6"),
        (3, "1", "6"),
        (4, "2", "5"),
    ),
    "items_raw": table(
        "file_pos nu_item_prova_1 parametro_b item_mantido",
        (1, "1", "0", "1"),
        (2, "2", "0", "1"),
    ),
    "results_raw": table(
        "file_pos co_curso proficiencia ds_vt_gab_obj ds_vt_esc_obj ds_vt_ace_obj",
        (10, "1", repr(math.log(3)), "ABX", "ABC", "119"),
        (20, "1", repr(math.log(3)), "ABX", "ABC", "119"),
        (30, "1", "0", "ABX", "AB", "10"),
        (40, "7", "0", "ABX", "a", "00"),
        (50, "2", "", None, None, None),
        (60, "2", "", None, None, None),
    ),
}

FLAT = table(
    "co_estudante co_curso nu_ano nt_ger",
    *((1, 1, 2024, 40.0), (2, 1, 2024, 60.0), (3, 2, 2024, 80.0), (4, 1, 2025, 70.0)),
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)


def test_duplicate_results_are_reported_with_or_without_answers(spark, folder):
    expected = [(1, 10, 20, 2, True), (2, 50, 60, 2, False)]
    assert collect_sorted_rows(quality.resent_results(spark, folder)) == expected


def test_dimension_conflicts_prefer_first_record_over_majority(spark, folder):
    assert collect_sorted_rows(quality.dimension_conflicts(spark, folder)) == [
        ("curso", 1, 3, 2, 2)
    ]


def test_course_counts_are_reconciled_across_both_files(spark, folder):
    expected = [(1, 3, 3, 0), (2, 1, 2, 1), (7, 0, 1, 1)]
    assert (
        collect_sorted_rows(quality.reconcile_course_counts(spark, folder)) == expected
    )


def test_profile_distinguishes_missing_from_invalid_values(spark, tmp_path):
    scores = [
        {"nt_ger": text} for text in (None, " ", ".", "NA", "1e3", " -3,5", "070")
    ]
    profile = quality.missing_value_profile(
        spark, write_tables(tmp_path, {"results_raw": scores})
    )
    assert collect_sorted_rows(profile.where("coluna = 'nt_ger'")) == [
        ("nt_ger", 3, 2, 2, -3.5, 70.0)
    ]


def test_geography_rollup_excludes_students_with_unmatched_course(spark, folder):
    assert collect_sorted_rows(
        analytics.geography_rollup(spark, folder).where("co_uf IS NULL")
    ) == [
        ("regiao", "Norte", None, None, 1, 1, 90.0, 2.0),
        ("regiao", "Sul", None, None, 2, 2, 60.0, 1.0),
        ("total", None, None, None, 3, 3, 70.0, 1.5),
    ]


def test_area_scores_use_sample_standard_deviation(spark, folder):
    expected = [(1, 1, 2, 12.0, approx(8**0.5)), (4, 1, 1, 7.0, None)]
    assert (
        collect_sorted_rows(analytics.area_scores_by_category(spark, folder))
        == expected
    )


def test_score_cutoff_is_inclusive_and_proficiency_cutoff_is_exclusive(spark, folder):
    totals = {
        row[:2]: row.total
        for row in analytics.cutoff_match_counts(spark, folder).collect()
    }
    assert [totals["nt_ger", tenths] for tenths in (650, 700, 750)] == [3, 2, 1]
    assert [totals["proficiencia", tenths] for tenths in (14, 15, 20)] == [2, 1, 0]


def test_decode_categories_uses_latest_label(spark, folder):
    decoded = ingest.decode_categories(spark, folder).orderBy("co_estudante").collect()
    assert ["Female" in row.asDict().values() for row in decoded] == [
        True,
        False,
        False,
        True,
    ]


def test_answers_are_scored_against_answer_key(spark, folder):
    assert collect_sorted_rows(psychometrics.score_answers(spark, folder)) == [
        *(
            (10, 2, 2, 0),
            (20, 2, 2, 0),
            (30, 2, 2, 1),
            (40, 2, 0, 0),
            (50, 0, 0, 0),
            (60, 0, 0, 0),
        )
    ]


def test_item_option_counts_include_mean_proficiency(spark, folder):
    mean = approx(2 * math.log(3) / 3)
    assert collect_sorted_rows(psychometrics.item_option_counts(spark, folder)) == [
        (1, "A", 3, 0.75, mean),
        (1, "INVALID", 1, 0.25, 0.0),
        (2, "B", 3, 1.0, mean),
    ]


def test_item_statistics_report_proportion_correct_and_item_total_correlation(
    spark, folder
):
    # The total scores are 2, 2, 1, 0.
    assert collect_sorted_rows(psychometrics.item_statistics(spark, folder)) == [
        (1, 4, 0.75, 0.75, None, approx(5 / 33**0.5)),
        (2, 4, 0.5, 0.5, None, approx(6 / 44**0.5)),
    ]


def test_item_fit_statistics_report_outfit_and_infit(spark, folder):
    # The odds of a correct answer are 3, 3, 1, 1.
    # Squared standardised residuals are 1/3, 1/3, 1, 1, with variances 3/16, 3/16, 1/4, 1/4.
    expected = [(item, 4, approx(2 / 3), approx(5 / 7)) for item in (1, 2)]
    assert (
        collect_sorted_rows(psychometrics.item_fit_statistics(spark, folder))
        == expected
    )


def test_booklet_reliability_matches_cronbach_alpha(spark, folder):
    # The item variances sum to 7/11 of the total score variance.
    expected = [(1, 4, 2, 1.25, approx(2 * (1 - 7 / 11)))]
    assert (
        collect_sorted_rows(psychometrics.booklet_reliability(spark, folder))
        == expected
    )


def test_course_item_report_includes_regional_and_national_rates(spark, folder):
    assert collect_sorted_rows(psychometrics.course_item_report(spark, folder)) == [
        (1, 1, "Sul", 1, 1.0, 0.5, 2 / 3),
        (2, 1, "Sul", 1, 0.0, 0.5, 2 / 3),
        (99, 1, None, 1, 1.0, None, 2 / 3),
    ]


def test_course_trends_deduplicate_students(spark, tmp_path):
    duplicates = [
        FLAT[0],
        FLAT[0],
        {**FLAT[1], "nt_ger": 99.0},
        {**FLAT[2], "co_estudante": None},
    ]
    folder = write_tables(tmp_path, {"student_flat": FLAT + duplicates})
    assert collect_sorted_rows(analytics.course_trends(spark, folder)) == [
        (1, 2024, 2, 50.0, -10.0, None, None),
        (1, 2025, 1, 70.0, 0.0, 2024, 10.0),
        (2, 2024, 1, 80.0, 20.0, None, None),
    ]
