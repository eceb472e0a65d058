"""Compare Rasch estimates with slow reference implementations on simulated exams."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from examlake.psychometrics import classical, kernels, queries, rasch
from examlake.psychometrics.bias import item_bias
from examlake.psychometrics.layout import (
    LAYOUT_BYTES_SETTING,
    ExamLayout,
    prepare_answer_sheets,
)
from examlake.psychometrics.recalibration import UnstableCalibrationError
from examlake.sources.store import TableStore, open_tables
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_table

SKIPPED = -1


def simulate_responses(num_students, difficulty, seed, skip=0.1):
    """Return the true abilities and a student-by-item response matrix of 1, 0 and SKIPPED."""
    rng = np.random.default_rng(seed)
    ability = rng.normal(0, 1.3, num_students)
    correct = (
        rng.logistic(size=(num_students, len(difficulty)))
        < ability[:, None] - difficulty
    )
    return ability, np.where(rng.random(correct.shape) < skip, SKIPPED, correct)


def write_exam(data_dir, responses, difficulty, extra_records=()):
    """Write raw exam tables. Even rows use booklet 1; odd rows use booklet 2 (items reversed)."""
    num_items = len(difficulty)
    items = [
        {
            "file_pos": i,
            "nu_item_prova_1": str(i + 1),
            "nu_item_prova_2": str(num_items - i),
            "parametro_b": repr(float(value)),
            "item_mantido": "1",
        }
        for i, value in enumerate(difficulty)
    ]
    results = [
        {
            "file_pos": i,
            "co_caderno": str(i % 2 + 1),
            "ds_vt_ace_obj": "".join(
                "01Ç"[answer] for answer in row[:: -1 if i % 2 else 1]
            ),
        }
        for i, row in enumerate(responses)
    ]
    return write_tables(
        data_dir, {"items_raw": items, "results_raw": [*results, *extra_records]}
    )


def bisect(offsets, raw_score):
    """Solve sum(1 / (1 + exp(offsets - x))) = `raw_score` for x by bisection."""
    low, high = -40.0, 40.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = math.fsum(1 / (1 + np.exp(offsets - middle)))
        low, high = (middle, high) if expected < raw_score else (low, middle)
    return low


def reference_calibration(responses):
    """Drop extreme-score students and items, then alternate ability and difficulty updates."""
    answered, is_correct = responses != SKIPPED, responses == 1
    while True:
        correct = is_correct & answered
        estimable = [
            (correct.sum(axis) > 0) & (correct.sum(axis) < answered.sum(axis))
            for axis in (0, 1)
        ]
        trimmed = answered & estimable[0] & estimable[1][:, None]
        if (trimmed == answered).all():
            break
        answered = trimmed
    items = np.flatnonzero(estimable[0])
    answered, correct = (
        answered[estimable[1]][:, items],
        correct[estimable[1]][:, items],
    )
    ability = np.zeros(len(answered))
    difficulty = np.zeros(len(items))
    for _ in range(3000):
        probability = answered / (1 + np.exp(difficulty - ability[:, None]))
        ability += 4 * (correct - probability).sum(1) / answered.sum(1)
        probability = answered / (1 + np.exp(difficulty - ability[:, None]))
        difficulty -= 4 * (correct - probability).sum(0) / answered.sum(0)
    return np.column_stack(
        [items + 1, answered.sum(0), correct.sum(0), difficulty - difficulty.mean()]
    )


def test_abilities_solve_the_likelihood_equation(spark, tmp_path):
    difficulty = np.array([-9.5, -2, -1, -0.3, 0, 0.4, 1, 2.5, 9.5, 11])
    _, responses = simulate_responses(200, difficulty, seed=1)
    responses[:3] = np.array([[1], [0], [SKIPPED]])
    edge_cases = [
        {"file_pos": 900, "co_caderno": "3", "ds_vt_ace_obj": "0101"},
        {"file_pos": 901},
        {"file_pos": 902, "co_caderno": "0", "ds_vt_ace_obj": " 10"},
    ]
    data_dir = write_exam(tmp_path, responses, difficulty, edge_cases)
    actual = {
        row[0]: row[1:]
        for row in queries.estimate_proficiency(spark, data_dir).collect()
    }
    assert actual.pop(900) == actual.pop(901) == (0, 0, None)
    assert actual.pop(902) == (2, 1, pytest.approx(-1.5, abs=1e-9))
    assert len(actual) == len(responses)
    for i, row in enumerate(responses):
        valid_mask = (row != SKIPPED) & (difficulty <= 10)
        raw_score = row[valid_mask].sum()
        theta = (
            bisect(difficulty[valid_mask], raw_score)
            if 0 < raw_score < valid_mask.sum()
            else None
        )
        assert actual[i] == (
            valid_mask.sum(),
            raw_score,
            pytest.approx(theta, abs=1e-9),
        )


def test_solver_converges_across_wide_difficulty_gaps():
    difficulty = np.array([-10.0] * 3 + [10.0] * 40)
    raw_scores = np.arange(1.0, 43)
    abilities = kernels.solve_abilities(
        np.ones((42, 43), dtype=bool), raw_scores, difficulty
    )
    assert abilities == pytest.approx(
        [bisect(difficulty, score) for score in raw_scores], abs=1e-9
    )


def test_calibration_matches_reference(spark, tmp_path, as_if_large):
    difficulty = np.linspace(-2, 2, 12)
    _, responses = simulate_responses(400, difficulty, seed=2)
    # Cascading removals: dropping student 0 gives item 1 an extreme score. Dropping item 1 does
    # the same to student 1, followed by item 2, then student 2 and item 3.
    responses[:, :3] = (1, 1, 0)
    responses[:4] = 0
    responses[1:4, 0] = responses[2:4, 1] = 1
    responses[3, 2:] = 1
    responses[:, 5] = SKIPPED
    actual_df = queries.calibrate_item_difficulty(
        spark, write_exam(tmp_path, responses, difficulty)
    )
    expected = reference_calibration(responses)
    assert list(expected[:, 0]) == [4, 5, 7, 8, 9, 10, 11, 12]
    np.testing.assert_allclose(sorted(actual_df.collect()), expected, rtol=0, atol=1e-8)


def test_calibration_is_empty_without_estimable_items(spark, tmp_path):
    guttman_responses = np.tril(np.ones((4, 4), dtype=int))
    data_dir = write_exam(tmp_path, guttman_responses, np.zeros(4))
    assert queries.calibrate_item_difficulty(spark, data_dir).collect() == []


def test_booklets_without_common_items_are_flagged(spark, tmp_path, caplog):
    _, responses = simulate_responses(100, np.zeros(8), seed=8, skip=0)
    responses[::2, :4] = responses[1::2, 4:] = SKIPPED
    queries.calibrate_item_difficulty(
        spark, write_exam(tmp_path, responses, np.zeros(8))
    )
    assert "no single finite set of difficulties" in caplog.text


def test_recalibration_drops_misfitting_items_and_recovers_parameters(spark, tmp_path):
    difficulty = np.linspace(-1.5, 1.5, 32)
    ability, responses = simulate_responses(1500, difficulty, seed=3, skip=0.01)
    responses[:, 7] = np.random.default_rng(4).integers(0, 2, len(responses))
    responses[:, 20] = responses[:, 20] == 0
    responses[:, 25] = SKIPPED
    responses[:3] = np.array([[1], [0], [SKIPPED]])
    data_dir = write_exam(tmp_path / "in", responses, np.zeros(32))

    queries.recalibrate_exam(spark, data_dir, str(tmp_path / "out"), min_coverage=0.05)
    scores = open_tables(spark, tmp_path / "out")["student_scores"].toPandas()
    items = (
        open_tables(spark, tmp_path / "out")["item_prova"]
        .toPandas()
        .set_index("co_item")
    )
    assert items.objection.dropna().to_dict() == {
        8: "infit",
        21: "infit",
        26: "coverage",
    }
    retained = items[items.item_mantido == 1]
    true_b = difficulty[retained.index - 1]
    assert len(retained) == 29 and retained.iteration.min() > 1
    assert retained.parametro_b.to_numpy() == pytest.approx(
        true_b - true_b.mean(), abs=0.25
    )

    scores = scores.sort_values("co_nota", ignore_index=True)
    assert list(scores.co_nota) == list(range(1, len(responses) + 1))
    assert (scores.proficiencia.idxmax(), scores.proficiencia.idxmin()) == (0, 1)
    assert list(scores.index[scores.nt_ger.isna()]) == [2]
    assert scores.nt_ger.dropna().between(0, 100, inclusive="neither").all()
    assert np.corrcoef(scores.proficiencia[3:], ability[3:])[0, 1] > 0.9
    complete = scores[(scores.responses == 29) & scores.hits.between(1, 28)]
    assert complete.nt_ger.to_numpy() == pytest.approx(
        100 * complete.hits.to_numpy() / 29
    )


def test_withdrawn_item_stays_excluded_with_misaligned_vectors(spark, tmp_path):
    _, responses = simulate_responses(600, np.linspace(-1, 1, 20), seed=5, skip=0)
    responses[:, 9] = SKIPPED
    responses[:12] = np.roll(responses[:12], 1, axis=1)
    responses[:, 2], responses[:, 3] = SKIPPED, 1
    data_dir = write_exam(tmp_path / "in", responses, np.zeros(20))
    queries.recalibrate_exam(spark, data_dir, str(tmp_path / "out"), min_coverage=0.05)
    dropped_df = open_tables(spark, tmp_path / "out")["item_prova"].where(
        "item_mantido = 0"
    )
    assert sorted(dropped_df.select("co_item", "responses", "objection").collect()) == [
        (3, 0, "not estimable"),
        (4, 0, "not estimable"),
        (10, 12, "coverage"),
    ]


def test_item_bias_is_distinguished_from_group_ability_difference(spark, tmp_path):
    difficulty = np.linspace(-1, 1, 20)
    _, reference = simulate_responses(1500, difficulty, seed=6, skip=0)
    _, focal = simulate_responses(
        1500, difficulty + 0.5 + (np.arange(20) == 4), seed=7, skip=0
    )
    release = open_tables(
        spark, write_exam(tmp_path, np.vstack([reference, focal]), difficulty)
    )
    sheets_df = prepare_answer_sheets(release["results_raw"]).withColumn(
        "co_curso", expr("file_pos DIV 1500")
    )
    groups_df = spark.range(2).selectExpr("id AS co_curso", "id = 1 AS focal")
    bias_df = item_bias(sheets_df, ExamLayout.read(release["items_raw"]), groups_df)
    deltas = dict(bias_df.select("co_item", "delta").collect())
    assert deltas.pop(5) < -1.5
    assert max(map(abs, deltas.values())) < 1


def test_single_pass_diagnostics_match_separate_fit_and_correlation(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    sheets_df = prepare_answer_sheets(tables["results_raw"])
    layout = ExamLayout.read(tables["items_raw"]).within(rasch.MAX_PLAUSIBLE_LOGITS)
    fit_df = rasch.item_fit(
        rasch.estimate_abilities(sheets_df, layout), layout, "theta"
    )
    correlations_df = classical.item_statistics(sheets_df, layout).select(
        "co_item", "point_biserial"
    )
    expected = fit_df.join(correlations_df, "co_item").toArrow()
    assert_same_table(rasch.item_diagnostics(sheets_df, layout).toArrow(), expected)


def test_broadcast_threshold_extends_layout_size_limit(
    spark, awkward_dir, as_if_large, configure
):
    items_df = open_tables(spark, awkward_dir)["items_raw"]
    configure(LAYOUT_BYTES_SETTING, 100)
    with pytest.raises(ValueError, match=LAYOUT_BYTES_SETTING):
        ExamLayout.read(items_df)
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert len(ExamLayout.read(items_df).slots) == 28


def reference_recalibration(responses):
    """Return each misfit's drop iteration and each retained item's difficulty, infit and outfit."""
    responses, drop_iterations = responses.copy(), {}
    for iteration in range(1, responses.shape[1]):
        items, _, _, difficulty = reference_calibration(responses).T
        observed = responses[:, items.astype(int) - 1]
        observed = observed[(observed == 0).any(axis=1) & (observed == 1).any(axis=1)]
        answered = observed != SKIPPED
        ability = [
            bisect(difficulty[row != SKIPPED], (row == 1).sum()) for row in observed
        ]
        probability = 1 / (1 + np.exp(difficulty - np.array(ability)[:, None]))
        sq_residuals = (observed - probability) ** 2 * answered
        variances = probability * (1 - probability)
        infit = sq_residuals.sum(0) / (variances * answered).sum(0)
        outfit = (sq_residuals / variances).sum(0) / answered.sum(0)
        misfits = (
            items[(abs(infit - 1) > 0.3) | (abs(outfit - 1) > 0.3)].astype(int) - 1
        )
        if not len(misfits):
            return drop_iterations, dict(
                zip(items.astype(int) - 1, zip(difficulty, infit, outfit))
            )
        drop_iterations |= dict.fromkeys(misfits, iteration)
        responses[:, misfits] = SKIPPED


def test_recalibration_with_resit_matches_reference(spark, tmp_path):
    difficulty = np.linspace(-1, 1, 16)
    ability, responses = simulate_responses(500, difficulty, seed=5)
    responses[200:, 4] = responses[200:, 4] == 0
    responses[:, 9] = ability > 0
    responses[[0, 1, 499]] = np.array([[1], [SKIPPED], [0]])
    main_tables, resit_tables = (
        open_tables(spark, write_exam(tmp_path / name, subset, difficulty))
        for name, subset in (("first", responses[:200]), ("second", responses[200:]))
    )
    items_df = main_tables["items_raw"].withColumn(
        "item_mantido", expr("IF(file_pos = 15, '0', '1')")
    )
    release = {
        **main_tables,
        "items_raw": items_df,
        "resit_raw": resit_tables["results_raw"],
    }
    TableStore(spark, tmp_path / "in").replace(release)

    drop_iterations, item_stats = reference_recalibration(responses[:, :15])
    assert {4, 9} <= set(drop_iterations)
    expected = {
        ("items_raw", i): (
            drop_iterations.get(i),
            *item_stats.get(i, [None] * 3),
            None,
            None,
            None,
        )
        for i in range(16)
    }
    final_difficulty = np.array([stats[0] for stats in item_stats.values()])
    for i, row in enumerate(responses[:, list(item_stats)]):
        num_answered = (row != SKIPPED).sum()
        raw_score = (row == 1).sum()
        theta = None
        score = None
        if num_answered:
            theta = bisect(
                final_difficulty[row != SKIPPED],
                min(max(raw_score, 0.3), num_answered - 0.3),
            )
            score = 100 * np.mean(1 / (1 + np.exp(final_difficulty - theta)))
        key = ("results_raw", i) if i < 200 else ("resit_raw", i - 200)
        expected[key] = (None, theta, None, None, num_answered, raw_score, score)
    actual = queries.recalibrate_exam(spark, tmp_path / "in").collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: pytest.approx(row, abs=1e-7) for key, row in expected.items()
    }


def test_calibration_without_unique_solution_is_not_published(spark, tmp_path):
    _, responses = simulate_responses(300, np.zeros(12), seed=8, skip=0)
    responses[::2, :6] = responses[1::2, 6:] = SKIPPED
    data_dir = write_exam(tmp_path / "in", responses, np.zeros(12))
    with pytest.raises(UnstableCalibrationError):
        queries.recalibrate_exam(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
