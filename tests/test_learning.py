"""The models against direct NumPy fits and held-out students."""

import numpy as np
import pandas as pd
import pytest

from examlake.learning import queries
from examlake.learning.clustering import cluster_profiles
from examlake.learning.regression import fit_least_squares
from examlake.operators.summaries import create_inline_table
from examlake.schema import AREA_HITS
from tests.comparison import collect_sorted_rows, run_duckdb

TERMS = ["intercept", "nu_idade", "idh", "qtd_vagas", "ead", "publica"]


def students(data_dir, join):
    sql = f"""
        SELECT co_estudante, nt_ger, 1 AS intercept, nu_idade, idh, qtd_vagas,
            if(modalidade = 'EAD', 1, 0) AS ead, if(co_categad = 1, 1, 0) AS publica
        FROM estudante {join} notas USING (co_nota) {join} curso USING (co_curso)
        {join} ies USING (co_ies) {join} municipio USING (co_municipio)"""
    return run_duckdb(sql, data_dir).to_pandas().set_index("co_estudante").sort_index()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def reference_k_means_cost(points, seed):
    centres = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    while True:
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        moved = np.array(
            [points[distances.argmin(axis=1) == at].mean(axis=0) for at in range(4)]
        )
        if np.allclose(moved, centres):
            return distances.min(axis=1).sum()
        centres = moved


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_the_score_model_is_the_least_squares_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    used = students(data_dir, "JOIN").dropna()
    expected = np.linalg.lstsq(used[TERMS].to_numpy(float), used.nt_ger.to_numpy())[0]
    assert queries.fit_score_model(spark, data_dir).collect() == [
        (term, pytest.approx(value, rel=1e-8), len(used))
        for term, value in zip(TERMS, expected)
    ]


def test_least_squares_survives_constant_features_and_no_rows(spark):
    rows = spark.range(10).selectExpr(
        "double(id) AS x", "0.1D AS fixed", "3D + 2 * id AS y"
    )
    fitted = [
        row.coefficient
        for row in fit_least_squares(rows, "y", ["x", "fixed"]).collect()
    ]
    assert fitted == pytest.approx([3, 2, 0])
    nothing = fit_least_squares(rows.where("x < 0"), "y", ["x"])
    assert nothing.collect() == [("intercept", None, 0), ("x", None, 0)]


def test_held_out_students_are_ranked_as_well_as_by_a_direct_fit(spark, medium_dir):
    known = students(medium_dir, "LEFT JOIN")
    found = queries.predict_high_score(spark, medium_dir).toPandas()
    found = found.set_index("co_estudante").sort_index()
    scored = known.nt_ger.notna()
    high = known.nt_ger >= 70
    held_out = known.index % 5 == 0
    assert found.index.equals(known.index) and list(found.held_out) == list(held_out)
    assert list(found.high_score) == list(high.astype(object).where(scored, None))
    assert found.probability.between(0, 1).all()

    train = scored & ~held_out
    test = scored & held_out
    features = known[TERMS].fillna(known[TERMS][train].mean())
    x = features[train].to_numpy(float)
    weights = np.zeros(len(TERMS))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (chance * (1 - chance)) @ x, x.T @ (high[train] - chance)
        )
    direct = area_under_curve(features[test] @ weights, high[test])
    assert test.sum() >= 1000 and direct > 0.6
    assert area_under_curve(found.probability[test], high[test]) >= direct - 0.005


def test_with_one_class_everyone_gets_its_rate(spark, awkward_dir):
    predicted = queries.predict_high_score(spark, awkward_dir, cutoff=1000)
    assert {row.probability for row in predicted.collect()} == {0.0}


def test_profiles_are_nearly_as_tight_as_the_best_of_ten_direct_runs(spark, medium_dir):
    scores = run_duckdb("FROM notas", medium_dir).to_pandas().set_index("co_nota")
    points = scores[list(AREA_HITS)].dropna().sort_index()
    found = queries.cluster_area_profiles(spark, medium_dir).toPandas()
    found = found.set_index("co_nota").sort_index()
    assert found.index.equals(points.index)

    means = points.groupby(found.profile).mean()
    assert (
        list(means.index) == [1, 2, 3, 4] and means.sum(axis=1).is_monotonic_increasing
    )
    distance = np.linalg.norm(
        points.to_numpy() - means.loc[found.profile].to_numpy(), axis=1
    )
    assert found.distance.to_numpy() == pytest.approx(distance)
    assert (
        pd.concat([points, found], axis=1)
        .groupby(list(AREA_HITS))
        .profile.nunique()
        .max()
        == 1
    )
    best = min(reference_k_means_cost(points.to_numpy(), seed) for seed in range(10))
    assert (distance**2).sum() <= 1.03 * best


def test_points_that_hold_many_students_get_profiles_of_their_own(spark):
    scattered = np.random.default_rng(0).binomial(18, 0.5, (3000, 5))
    crowded = np.repeat(
        [[18, 18, 18, 18, 8], [18, 18, 18, 8, 18], [18, 18, 8, 18, 18]], 4000, 0
    )
    points = np.vstack([scattered, crowded]).tolist()
    ddl = ", ".join(f"{name} bigint" for name in ("id", *AREA_HITS))
    rows = create_inline_table(
        spark, [(at, *point) for at, point in enumerate(points)], ddl
    )
    found = cluster_profiles(rows, "id", AREA_HITS).where(f"id >= {len(scattered)}")
    assert collect_sorted_rows(found.select("profile", "distance").distinct()) == [
        (2, 0),
        (3, 0),
        (4, 0),
    ]


@pytest.mark.parametrize("values", [[], [5, 5], [0] * 50 + [1, 2, 900]])
def test_few_distinct_points_each_get_a_profile(spark, values):
    rows = create_inline_table(
        spark, [*enumerate(values), (-1, None)], "id bigint, hits bigint"
    )
    ranks = {value: rank for rank, value in enumerate(sorted(set(values)), start=1)}
    expected = [(at, ranks[value], 0.0) for at, value in enumerate(values)]
    assert collect_sorted_rows(cluster_profiles(rows, "id", ["hits"])) == expected


def test_runs_that_have_not_converged_are_reported(spark, caplog):
    rows = spark.range(200).selectExpr("id", "id AS hits")
    assert cluster_profiles(rows, "id", ["hits"], max_steps=1).count() == 200
    assert "had not converged after 1 steps" in caplog.text
