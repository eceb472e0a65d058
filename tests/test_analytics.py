"""Test rounding rules and the error bounds of the approximate queries."""

import numpy as np

from examlake.analytics import aggregates, distributions, queries
from examlake.analytics.equivalent_sql import LOCATED_SCORES
from examlake.sources.store import open_tables
from tests.awkward_tables import write_tables
from tests.comparison import run_duckdb


def test_regional_means_use_different_rounding_modes(spark, tmp_path):
    tables = {
        "uf": [{"co_uf": 1, "regiao": "Sul"}],
        "municipio": [{"co_municipio": 1, "co_uf": 1}],
        "curso": [{"co_curso": code, "co_municipio": 1} for code in (0, 1)],
        "estudante": [
            {"co_estudante": i, "co_nota": i, "co_curso": i % 2} for i in range(3)
        ],
        "notas": [
            {"co_nota": i, "proficiencia": value, "nt_ger": value}
            for i, value in enumerate((0.0, 0.5, None))
        ],
    }
    model = open_tables(spark, write_tables(tmp_path, tables))
    assert aggregates.proficiency_by_region(model, digits=1).collect() == [
        ("Sul", 3, 0.3)
    ]
    assert aggregates.mean_score_by_region(model).collect() == [("Sul", 0.2)]


def test_approximate_quartile_rank_error_is_within_half_a_percent(spark, medium_dir):
    scores = run_duckdb(
        f"SELECT co_uf, nt_ger FROM {LOCATED_SCORES}", medium_dir
    ).to_pandas()
    by_state = dict(list(scores.dropna().groupby("co_uf").nt_ger))
    rows = queries.approx_score_quartiles(spark, medium_dir).collect()
    assert {row.co_uf: row.scored for row in rows} == {
        k: len(v) for k, v in by_state.items()
    }
    for row in rows:
        values = by_state[row.co_uf]
        for quantile, estimate in ((0.25, row.q1), (0.5, row.mediana), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approximate_distinct_counts_are_within_five_percent(spark):
    flat_df = spark.range(400_000).selectExpr(
        "nullif(id % 3, 0) AS nu_ano",
        "id DIV 6 AS co_estudante",
        "id % 5000 AS co_curso",
        "id % 7 AS co_ies",
        "bigint(NULL) AS co_municipio",
    )
    rows = distributions.approx_distinct_counts(flat_df).collect()
    assert {row.nu_ano: row.linhas for row in rows} == {
        None: 133_334,
        1: 133_333,
        2: 133_333,
    }
    for row in rows:
        np.testing.assert_allclose(row[2:], (66_667, 5000, 7, 0), rtol=0.05)
