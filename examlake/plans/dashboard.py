"""Precompute the dashboard's datasets so that a front end only reads materialized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.analytics import aggregates, distributions, links, listings
from examlake.ingest.model import open_model
from examlake.operators.summaries import match_count, union_all
from examlake.session import run_concurrently
from examlake.sources.archive import open_keyed_tables
from examlake.sources.store import Draft, open_output_store

# Maps each source table to its metrics and charts: (figure name, label column, value column).
_FIGURES = {
    "table_row_counts": [("table_row_counts", "tabela", "linhas")],
    "score_histogram": [("score_histogram", "faixa", "total")],
    "mean_score_by_region": [("mean_score_by_region", "regiao", "nt_ger")],
    "top_municipalities": [("top_municipalities", "municipio", "total_estudantes")],
    "proficiency_by_region": [
        ("proficiency_by_region", "regiao", "prof_media"),
        ("students_by_region", "regiao", "total"),
    ],
}
_COUNT_QUERIES = ("high_scores", "easy_items", "students_above_proficiency")


def _select_chart_data(
    df: DataFrame, figure_expr: str, label_expr: str, value_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"{figure_expr} AS figure",
        f"string({label_expr}) AS caption",
        f"double({value_expr}) AS amount",
    )


def _figures(name: str, df: DataFrame) -> list[DataFrame]:
    """Return the metric and chart data derived from one materialized table."""
    if name in _COUNT_QUERIES:
        return [_select_chart_data(match_count(df), f"'{name}'", "'count'", "linhas")]
    if name == "students_by_institution_type":
        return [_select_chart_data(df, "coluna", "codigo", "total")]
    return [
        _select_chart_data(df, f"'{figure}'", *columns)
        for figure, *columns in _FIGURES.get(name, [])
    ]


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_cutoff: float = listings.HIGH_SCORE,
    difficulty_bound: float = listings.EASY_DIFFICULTY_THRESHOLD,
    kept_only: bool = True,
    region: str = listings.REGION,
    proficiency_cutoff: float = listings.HIGH_PROFICIENCY,
) -> DataFrame:
    """Publish all dashboard tables atomically and return the metric and chart data."""
    draft = Draft(open_output_store(spark, output_dir, "dashboard"))
    model = links.stage_scored_students(open_model(spark, data_dir), draft.stage)
    queries = {
        "proficiency_by_region": lambda: aggregates.proficiency_by_region(model),
        "mean_score_by_region": lambda: aggregates.mean_score_by_region(model),
        "student_score_region": lambda: listings.student_score_region(model),
        "booklet_items": lambda: listings.booklet_items(model),
        "students_above_proficiency": lambda: listings.students_above_proficiency(
            model, proficiency_cutoff
        ),
        "students_by_institution_type": lambda: aggregates.students_by_institution_type(
            model
        ),
        "student_institution": lambda: listings.student_institution(model),
        "top_municipalities": lambda: aggregates.top_municipalities(model),
        "course_municipalities": lambda: listings.course_municipalities(model),
        "municipalities_in_region": lambda: listings.municipalities_in_region(
            model, region
        ),
        "high_scores": lambda: listings.high_scores(model, score_cutoff),
        "score_histogram": lambda: distributions.score_histogram(model),
        "easy_items": lambda: listings.easy_items(model, difficulty_bound, kept_only),
        "table_row_counts": lambda: aggregates.table_row_counts(
            open_keyed_tables(spark, data_dir)
        ),
    }
    results = run_concurrently(
        spark, lambda name: draft.write(name, queries[name]()), queries
    )
    draft.write(
        "figures",
        union_all(df for name in queries for df in _figures(name, results[name])),
    )
    return draft.publish()["figures"]
