"""Generate all datasets for the written report in one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.analytics import aggregates, distributions, links, listings
from examlake.ingest.model import open_model
from examlake.operators.ordering import preview_rows
from examlake.operators.summaries import (
    prepend_literal_columns,
    size_profile,
    union_all,
)
from examlake.session import run_concurrently
from examlake.sources.archive import open_keyed_tables
from examlake.sources.store import Draft, open_output_store
from examlake.sources.tables import Tables

# The report assumes the demo model's 300 to 800 proficiency scale; values are not rescaled.
REPORT_PROFICIENCY = 600.0
_PREVIEW_ROWS = 5
_MODALITY_ROWS = 20


def _modality_preview(model: Tables) -> DataFrame:
    return preview_rows(
        listings.student_modality_category(model), _MODALITY_ROWS, "co_estudante"
    )


def report_queries(proficiency: float) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the report's ten queries in section order."""
    return {
        "students_older_than": listings.students_older_than,
        "courses_with_seats": listings.courses_with_seats,
        "municipalities_in_region": listings.municipalities_in_region,
        "students_above_proficiency": partial(
            listings.students_above_proficiency, cutoff=proficiency
        ),
        "courses_by_development_index": listings.courses_by_development_index,
        "preview_student_modality": _modality_preview,
        "student_score_region": listings.student_score_region,
        "booklet_items": listings.booklet_items,
        "students_per_municipality": aggregates.students_per_municipality,
        "proficiency_by_region": partial(aggregates.proficiency_by_region, digits=1),
    }


def _build_previews_and_charts(name: str, result_df: DataFrame) -> Tables:
    """Build a section's previews and chart data from its stored result."""

    def build_preview(*sort_cols) -> dict[str, DataFrame]:
        return {
            f"{name}_preview": preview_rows(
                result_df, _PREVIEW_ROWS, *sort_cols, "co_estudante"
            )
        }

    if name == "students_older_than":
        return {
            **build_preview(),
            "age_histogram": distributions.age_histogram({"estudante": result_df}),
        }
    if name == "students_above_proficiency":
        return build_preview(F.desc("proficiencia"))
    if name == "student_score_region":
        box_plot = distributions.score_box_plot(result_df)
        return {
            **build_preview(),
            "score_box_stats": distributions.score_box_stats(box_plot),
            "score_outliers": distributions.score_outliers(box_plot),
        }
    return {}


def final_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    proficiency: float = REPORT_PROFICIENCY,
) -> DataFrame:
    """Publish row counts, ten query results, previews and chart data; return each result's size."""
    draft = Draft(open_output_store(spark, output_dir, "report"))
    model = links.stage_scored_students(open_model(spark, data_dir), draft.stage)
    queries = report_queries(proficiency)
    row_counts_df = aggregates.table_row_counts(open_keyed_tables(spark, data_dir))
    sections = {**queries, "table_row_counts": lambda _: row_counts_df}

    def write_section(name: str) -> DataFrame:
        result_df = draft.write(name, sections[name](model))
        draft.write_all(_build_previews_and_charts(name, result_df))
        return size_profile(result_df)

    sizes = run_concurrently(spark, write_section, sections)
    draft.publish()
    return union_all(
        prepend_literal_columns(sizes[name], consulta=number)
        for number, name in enumerate(queries, start=1)
    )
