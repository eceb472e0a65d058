"""Build the eleven model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.ingest import dimensions, items, students
from examlake.ingest.parsing import parse_items_with_ids, parse_results_with_ids
from examlake.schema import RESPONSE
from examlake.session import Stage
from examlake.sources.archive import open_keyed_tables
from examlake.sources.tables import LazyTables, Tables

# Maps each small exam metadata table to the raw tables it depends on.
_EXAM_TABLES = {
    "caderno": {"results_raw"},
    "item_prova": {"items_raw"},
    "composicao": {"items_raw", "results_raw"},
}


def build_model(
    release: Tables, with_responses: bool = False, stage: Stage | None = None
) -> Tables:
    """Build the model tables from a release, without validating them.

    `resposta` has about a hundred rows per student, so it is empty unless `with_responses` is set.
    When building several tables, pass `stage` to materialise shared intermediates that scan a large
    file, so result records are numbered and parsed only once. Without it, each table reads only
    the columns it needs.
    """

    def build_course_records() -> DataFrame:
        if stage is None:
            return dimensions.course_records(release["courses_raw"])
        return stage(
            dimensions.distinct_course_records(release["courses_raw"]), "course-records"
        )

    def build_booklets() -> DataFrame:
        booklets = students.build_booklets(release["results_raw"])
        return booklets if stage is None else stage(booklets, "booklets")

    def build_results() -> DataFrame:
        results_raw = release["results_raw"]
        # Records with reader-assigned ids are already materialised and need no shuffle.
        if stage is None or "record_id" in results_raw.columns:
            return parse_results_with_ids(results_raw)
        return stage(parse_results_with_ids(results_raw), "results")

    intermediates = LazyTables(
        {
            "courses": build_course_records,
            "booklets": build_booklets,
            "results": build_results,
            "items": lambda: parse_items_with_ids(release["items_raw"]),
        }
    )

    def build_responses() -> DataFrame:
        vectors = students.with_model_columns(intermediates["results"])
        if not with_responses:
            return RESPONSE.conform(
                vectors.where("false").selectExpr("co_vetor", "0 AS co_item")
            )
        return items.explode_responses(
            vectors, items.unpivot_item_positions(intermediates["items"])
        )

    return LazyTables(
        {
            "uf": lambda: dimensions.build_states(intermediates["courses"]),
            "municipio": lambda: dimensions.build_municipalities(
                intermediates["courses"], release.get("municipality_sheet")
            ),
            "ies": lambda: dimensions.build_institutions(intermediates["courses"]),
            "curso": lambda: dimensions.build_courses(intermediates["courses"]),
            "caderno": lambda: intermediates["booklets"],
            "item_prova": lambda: items.build_items(intermediates["items"]),
            "notas": lambda: students.build_scores(intermediates["results"]),
            "vetores": lambda: students.build_answer_vectors(intermediates["results"]),
            "estudante": lambda: students.build_students(intermediates["results"]),
            "composicao": lambda: items.build_booklet_composition(
                intermediates["items"], intermediates["booklets"]
            ),
            "resposta": build_responses,
        }
    )


def open_model(spark: SparkSession, data_dir: str) -> Tables:
    """Open the model stored in `data_dir`.

    Missing booklet and item tables are derived from the raw release in the same directory.
    """
    stored = open_keyed_tables(spark, data_dir)
    derived = build_model(stored)
    sources = {
        name: derived for name, inputs in _EXAM_TABLES.items() if inputs <= set(stored)
    }
    sources |= dict.fromkeys(stored, stored)
    return LazyTables.of(sources, lambda name: sources[name][name])
