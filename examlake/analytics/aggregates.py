"""Counts and means by location and institution.

Additive metrics are pre-aggregated per course, so only the course totals are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.analytics import links
from examlake.analytics.listings import HIGH_SCORE
from examlake.operators.dedupe import smallest_per_key
from examlake.operators.joins import join_dimension
from examlake.operators.ordering import descending_ranks
from examlake.operators.summaries import aggregate_reports, row_counts
from examlake.schema import AREA_HITS, MODEL, VECTORS
from examlake.session import materialize, run_concurrently
from examlake.sources.tables import Tables

TOP_MUNICIPALITIES = 15


def _partial_mean_exprs(column: str) -> tuple[str, str]:
    return f"sum({column}) AS {column}_sum", f"count({column}) AS {column}_count"


def _merge_partial_means(column: str) -> Column:
    return F.expr(f"try_divide(sum({column}_sum), sum({column}_count))")


def table_row_counts(model: Tables) -> DataFrame:
    """Return the row count of each table present in the model."""
    return row_counts({name: model[name] for name in MODEL if name in model})


def students_per_municipality(model: Tables) -> DataFrame:
    """Count students per municipality name, descending. Equal names, including `N/D`, merge."""
    return (
        links.totals_per_course(model, model["estudante"], links.MUNICIPALITY_JOIN_PATH)
        .groupBy("municipio")
        .agg(F.expr("sum(students) AS total_estudantes"))
        .orderBy(F.desc("total_estudantes"), "municipio")
    )


def top_municipalities(model: Tables, count: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Return the `count` municipality names with the most students, breaking ties by name."""
    return students_per_municipality(model).limit(count)


def proficiency_by_region(model: Tables, digits: int = 3) -> DataFrame:
    """Return the student count and mean proficiency per region, highest mean first.

    Absent students are counted but excluded from the mean, which is rounded half away from zero.
    """
    return (
        links.score_totals_with_location(model, *_partial_mean_exprs("proficiencia"))
        .groupBy("regiao")
        .agg(
            F.expr("sum(students) AS total"),
            F.round(_merge_partial_means("proficiencia"), digits).alias("prof_media"),
        )
        .orderBy(F.desc_nulls_last("prof_media"), "regiao")
    )


def mean_score_by_region(model: Tables) -> DataFrame:
    """Return the mean overall score per region with scores, rounded half-even to one decimal."""
    return (
        links.score_totals_with_location(model, *_partial_mean_exprs("nt_ger"))
        .groupBy("regiao")
        .agg(F.bround(_merge_partial_means("nt_ger"), 1).alias("nt_ger"))
        .where("nt_ger IS NOT NULL")
        .orderBy("regiao")
    )


def students_by_institution_type(model: Tables) -> DataFrame:
    """Count students per administrative category and per academic organisation, skipping nulls."""
    stack_expr = "stack(2, 'co_categad', co_categad, 'co_orgacad', co_orgacad) AS (coluna, codigo)"
    return (
        links.totals_per_course(model, model["estudante"], links.INSTITUTION_JOIN_PATH)
        .selectExpr(stack_expr, "students")
        .where("codigo IS NOT NULL")
        .groupBy("coluna", "codigo")
        .agg(F.expr("sum(students) AS total"))
        .orderBy("coluna", "codigo")
    )


def geography_rollup(model: Tables) -> DataFrame:
    """Roll up students, courses and mean scores by municipality, state, region and country.

    The input has one row per course, so courses are counted without a distinct aggregation.
    """
    partial_aggs = (
        *_partial_mean_exprs("nt_ger"),
        *_partial_mean_exprs("proficiencia"),
    )
    return (
        links.score_totals_with_location(model, *partial_aggs)
        .rollup("regiao", "co_uf", "co_municipio")
        .agg(
            F.expr("bit_count(grouping_id()) AS height"),
            F.expr("sum(students) AS students"),
            F.expr("count(*) AS courses"),
            _merge_partial_means("nt_ger").alias("mean_nt_ger"),
            _merge_partial_means("proficiencia").alias("mean_proficiencia"),
        )
        .selectExpr(
            "array('municipio', 'uf', 'regiao', 'total')[height] AS nivel",
            "* EXCEPT (height)",
        )
    )


def course_ranking(model: Tables, cutoff: float = HIGH_SCORE) -> DataFrame:
    """Rank courses nationally and per state by their share of scores at or above `cutoff`.

    Ties share a rank and leave gaps. Ranks are computed per distinct share and joined back, so no
    window partition holds all courses of the country or of a state.
    """
    high_count_expr = f"count_if(nt_ger >= {float(cutoff)}D) AS high"
    shares = (
        links.score_totals_with_location(
            model, high_count_expr, *_partial_mean_exprs("nt_ger")
        )
        .where("nt_ger_count > 0")
        .selectExpr(
            "co_curso",
            "co_uf",
            "students",
            "nt_ger_count AS scored",
            "nt_ger_sum / nt_ger_count AS mean_nt_ger",
            "high / nt_ger_count AS high_share",
        )
    )
    courses = materialize(shares, "course-shares")
    partition_keys_by_rank = {"national_rank": [], "state_rank": ["co_uf"]}
    ranks = run_concurrently(
        courses.sparkSession,
        lambda name: descending_ranks(
            courses, "high_share", name, partition_keys_by_rank[name]
        ),
        partition_keys_by_rank,
    )
    ranked = courses
    for name, keys in partition_keys_by_rank.items():
        ranked = join_dimension(
            ranked, ranks[name], [*keys, "high_share"], spread_by="co_curso"
        )
    return ranked.selectExpr(*courses.columns, *partition_keys_by_rank)


def area_scores_by_category(model: Tables) -> DataFrame:
    """Return the mean and stddev of correct answers by subject area and administrative category."""
    students = links.with_scores(
        model, links.join_dimensions(model, "estudante", links.INSTITUTION_JOIN_PATH)
    )
    area_aggs = (
        {
            "area": f"{area}L",
            "students": f"count({column})",
            "mean_hits": f"avg({column})",
            "sd_hits": f"stddev_samp({column})",
        }
        for area, column in enumerate(AREA_HITS, start=1)
    )
    categorized = students.where("co_categad IS NOT NULL")
    return aggregate_reports(categorized, area_aggs, by=["co_categad"]).where(
        "students > 0"
    )


def course_trends(flat_df: DataFrame) -> DataFrame:
    """Return each course's mean score per exam year and the change since its previous exam.

    Exams differ in difficulty, so `lead` is the difference from that year's national mean, and
    `lead_change` compares it with the lead in `previous_year`. Students are deduplicated to the row
    that normalising the flat table would keep, and rows with a null student id are excluded.
    """
    # The vectors are the last columns, so dropping them can't change which score or year is kept.
    students = smallest_per_key(flat_df.drop(*VECTORS), "co_estudante")
    yearly_stats = (
        students.where(
            "nu_ano IS NOT NULL AND co_curso IS NOT NULL AND nt_ger IS NOT NULL"
        )
        .groupBy("co_curso", "nu_ano")
        .agg(F.expr("count(*) AS scored"), F.expr("avg(nt_ger) AS mean_nt_ger"))
    )
    course_years = materialize(yearly_stats, "course-years")
    weighted_mean = F.expr("sum(scored * mean_nt_ger) / sum(scored) AS national")
    national_means = materialize(
        course_years.groupBy("nu_ano").agg(weighted_mean), "years"
    )
    window_clause = "OVER (PARTITION BY co_curso ORDER BY nu_ano)"
    return (
        join_dimension(course_years, national_means, "nu_ano", spread_by="co_curso")
        .selectExpr(*course_years.columns, "mean_nt_ger - national AS lead")
        .selectExpr(
            "*",
            f"lag(nu_ano) {window_clause} AS previous_year",
            f"lead - lag(lead) {window_clause} AS lead_change",
        )
    )
