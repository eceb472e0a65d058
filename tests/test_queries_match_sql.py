"""Compare every query that has an exact result with an independent DuckDB SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from examlake.analytics import equivalent_sql as analytics_sql
from examlake.analytics import queries as analytics
from examlake.ingest import equivalent_sql as ingest_sql
from examlake.ingest import queries as ingest
from examlake.plans import (
    courses,
    dashboard,
    editions,
    enrichment,
    flat,
    load,
    report,
    responses,
    scripts,
)
from examlake.plans import equivalent_sql as plans_sql
from examlake.psychometrics import equivalent_sql as psychometrics_sql
from examlake.psychometrics import queries as psychometrics
from examlake.quality import equivalent_sql as quality_sql
from examlake.quality import queries as quality
from tests.comparison import assert_same_table, run_duckdb
from tests.conftest import LARGE_DATA_SETTINGS

ORDERED_QUERIES = {
    analytics.courses_with_seats: analytics_sql.LARGE_ON_SITE_COURSES,
    analytics.high_scores: analytics_sql.HIGH_SCORES,
    analytics.easy_items: analytics_sql.EASY_ITEMS,
    analytics.students_above_proficiency: analytics_sql.PROFICIENT_STUDENTS,
    analytics.course_municipalities: analytics_sql.COURSE_MUNICIPALITIES,
    analytics.courses_by_development_index: analytics_sql.COURSES_BY_DEVELOPMENT_INDEX,
    analytics.preview_student_modality: analytics_sql.STUDENT_MODALITY_PREVIEW,
    analytics.booklet_items: analytics_sql.BOOKLET_ITEMS,
    analytics.students_per_municipality: analytics_sql.STUDENTS_PER_MUNICIPALITY,
    analytics.top_municipalities: analytics_sql.TOP_MUNICIPALITIES,
    analytics.proficiency_by_region: analytics_sql.PROFICIENCY_BY_REGION,
    analytics.mean_score_by_region: analytics_sql.MEAN_SCORE_BY_REGION,
    analytics.students_by_institution_type: analytics_sql.STUDENTS_BY_INSTITUTION_TYPE,
    analytics.score_histogram: analytics_sql.SCORE_HISTOGRAM,
    analytics.age_histogram: analytics_sql.AGE_HISTOGRAM,
    analytics.median_score_by_region: analytics_sql.MEDIAN_SCORE_BY_REGION,
    analytics.score_box_stats: analytics_sql.SCORE_BOX_STATS,
    load.release_to_region_proficiency: plans_sql.RELEASE_PROFICIENCY_BY_REGION,
}

UNORDERED_QUERIES = {
    analytics.students_older_than: analytics_sql.STUDENTS_OVER_25,
    analytics.courses_of_institution: analytics_sql.COURSES_OF_INSTITUTION,
    analytics.municipalities_in_region: analytics_sql.MUNICIPALITIES_IN_REGION,
    analytics.student_modality_category: analytics_sql.STUDENT_MODALITY_CATEGORY,
    analytics.student_institution: analytics_sql.STUDENT_INSTITUTION,
    analytics.student_score_region: analytics_sql.STUDENT_SCORE_REGION,
    analytics.sorted_score_listing: analytics_sql.NUMBERED_SCORE_LISTING,
    analytics.table_row_counts: analytics_sql.TABLE_ROW_COUNTS,
    analytics.geography_rollup: analytics_sql.GEOGRAPHY_ROLLUP,
    analytics.course_ranking: analytics_sql.COURSE_RANKING,
    analytics.course_trends: analytics_sql.COURSE_TRENDS,
    analytics.student_percentiles: analytics_sql.STUDENT_PERCENTILES,
    analytics.area_scores_by_category: analytics_sql.AREA_SCORES_BY_CATEGORY,
    analytics.score_outliers: analytics_sql.SCORE_OUTLIERS,
    analytics.cutoff_match_counts: analytics_sql.CUTOFF_MATCH_COUNTS,
    ingest.assign_record_ids: ingest_sql.RECORD_IDS,
    ingest.parse_numeric_columns: ingest_sql.PARSED_NUMBERS,
    ingest.clean_name_dictionary: ingest_sql.NAME_DICTIONARY,
    ingest.decode_categories: ingest_sql.STUDENT_LABELS,
    ingest.build_states: ingest_sql.STATES,
    ingest.build_municipalities: ingest_sql.MUNICIPALITIES,
    ingest.build_institutions: ingest_sql.INSTITUTIONS,
    ingest.build_courses: ingest_sql.COURSES,
    ingest.build_booklets: ingest_sql.BOOKLETS,
    ingest.build_items: ingest_sql.ITEMS,
    ingest.build_booklet_composition: ingest_sql.BOOKLET_COMPOSITION,
    ingest.build_scores: ingest_sql.SCORES,
    ingest.build_answer_vectors: ingest_sql.ANSWER_VECTORS,
    ingest.build_students: ingest_sql.STUDENTS,
    ingest.explode_responses: ingest_sql.RESPONSES,
    ingest.flat_round_trip: ingest_sql.CONSISTENT_FLAT_TABLE,
    quality.check_unique_keys: quality_sql.FLAT_KEY_VIOLATIONS,
    quality.check_not_null: quality_sql.FLAT_NULL_VIOLATIONS,
    quality.check_domains: quality_sql.DOMAIN_VIOLATIONS,
    quality.check_foreign_keys: quality_sql.ORPHAN_COUNTS,
    quality.audit_model: quality_sql.STORED_RULE_VIOLATIONS,
    quality.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    quality.missing_courses: quality_sql.MISSING_COURSES,
    quality.reconcile_course_counts: quality_sql.COURSE_RECORD_COUNTS,
    quality.dimension_conflicts: quality_sql.DIMENSION_CONFLICTS,
    quality.resent_results: quality_sql.DUPLICATE_RESULTS,
    quality.release_changes: quality_sql.RELEASE_CHANGES,
    psychometrics.score_answers: psychometrics_sql.SCORED_ANSWERS,
    psychometrics.item_option_counts: psychometrics_sql.ITEM_OPTION_COUNTS,
    psychometrics.item_statistics: psychometrics_sql.ITEM_STATISTICS,
    psychometrics.booklet_reliability: psychometrics_sql.BOOKLET_RELIABILITY,
    psychometrics.item_bias_by_category: psychometrics_sql.ITEM_BIAS,
    psychometrics.item_fit_statistics: psychometrics_sql.ITEM_FIT_STATISTICS,
    load.load_release: plans_sql.LOAD_SUMMARY,
    load.load_release_strict: plans_sql.RELEASE_RULE_VIOLATIONS,
    load.load_release_with_responses: plans_sql.RESPONSE_SUMMARY,
    editions.append_release: plans_sql.STUDENTS_OF_TWO_EDITIONS,
    courses.add_placeholder_courses: plans_sql.COURSES_WITH_PLACEHOLDERS,
    courses.upsert_courses: plans_sql.MERGED_COURSES,
    enrichment.enrich_model: plans_sql.ENRICHMENT_COVERAGE,
    responses.backfill_responses: plans_sql.REPAIRED_RESPONSES,
    psychometrics.course_item_report: psychometrics_sql.COURSE_ITEM_RATES,
    flat.normalize_flat: plans_sql.NORMALIZED_TABLE_SIZES,
    flat.flatten_model: plans_sql.FLATTENED_MODEL,
    flat.flatten_release: plans_sql.FLATTENED_RELEASE,
    report.final_report: plans_sql.REPORT_RESULT_SIZES,
    dashboard.dashboard_refresh: plans_sql.DASHBOARD_FIGURES,
    scripts.run_sql_script: plans_sql.SCRIPT_RESULT_SIZES,
    scripts.run_parameterised_sql: plans_sql.HIGH_SCORERS_BY_STATE,
}

SQL_BY_QUERY = ORDERED_QUERIES | UNORDERED_QUERIES


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def runs(request, spark):
    """Yield the data directory and a future per selected query; small jobs are faster in parallel.

    The sample tables use the small-data plans and the edge-case tables use the large-data plans.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_dir":
        for name, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(name, value)
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_queries = [
        case["query"] for case in cases if case["runs"] == request.param
    ]

    def run_query(query):
        return query(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_result_matches_duckdb(runs, query):
    data_dir, futures = runs
    expected = run_duckdb(SQL_BY_QUERY[query], data_dir)
    assert_same_table(
        futures[query].result(), expected, ordered=query in ORDERED_QUERIES
    )
