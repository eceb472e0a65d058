"""Query entry points that run the analyses on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.analytics import aggregates, distributions, listings, standing
from examlake.analytics.aggregates import TOP_MUNICIPALITIES
from examlake.analytics.listings import (
    AGE_LIMIT,
    EASY_DIFFICULTY_THRESHOLD,
    HIGH_PROFICIENCY,
    HIGH_SCORE,
    MIN_SEATS,
    ON_SITE,
    REGION,
)
from examlake.ingest.model import open_model
from examlake.operators.ordering import preview_rows
from examlake.schema import FLAT
from examlake.sources.archive import open_keyed_tables
from examlake.sources.store import open_tables, open_output_store


def students_older_than(
    spark: SparkSession, data_dir: str, age: int = AGE_LIMIT
) -> DataFrame:
    """Return students older than the given age."""
    return listings.students_older_than(open_model(spark, data_dir), age)


def courses_with_seats(
    spark: SparkSession,
    data_dir: str,
    modality: str = ON_SITE,
    min_seats: int = MIN_SEATS,
) -> DataFrame:
    """Return courses of the given modality with a minimum number of seats, largest first."""
    return listings.courses_with_seats(open_model(spark, data_dir), modality, min_seats)


def courses_of_institution(
    spark: SparkSession, data_dir: str, institution: int = 1, modality: str = ON_SITE
) -> DataFrame:
    """Return an institution's courses of the given modality."""
    return listings.courses_of_institution(
        open_model(spark, data_dir), institution, modality
    )


def high_scores(
    spark: SparkSession, data_dir: str, cutoff: float = HIGH_SCORE
) -> DataFrame:
    """Return overall scores at or above a cutoff, highest first."""
    return listings.high_scores(open_model(spark, data_dir), cutoff)


def easy_items(
    spark: SparkSession,
    data_dir: str,
    bound: float = EASY_DIFFICULTY_THRESHOLD,
    kept_only: bool = True,
) -> DataFrame:
    """Return exam items with a difficulty below a threshold, easiest first."""
    return listings.easy_items(open_model(spark, data_dir), bound, kept_only)


def students_above_proficiency(
    spark: SparkSession, data_dir: str, cutoff: float = HIGH_PROFICIENCY
) -> DataFrame:
    """Return students whose proficiency exceeds a cutoff, highest first."""
    return listings.students_above_proficiency(open_model(spark, data_dir), cutoff)


def municipalities_in_region(
    spark: SparkSession, data_dir: str, region: str = REGION
) -> DataFrame:
    """Return a region's municipalities with their state."""
    return listings.municipalities_in_region(open_model(spark, data_dir), region)


def course_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course with its municipality, sorted by municipality name."""
    return listings.course_municipalities(open_model(spark, data_dir))


def courses_by_development_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course with its municipality's development index, highest first."""
    return listings.courses_by_development_index(open_model(spark, data_dir))


def student_modality_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's course modality and institution category."""
    return listings.student_modality_category(open_model(spark, data_dir))


def preview_student_modality(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first rows of the modality and category listing, ordered by student id."""
    return preview_rows(
        student_modality_category(spark, data_dir), count, "co_estudante"
    )


def student_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and academic organisation of each student's institution."""
    return listings.student_institution(open_model(spark, data_dir))


def student_score_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's overall score and region."""
    return listings.student_score_region(open_model(spark, data_dir))


def sorted_score_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all students with row numbers, sorted by region and score across part files."""
    listing = listings.sorted_score_listing(open_model(spark, data_dir))
    return open_output_store(spark, output_dir, "listing").replace(
        {"listing": listing}
    )["listing"]


def booklet_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booklet's items with their difficulty, ordered by position."""
    return listings.booklet_items(open_model(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored model table."""
    return aggregates.table_row_counts(open_keyed_tables(spark, data_dir))


def students_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per municipality name, largest first."""
    return aggregates.students_per_municipality(open_model(spark, data_dir))


def top_municipalities(
    spark: SparkSession, data_dir: str, count: int = TOP_MUNICIPALITIES
) -> DataFrame:
    """Return the municipality names with the most students."""
    return aggregates.top_municipalities(open_model(spark, data_dir), count)


def proficiency_by_region(
    spark: SparkSession, data_dir: str, digits: int = 3
) -> DataFrame:
    """Return the headline metrics: student count and mean proficiency per region."""
    return aggregates.proficiency_by_region(open_model(spark, data_dir), digits)


def mean_score_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean overall score per region, rounded to one decimal."""
    return aggregates.mean_score_by_region(open_model(spark, data_dir))


def students_by_institution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per administrative category and per academic organisation."""
    return aggregates.students_by_institution_type(open_model(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up students, courses and mean scores from municipality to national level."""
    return aggregates.geography_rollup(open_model(spark, data_dir))


def student_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's course, state and national percentile ranks, overall and per area."""
    return standing.student_percentiles(open_model(spark, data_dir))


def course_ranking(
    spark: SparkSession, data_dir: str, cutoff: float = HIGH_SCORE
) -> DataFrame:
    """Rank courses nationally and per state by their share of high scores."""
    return aggregates.course_ranking(open_model(spark, data_dir), cutoff)


def course_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's mean score with the national mean across the flat table's years."""
    return aggregates.course_trends(open_tables(spark, data_dir)[FLAT.name])


def area_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise correct answers in the five subject areas per administrative category."""
    return aggregates.area_scores_by_category(open_model(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overall scores in 20 bins of five points."""
    return distributions.score_histogram(open_model(spark, data_dir))


def age_histogram(
    spark: SparkSession, data_dir: str, age: int = AGE_LIMIT
) -> DataFrame:
    """Count students older than the given age, per year of age."""
    return distributions.age_histogram(open_model(spark, data_dir), age)


def median_score_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median overall score per region."""
    return distributions.median_score_by_region(student_score_region(spark, data_dir))


def score_box_stats(
    spark: SparkSession, data_dir: str, whisker: float = 1.5
) -> DataFrame:
    """Return exact box plot statistics of the overall score per region."""
    plot = distributions.score_box_plot(student_score_region(spark, data_dir), whisker)
    return distributions.score_box_stats(plot)


def score_outliers(
    spark: SparkSession, data_dir: str, whisker: float = 1.5
) -> DataFrame:
    """Return students whose overall score is a box plot outlier in their region."""
    plot = distributions.score_box_plot(student_score_region(spark, data_dir), whisker)
    return distributions.score_outliers(plot)


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the overall score per state."""
    return distributions.approx_score_quartiles(open_model(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flat table's distinct students, courses, institutions and locations per year."""
    return distributions.approx_distinct_counts(open_tables(spark, data_dir)[FLAT.name])


def cutoff_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching the age filter and each dashboard slider position."""
    return distributions.cutoff_match_counts(open_model(spark, data_dir))
