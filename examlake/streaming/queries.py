"""Blocking entry points that run a streaming job and return its output table.

Without an `interval`, a call processes the files added since the last run and terminates, which
suits scheduled jobs. With a trigger interval such as `"1 minute"`, it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.sources.store import open_tables
from examlake.streaming import figures, ingest
from examlake.streaming.feed import Feed


def follow_results(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse and append incoming result records exactly once, quarantining those without a course."""
    feed = Feed(inbox, files_per_batch, interval)
    ingest.start_results_ingest(spark, feed, output_dir).awaitTermination()
    return ingest.read_ingested_results(spark, output_dir)


def follow_courses(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert courses, keeping the record with the lowest `file_pos` regardless of arrival order."""
    feed = Feed(inbox, files_per_batch, interval)
    ingest.start_course_dimension(spark, feed, output_dir).awaitTermination()
    return open_tables(spark, output_dir)["curso"]


def follow_proficiency_by_region(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    model_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update student counts and mean proficiency per region as the data model's scores arrive."""
    feed = Feed(inbox, files_per_batch, interval)
    with figures.score_regions(open_tables(spark, model_dir)) as regions:
        figures.start_proficiency_by_region(
            spark, feed, output_dir, regions
        ).awaitTermination()
    return open_tables(spark, output_dir)["proficiency_by_region"]


def follow_score_histogram(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each exam year's score histogram from raw results, including late-arriving data."""
    feed = Feed(inbox, files_per_batch, interval)
    figures.start_score_histogram(spark, feed, output_dir).awaitTermination()
    return open_tables(spark, output_dir)["score_histogram"]
