"""Validate and convert the delimited files of a release, without loading the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.summaries import row_counts
from examlake.sources.release import ReleaseFolder
from examlake.sources.store import Draft, open_output_store


def validate_release(
    spark: SparkSession,
    release_dir: str,
    courses: int | None = None,
    results: int | None = None,
    items: int | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Validate a release's file headers and any expected record counts provided."""
    expected_counts = {"courses": courses, "results": results, "items": items}
    return ReleaseFolder(spark, release_dir, encoding).validate(expected_counts)


def find_ragged_records(
    spark: SparkSession, release_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """List records with too few or too many fields, which a load would silently pad or truncate."""
    return ReleaseFolder(spark, release_dir, encoding).ragged_records()


def import_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Convert a release's delimited files to the raw tables that audits and analyses read."""
    release = ReleaseFolder(spark, release_dir, encoding)
    draft = Draft(open_output_store(spark, output_dir, "release"), release.fingerprint)
    draft.write_all(release.read(draft.stage))
    return row_counts(draft.publish())
