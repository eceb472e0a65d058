"""Publish a stored data model to the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.summaries import row_counts
from examlake.schema import MODEL
from examlake.sources.archive import open_keyed_tables
from examlake.sources.catalog import save_bucketed


def copy_to_catalog(
    spark: SparkSession, data_dir: str, database: str, buckets: int = 256
) -> DataFrame:
    """Copy a stored model into a new catalog database, bucketed for joins without a shuffle."""
    stored_tables = open_keyed_tables(spark, data_dir)
    model_tables = {
        name: stored_tables[name] for name in MODEL if name in stored_tables
    }
    return row_counts(save_bucketed(spark, model_tables, database, buckets))
