"""Store a model in a catalog database, bucketed for repeated analysis."""

from __future__ import annotations

from pyspark.sql import SparkSession

from examlake.functions.text import quoted
from examlake.session import run_concurrently
from examlake.sources.tables import LazyTables, Tables

# The bucket column of each large table. Tables bucketed on the same column join without a shuffle.
BUCKET_COLUMNS = {
    "estudante": "co_nota",
    "notas": "co_nota",
    "vetores": "co_vetor",
    "resposta": "co_vetor",
}


def open_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Open the tables of a catalog database, excluding temporary views."""
    names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    return LazyTables.of(names, lambda name: spark.table(f"{database}.{quoted(name)}"))


def save_bucketed(
    spark: SparkSession, tables: Tables, database: str, num_buckets: int
) -> Tables:
    """Save tables to a database where they don't exist yet, bucketing and sorting the large ones.

    Nearly every analysis joins students to their scores, which is its only shuffle of two large
    tables. Bucketing incurs that shuffle once, at write time.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", args=[database])

    def save_table(name: str) -> None:
        writer = tables[name].write
        if key := BUCKET_COLUMNS.get(name):
            # Repartition to one task per bucket so that each bucket is written as a single file.
            writer = (
                tables[name]
                .repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        writer.format("parquet").saveAsTable(f"{database}.{quoted(name)}")

    run_concurrently(spark, save_table, tables)
    return open_catalog_tables(spark, database)
