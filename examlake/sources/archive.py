"""Read an earlier edition's database, whose questions and answers were stored without constraints.

In an archive, `vetores` and `resposta` contain null and duplicate keys, and the three small exam
tables are sections of one file, `exam_catalog`. The other six tables follow the standard model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.schema import EXAM_CATALOG, MODEL
from examlake.sources.store import open_tables
from examlake.sources.tables import LazyTables, Tables

_ARCHIVE_SECTIONS = ("caderno", "item_prova", "composicao")
_UNCONSTRAINED_TABLES = ("vetores", "resposta")


def open_keyed_tables(spark: SparkSession, directory: str) -> Tables:
    """Open a directory's tables, except an archive's answers, for jobs that need valid keys."""
    tables = open_tables(spark, directory)
    excluded = _UNCONSTRAINED_TABLES if EXAM_CATALOG.name in tables else ()
    return LazyTables.of(
        (name for name in tables if name not in excluded), tables.__getitem__
    )


def open_all_tables(spark: SparkSession, directory: str) -> Tables:
    """Open a directory's tables, including archive sections, for jobs that tolerate invalid keys."""
    tables = open_tables(spark, directory)

    def load_table(name: str) -> DataFrame:
        if name in tables:
            return tables[name]
        return MODEL[name].conform(
            tables[EXAM_CATALOG.name].where(F.col("section") == name)
        )

    return (
        LazyTables.of([*tables, *_ARCHIVE_SECTIONS], load_table)
        if EXAM_CATALOG.name in tables
        else tables
    )
